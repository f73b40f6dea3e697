"""A per-viewer activity table kept current as session files land.

Each viewer's activity is rebuilt from mergeable parts: per (user, local
day, channel) the session count, known lengths, total milliseconds and first
and last start.  Distinct channels and days follow from the parts, so late
rows change them exactly as if they had arrived in order.  Parts and activity
are bucketed by a hash of ``user_id``; a micro-batch rewrites only the buckets
of the viewers it touches.  Every rewritten parts bucket records the batch
that produced it, so a replayed batch is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewlens.functions.classify import engagement_tier
from viewlens.functions.durations import total_millis
from viewlens.functions.rounding import mean_minutes, ms_to_hours
from viewlens.operators.prepare import clean_sessions
from viewlens.session import path_exists
from viewlens.streaming.buckets import bucket_of, read_buckets, replace_buckets, touched_buckets

PARTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("view_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("known", T.LongType()),
        T.StructField("ms", T.DecimalType(38, 0)),
        T.StructField("first_view", T.TimestampNTZType()),
        T.StructField("last_view", T.TimestampNTZType()),
        T.StructField("applied_through", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
ACTIVITY_COLUMNS = [
    "user_id", "total_sessions", "channels_watched", "active_days", "total_hours", "avg_session_mins",
    "first_view", "last_view", "days_as_viewer", "engagement_tier",
]

_KEYS = ["user_id", "view_date", "channel"]


def activity_from_parts(parts: DataFrame) -> DataFrame:
    """Viewer activity (one row per user) from merged parts."""
    a = parts.groupBy("user_id", "bucket").agg(
        F.sum("n").alias("total_sessions"),
        F.size(F.collect_set("channel")).alias("channels_watched"),
        F.size(F.collect_set("view_date")).alias("active_days"),
        F.sum("ms").alias("total_ms"),
        F.sum("known").alias("known"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    )
    return a.select(
        "user_id",
        F.col("total_sessions").cast("bigint"),
        F.col("channels_watched").cast("bigint"),
        F.col("active_days").cast("bigint"),
        ms_to_hours("total_ms", 2).alias("total_hours"),
        mean_minutes("total_ms", "known", 2).alias("avg_session_mins"),
        "first_view",
        "last_view",
        F.datediff(F.to_date("last_view"), F.to_date("first_view")).cast("int").alias("days_as_viewer"),
        engagement_tier("total_sessions").alias("engagement_tier"),
        "bucket",
    )


def _merge(parts_path: str, activity_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (
            clean_sessions(batch)
            .where(F.col("user_id").isNotNull())
            .groupBy(*_KEYS)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count("duration_ms").alias("known"),
                total_millis().alias("ms"),
                F.min("local_ts").alias("first_view"),
                F.max("local_ts").alias("last_view"),
            )
            .withColumn("bucket", bucket_of("user_id"))
            .checkpoint()
        )
        buckets = touched_buckets(new)
        if not buckets:
            return
        old = read_buckets(spark, parts_path, PARTS_SCHEMA, buckets)
        if old is not None:
            done = old.groupBy("bucket").agg(F.max("applied_through").alias("done"))
            new = new.join(done, "bucket", "left").where(F.col("done").isNull() | (F.col("done") < batch_id)).drop("done")
            pool = old.drop("applied_through").unionByName(new)
        else:
            pool = new
        merged = pool.groupBy(*_KEYS, "bucket").agg(
            F.sum("n").alias("n"),
            F.sum("known").alias("known"),
            F.sum("ms").alias("ms"),
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
        ).withColumn("applied_through", F.lit(batch_id).cast("bigint"))
        replace_buckets(merged.select(*[f.name for f in PARTS_SCHEMA.fields]), parts_path)
        fresh = spark.read.schema(PARTS_SCHEMA).parquet(parts_path).where(F.col("bucket").isin(buckets))
        replace_buckets(activity_from_parts(fresh), activity_path)

    return merge


def start_activity_upsert(
    stream: DataFrame, parts_path: str, activity_path: str, checkpoint: str,
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Merge each load of session files into the per-viewer activity table."""
    writer = stream.writeStream.foreachBatch(_merge(parts_path, activity_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_activity(spark: SparkSession, activity_path: str) -> DataFrame:
    if not path_exists(spark, activity_path):
        raise FileNotFoundError(activity_path)
    return spark.read.parquet(activity_path).select(*ACTIVITY_COLUMNS)
