"""Applying the subscriber change feed continuously.

The subscriber table and a state table holding each subscriber's winning
change are both bucketed by a hash of ``user_id``.  Each micro-batch:

1. sets invalid change rows aside in a quarantine folder of its own;
2. finds the batch's winning change per subscriber;
3. merges it with the stored winners of the touched buckets, keeping the
   later change, so a change that arrives after a later one is ignored and
   a redelivered change has no effect;
4. rewrites the touched buckets of the subscriber table for subscribers whose
   winner changed, then the touched buckets of the state table.

The table is written before the state, so a batch replayed after a failure
finds its changes still pending and applies them again, which gives the same
rows.  Each touched bucket keeps one placeholder row (``live`` false), so a
bucket whose subscribers were all deleted is still rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewlens.operators import changes
from viewlens.session import path_exists
from viewlens.sources.tables import PROFILE_COLUMNS, PROFILE_FIELDS, UPDATES_SCHEMA
from viewlens.streaming.buckets import bucket_of, read_buckets, replace_buckets, touched_buckets, write_all

TABLE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), *PROFILE_FIELDS, T.StructField("live", T.BooleanType()),
     T.StructField("bucket", T.IntegerType())]
)
STATE_COLUMNS = ["user_id", "update_id", "changed_at", "op", *PROFILE_COLUMNS]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        *PROFILE_FIELDS,
        T.StructField("bucket", T.IntegerType()),
    ]
)


def initialise_table(base: DataFrame, table: str) -> None:
    """Create the bucketed subscriber table from ``base`` unless it exists."""
    spark = base.sparkSession
    if not path_exists(spark, table):
        rows = base.select("user_id", *PROFILE_COLUMNS).withColumns(
            {"live": F.lit(True), "bucket": bucket_of("user_id")}
        )
        write_all(rows, table)


def read_subscriber_table(spark: SparkSession, table: str) -> DataFrame:
    """The current subscriber rows."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table).where(F.col("live")).select("user_id", *PROFILE_COLUMNS)


def _apply(table: str, state: str, quarantine: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes.invalid_changes(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        incoming = changes.winning_changes(batch).withColumn("bucket", bucket_of("user_id")).checkpoint()
        buckets = touched_buckets(incoming)
        if not buckets:
            return
        old_state = read_buckets(spark, state, STATE_SCHEMA, buckets)
        pool = incoming if old_state is None else old_state.unionByName(incoming)
        payload = F.struct(*[c for c in STATE_COLUMNS if c != "user_id"], "bucket")
        merged = pool.groupBy("user_id").agg(F.max_by(payload, F.struct("changed_at", "update_id")).alias("w"))
        new_state = merged.select("user_id", "w.*").checkpoint()
        effective = new_state
        if old_state is not None:
            effective = new_state.join(
                old_state.select("user_id", F.col("update_id").alias("old_id")), "user_id", "left"
            ).where(F.col("old_id").isNull() | (F.col("old_id") != F.col("update_id"))).drop("old_id")
        current = spark.read.schema(TABLE_SCHEMA).parquet(table).where(F.col("bucket").isin(buckets) & F.col("live"))
        kept = current.join(effective.select("user_id"), "user_id", "left_anti")
        upserts = effective.where(F.col("op") == "upsert").select("user_id", *PROFILE_COLUMNS, "bucket").withColumn(
            "live", F.lit(True)
        )
        placeholders = spark.createDataFrame([(b,) for b in buckets], "bucket int").select(
            F.lit(None).cast("bigint").alias("user_id"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in PROFILE_FIELDS],
            F.lit(False).alias("live"),
            "bucket",
        )
        rows = kept.unionByName(upserts).unionByName(placeholders)
        replace_buckets(rows.select(*[f.name for f in TABLE_SCHEMA.fields]), table)
        replace_buckets(new_state.select(*[f.name for f in STATE_SCHEMA.fields]), state)

    return merge


def start_subscriber_changes(
    spark: SparkSession, base: DataFrame, updates_landing: str, table: str, state: str, quarantine: str,
    checkpoint: str, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the subscriber table at ``table`` current from change files landing
    in ``updates_landing``; the table starts from ``base`` on first run."""
    initialise_table(base, table)
    stream = spark.readStream.schema(UPDATES_SCHEMA).parquet(updates_landing)
    writer = stream.writeStream.foreachBatch(_apply(table, state, quarantine)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
