"""Match each signup, as it happens, with the subscriber's first session.

Signups wait until sessions from their time can no longer land.  What waits,
and the recent sessions that it may still need, is a small table that each
micro-batch reads and writes anew, so large loads are plain joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlens.sources.tables import SIGNUPS_SCHEMA
from viewlens.streaming.sessions import trigger

# Signups have no started_at, and sessions no signed_up_at.  A row without a user holds the latest times seen.
WAITING_SCHEMA = "user_id long, signed_up_at timestamp_ntz, started_at timestamp_ntz, seen timestamp_ntz"


def signup_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Signup files of ``landing`` as a stream."""
    return spark.readStream.schema(SIGNUPS_SCHEMA).parquet(landing)


def first_sessions(signups: DataFrame, sessions: DataFrame, days: int = 7) -> DataFrame:
    """Each signup with the start of its first session within ``days`` days: (user_id, signed_up_at, first_started_at, hours_to_first).

    Without such a session the last two columns are NULL.  Signups and sessions
    meet by subscriber and period of ``days`` days, so that a busy account is spread out.
    """
    period = lambda time: F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / days)
    near = signups.withColumn("period", F.explode(F.array(period("signed_up_at"), period("signed_up_at") + 1)))
    met = near.join(sessions.select("user_id", "started_at", period("started_at").alias("period")), ["user_id", "period"])
    met = met.where(f"started_at >= signed_up_at and started_at < signed_up_at + INTERVAL {days} DAYS")
    first = signups.join(met.groupBy("user_id", "signed_up_at").agg(F.min("started_at").alias("first_started_at")), ["user_id", "signed_up_at"], "left")
    waited = F.timestamp_diff("MICROSECOND", F.col("signed_up_at"), F.col("first_started_at"))
    return first.withColumn("hours_to_first", waited / 3_600_000_000)


def _landed_until(rows: DataFrame, watermark: str) -> Column:
    """The time up to which all signups and sessions have landed."""
    signed, seen = F.max("signed_up_at") - F.expr("INTERVAL 1 HOUR"), F.max("seen") - F.expr(f"INTERVAL {watermark}")
    both = F.when(signed.isNotNull() & seen.isNotNull(), F.least(signed, seen))
    return F.lit(rows.agg(both.cast("string")).first()[0] or "0001-01-01").cast("timestamp_ntz")


def _settle(out: str, waiting: str, days: int, watermark: str):
    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two folders take turns, so a repeated batch finds what the one before it left.
        old = spark.read.schema(WAITING_SCHEMA).parquet(f"{waiting}-{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], WAITING_SCHEMA)
        rows = old.unionByName(batch)
        before, now = _landed_until(old, watermark), _landed_until(rows, watermark)
        over = F.col("signed_up_at") + F.expr(f"INTERVAL {days} DAYS")
        known = rows.where("user_id is not null")
        signups = known.where(F.col("signed_up_at").isNotNull() & (over > before)).select("user_id", "signed_up_at").distinct()
        sessions = known.where("started_at is not null").select("user_id", "started_at").distinct()
        first_sessions(signups.where(over <= now), sessions, days).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        needed = sessions.where(F.col("started_at") > now - F.expr(f"INTERVAL {days} DAYS"))
        latest = rows.agg(F.max("signed_up_at").alias("signed_up_at"), F.max("seen").alias("seen"))
        left = signups.where(over > now).unionByName(needed, allowMissingColumns=True).unionByName(latest, allowMissingColumns=True)
        left.write.mode("overwrite").parquet(f"{waiting}-{batch_id % 2}")

    return settle


def start_live_activation(
    signups: DataFrame, sessions: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    days: int = 7, lateness: str = "3 days", watermark: str = "4 days",
) -> StreamingQuery:
    """Write each signup once, with its first session within ``days`` days, when that can no longer change.

    Sessions that landed more than ``lateness`` after their start don't count.
    Those that land up to ``watermark`` after their start are waited for.  A
    signup that lands after its time was settled is taken for a copy.  Signups
    and sessions are forgotten as time passes.  Each micro-batch writes its own
    folder, so a repeated one replaces its earlier attempt.
    """
    signed = signups.where("user_id is not null and signed_up_at is not null").select("user_id", "signed_up_at")
    in_time = F.col("ingested_at") <= F.col("started_at") + F.expr(f"INTERVAL {lateness}")
    started = sessions.where(in_time & F.col("user_id").isNotNull()).select("user_id", "started_at", F.least("started_at", "ingested_at").alias("seen"))
    missing = F.lit(None).cast("timestamp_ntz")
    rows = signed.withColumns({"started_at": missing, "seen": missing}).unionByName(started.withColumn("signed_up_at", missing))
    writer = rows.writeStream.foreachBatch(_settle(out, f"{checkpoint}/waiting", days, watermark)).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def read_activation(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("user_id", "signed_up_at", "first_started_at", "hours_to_first")
