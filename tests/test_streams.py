"""Streaming jobs over made-up session files, with restarts after each one."""

import datetime as dt
import random
from viewlens.streaming import  buckets

SCHEMA = "user_id long, channel string, started_at timestamp_ntz, duration_raw string, ingested_at timestamp_ntz, batch_file string"
START = dt.datetime(2016, 1, 4)
HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)
LOCAL = 2 * HOUR
LONG = "999999999999999999:0:0"


def test_a_bucket_is_not_scattered_over_files(spark, tmp_path):
    rows = spark.range(2000).repartition(8).withColumn("bucket", buckets.bucket_of("id"))
    for _ in range(2):
        buckets.replace_buckets(rows, f"{tmp_path}/table")
    assert len(list(tmp_path.glob("table/bucket=*/*.parquet"))) < 2 * buckets.BUCKETS
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2000
