"""Hash-bucketed Parquet tables that a streaming job updates in place.

Without a transactional table format, a keyed merge rewrites the affected
part of the table.  Rows are spread over a fixed number of buckets by a hash
of their key, and each micro-batch rewrites only the buckets its keys fall in,
through dynamic partition overwrite.  The replacement rows are first
written below the shared checkpoint folder, so the overwrite never reads
the files it replaces.  The rows of a bucket are brought together before, so
the number of files follows the data and not the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import path_exists, saved

BUCKETS = 64


def bucket_of(key, buckets: int = BUCKETS) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def touched_buckets(df: DataFrame) -> list[int]:
    """Bucket numbers present in ``df`` (at most ``BUCKETS`` values)."""
    return [r[0] for r in df.select("bucket").distinct().collect()]


def read_buckets(spark: SparkSession, path: str, schema, buckets: list[int]) -> DataFrame | None:
    """Rows of the given buckets, or None when the table does not exist yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))


def replace_buckets(df: DataFrame, path: str) -> None:
    """Overwrite exactly the buckets present in ``df`` with its rows."""
    rows = saved(df.hint("rebalance", "bucket"), "buckets")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def write_all(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
