"""The four raw tables of the viewing service and how to read them.

Tables are stored as Parquet, one folder or file per table below a root path.
Each reader declares the schema instead of inferring it, so a malformed file
fails loudly and the scan only asks the files for the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "viewing_sessions"
SUBSCRIBERS = "subscribers"
UPDATES = "subscriber_updates"
CATALOG = "channel_catalog"

# One row per viewing session, as exported by the playout system.
SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("duration_raw", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("batch_file", T.StringType()),
    ]
)

PROFILE_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("social_handle", T.StringType()),
]
PROFILE_COLUMNS = [f.name for f in PROFILE_FIELDS]

# Subscriber profiles, meant as one row per subscriber.
SUBSCRIBERS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), *PROFILE_FIELDS])

# Change feed for subscriber profiles.
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        *PROFILE_FIELDS,
    ]
)

# The broadcaster's channel list.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

# The signup log: one row per signup.
SIGNUPS = "subscriber_signups"
SIGNUPS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("signed_up_at", T.TimestampNTZType())])

SCHEMAS = {
    SIGNUPS: SIGNUPS_SCHEMA,
    SESSIONS: SESSIONS_SCHEMA,
    SUBSCRIBERS: SUBSCRIBERS_SCHEMA,
    UPDATES: UPDATES_SCHEMA,
    CATALOG: CATALOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SESSIONS)


def load_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBSCRIBERS)


def load_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPDATES)


def load_signups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SIGNUPS)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG)


def describe_schemas(spark: SparkSession, root: str, tables=(SESSIONS, SUBSCRIBERS)) -> DataFrame:
    """One row per stored column of each table: name, 1-based position, type.

    Only the Parquet footers are consulted; no data rows are read.
    """
    rows = []
    for name in tables:
        stored = spark.read.parquet(table_path(root, name)).schema
        for position, field in enumerate(stored.fields, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString().lower()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB): stored columns of the two raw tables with Spark type names.
DESCRIBE_SCHEMAS_SQL = """SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
       WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
       ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('viewing_sessions', 'subscribers')
ORDER BY table_name, position"""
