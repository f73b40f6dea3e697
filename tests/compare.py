"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["viewing_sessions", "subscribers", "subscriber_updates", "subscriber_signups", "channel_catalog"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    expected_cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == expected_cols
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = as_bag(got), as_bag(expected)
        missing, extra = b - a, a - b
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
