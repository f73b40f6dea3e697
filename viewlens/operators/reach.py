"""Distinct viewers over any period, from small daily summaries that are stored once.

Viewers who watch on several days count once in a period, so daily numbers can't
be added up.  Sketches of them can be merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_REGISTERS = 14  # standard error 0.8%


def daily_summaries(clean: DataFrame) -> DataFrame:
    """Per local day and channel, its sessions and a sketch of its viewers: (view_date, channel, sessions, sketch)."""
    return clean.groupBy("view_date", "channel").agg(F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("sketch"))


def _merged() -> list:
    viewers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return [F.sum("sessions").alias("sessions"), F.coalesce(viewers, F.lit(0)).alias("approx_viewers")]


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sessions and estimated viewers per channel from ``first`` to ``last``, both included."""
    return summaries.where(F.col("view_date").between(F.lit(first), F.lit(last))).groupBy("channel").agg(*_merged())


def rolling_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each day that occurs, sessions and estimated viewers per channel in the ``days`` days up to it."""
    periods = summaries.withColumn("ends", F.explode(F.sequence("view_date", F.date_add("view_date", days - 1))))
    known = summaries.select(F.col("view_date").alias("ends")).distinct()
    return periods.join(known, "ends", "left_semi").groupBy(F.col("ends").alias("view_date"), "channel").agg(*_merged())
