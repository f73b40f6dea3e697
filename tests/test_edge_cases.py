"""Extreme lengths, reruns and odd rows, with results written out by hand.

All sessions and profiles here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from viewlens.operators import content, viewers
from viewlens.operators.prepare import clean_sessions
from viewlens.plans import jobs
from viewlens.session import new_work_dir
from viewlens.sources import load_sessions, load_subscribers
from viewlens.sources.tables import SESSIONS_SCHEMA, SUBSCRIBERS_SCHEMA


def sessions_of(spark, rows):
    """Sessions from (user, channel, UTC start, length)."""
    landed = dt.datetime(2016, 4, 1)
    return spark.createDataFrame([(u, c, s, d, landed, "made-up.csv") for u, c, s, d in rows], SESSIONS_SCHEMA)


def test_rerun_replaces_all_dates_with_few_files(spark, data_dir):
    sessions = load_sessions(spark, os.path.join(data_dir, "sf0.001")).repartition(16)
    work = new_work_dir(spark, "test-rerun")
    jobs.write_clean_sessions(sessions, f"{work}/clean", f"{work}/rejected")
    clean = jobs.read_clean(spark, f"{work}/clean")
    assert len(clean.inputFiles()) <= clean.select("view_date").distinct().count() + 8
    january = sessions.where("started_at < '2016-01-20'")
    jobs.write_clean_sessions(january, f"{work}/clean", f"{work}/rejected")
    assert jobs.read_clean(spark, f"{work}/clean").count() == january.count()


def test_approximate_reach_is_within_five_percent(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        clean = clean_sessions(load_sessions(spark, os.path.join(data_dir, folder)))
        exact = clean.groupBy("view_date", "channel").agg(F.count_distinct("user_id").alias("viewers"))
        both = content.approx_daily_channel_reach(clean).alias("a").join(exact.alias("e"), F.expr("a.view_date = e.view_date and a.channel <=> e.channel"))
        assert both.count() == exact.count()
        assert both.where("abs(approx_viewers - viewers) > 0.05 * viewers").count() == 0


def test_winback_list_keeps_rows_that_differ_in_any_column(spark):
    person = ("Ann", "A", "a@a.test", "female")
    rows = [(7, *person, race, 30, "Gauteng", "@ann") for race in ("black", "white", "white")]
    clean = clean_sessions(sessions_of(spark, [(1, "A", dt.datetime(2016, 1, 5), "0:30:00")]))
    assert viewers.winback_list(clean, spark.createDataFrame(rows, SUBSCRIBERS_SCHEMA)).count() == 2


def test_views_answer_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = {r.view_name: r.rows for r in jobs.register_views(spark, root).collect()}
    assert counts["viewership"] == spark.sql("select * from viewership").count() == clean_sessions(load_sessions(spark, root)).count()
    assert counts["merged"] == spark.sql("select * from merged").count() >= counts["viewership"]
    assert load_subscribers(spark, root).count() > 0
