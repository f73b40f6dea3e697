"""Subscriber lifecycle reports, with results written out by hand from made-up rows."""

import datetime as dt

from viewlens.operators import lifecycle
from viewlens.operators.measures import Audience
from viewlens.operators.prepare import clean_sessions
from viewlens.sources.tables import SESSIONS_SCHEMA, SIGNUPS_SCHEMA, SUBSCRIBERS_SCHEMA

D = dt.date


def sessions_of(spark, rows):
    landed = dt.datetime(2016, 4, 1)
    rows = [(u, c, dt.datetime(2016, m, d, 10), "1:00:00", landed, "made-up.csv") for u, c, m, d in rows]
    return clean_sessions(spark.createDataFrame(rows, SESSIONS_SCHEMA))


def people(spark, *ids):
    rows = [(i, "N", "S", "e@e.test", "female", "black", 30, "Gauteng" if i != 9 else "", "@h") for i in ids]
    return spark.createDataFrame(rows, SUBSCRIBERS_SCHEMA)


def signups(spark, rows):
    return spark.createDataFrame(rows, SIGNUPS_SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_tenure(spark):
    log = [(1, dt.datetime(2016, 3, 1, 23)), (1, dt.datetime(2016, 3, 9)), (2, None)]
    got = lifecycle.viewer_tenure(sessions_of(spark, [(1, "A", 3, 7), (1, "A", 3, 8), (1, "B", 3, 15)]), people(spark, 1, 1, 2), signups(spark, log))
    assert sorted(rows_of(got)) == [
        (1, D(2016, 3, 2), 29, 3, D(2016, 3, 7), D(2016, 3, 15), 8, 2, 1.5),
        (2, None, None, 0, None, None, None, 0, None),
    ]


def test_activation(spark):
    log = [(i, dt.datetime(2016, 3, 1)) for i in (1, 2, 3)] + [(4, dt.datetime(2016, 3, 10)), (5, dt.datetime(2015, 3, 1))]
    got = lifecycle.new_subscriber_activation(sessions_of(spark, [(1, "A", 3, 7), (2, "A", 3, 8), (3, "A", 2, 8), (4, "A", 3, 10)]), signups(spark, log))
    assert rows_of(got) == [(D(2016, 2, 29), 3, 1, 2, 66.7, True), (D(2016, 3, 7), 1, 1, 1, 100.0, False)]


def test_lapsed(spark):
    clean = sessions_of(spark, [(1, "CNN", 3, 2), (2, "CNN", 3, 3), (9, "CNN", 1, 3), (3, "CNN", 1, 3), (3, "CNN", 1, 4)])
    got = lifecycle.lapsed_viewers(clean, people(spark, 1, 1, 2, 3, 9)).select("user_id", "last_view_date", "days_silent", "total_sessions", "total_hours")
    assert rows_of(got) == [(3, D(2016, 1, 4), 87, 2, 2.0), (1, D(2016, 3, 2), 29, 1, 1.0)]


def test_growth_accounting(spark):
    clean = sessions_of(spark, [(1, "A", 1, 5), (1, "A", 2, 5), (1, "A", 2, 6), (2, "A", 1, 5), (2, "A", 1, 6), (2, "A", 3, 5), (3, "A", 3, 5)])
    assert rows_of(lifecycle.monthly_growth_accounting(clean)) == [
        (D(2016, 1, 1), 2, 2, 0, 0, 0, 3, 0, 3, 0, 0, 0),
        (D(2016, 2, 1), 1, 0, 1, 0, 1, 2, 3, 0, 0, 1, 2),
        (D(2016, 3, 1), 2, 1, 0, 1, 1, 2, 2, 1, 1, 0, 2),
    ]


def test_campaign(spark):
    # 4 January 2016 is a Monday.
    clean = sessions_of(spark, [(5, "A", 1, 4), (5, "B", 1, 4), (5, "B", 1, 11), (1, "A", 1, 5), (1, "A", 1, 6), (1, "B", 1, 5), (2, "C", 1, 5)])
    got = lifecycle.quiet_day_campaign(Audience(clean, people(spark, 1, 2, 5))).select("user_id", "total_sessions", "promoted_channel", "day_index")
    assert sorted(rows_of(got)) == [(1, 3, "B", 1.56), (2, 1, None, None)]
