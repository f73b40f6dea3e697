"""Survival, event effects, shifts, reach and table differences on made-up rows with known answers."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from viewlens.operators import changes, impact, lifecycle, reach
from viewlens.plans import jobs, reports

DAY = dt.timedelta(days=1)
PROFILE = "user_id long, name string, surname string, email string, gender string, race string, age int, province string, social_handle string"


def test_survival_equals_a_worked_example(spark):
    start = dt.date(2016, 1, 1)
    # Days after signup on which ten viewers were last seen; None still watches on the last day.
    last = [0, 5, 5, 10, 20, None, None, None, 30, None]
    signups = [(i, dt.datetime(2015, 12, 31, 22) + (i % 2) * dt.timedelta(hours=1)) for i in range(10)]
    sessions = [(i, start) for i in range(10)] + [(i, dt.date(2016, 3, 31) if n is None else start + n * DAY) for i, n in enumerate(last)]
    sessions += [(99, start), (3, dt.date(2016, 4, 2)), (0, start - DAY)]
    got = lifecycle.subscriber_survival(
        spark.createDataFrame(sessions * 2, "user_id long, view_date date"),
        spark.createDataFrame([*signups, signups[0], (50, None), (None, signups[0][1])], "user_id long, signed_up_at timestamp_ntz"),
    ).orderBy("day").collect()
    assert [(r.signup_month, r.day, r.at_risk, r.stopped) for r in got] == [(start, 0, 10, 1), (start, 5, 9, 2), (start, 10, 7, 1), (start, 20, 6, 1), (start, 30, 5, 1)]
    assert [r.survival for r in got] == pytest.approx([0.9, 0.7, 0.6, 0.5, 0.4])
    # Until the first viewer is censored the estimate is a plain share, and Greenwood's error that of a share.
    for r in got:
        margin = 1.96 * math.sqrt(r.survival * (1 - r.survival) / 10)
        assert (r.low, r.high) == pytest.approx((max(0, r.survival - margin), min(1, r.survival + margin)))


def test_events_with_an_effect_are_told_from_quiet_dates(spark):
    rng, rows = random.Random(1), []
    for user in range(1200):
        fan, rate = user % 3 == 0, rng.choice([0.1, 0.2])
        for n in range(-60, 28):
            extra = 0.1 if fan and n >= 0 else 0
            if rng.random() < rate + extra:
                rows.append((user, impact.EVENT_CHANNEL if fan and rng.random() < 0.5 else "other", impact.EVENT_DATE + n * DAY))
    event, placebo = impact.event_effect(spark.createDataFrame(rows, "user_id long, channel string, view_date date")).orderBy("is_placebo").collect()
    assert event.low < 2.8 < event.high and event.low > 1.5
    assert placebo.low < 0 < placebo.high and abs(placebo.extra_per_fan) < 0.6
    empty = impact.event_effect(spark.createDataFrame([], "user_id long, channel string, view_date date")).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, None, None, None, None)] * 2


def test_planted_shifts_are_found_and_noise_gives_few():
    rng = np.random.default_rng(1)
    levels = np.repeat([10.0, 14.0, 9.0], 30) + rng.normal(0, 1, 90)
    found = impact.find_shifts(levels)
    assert [place for place, *_ in found] == [30, 60] and all(p <= 0.01 for *_, p in found)
    assert found[0][1] == pytest.approx(levels[:30].mean())
    assert sum(bool(impact.find_shifts(rng.normal(0, 1, 90), orders=2000)) for _ in range(200)) <= 8
    assert impact.find_shifts(np.full(90, 0.1)) == impact.find_shifts(np.ones(1)) == []


def test_audience_shifts_use_shares_of_each_day(spark):
    rows = []
    for n in range(60):  # everybody watches twice as much from day 20 on, but only one channel gains
        more = 2 if n >= 20 else 1
        rows += [("steady", dt.date(2016, 1, 1) + n * DAY)] * (20 * more + n % 2) + [(None, dt.date(2016, 1, 1) + n * DAY)] * (60 * more)
        rows += [("gains", dt.date(2016, 1, 1) + n * DAY)] * (5 if n >= 40 else 0)
    got = impact.audience_shifts(spark.createDataFrame(rows, "channel string, view_date date")).where("channel = 'gains'").collect()
    assert [(r.shift_date, r.pct_before) for r in got] == [(dt.date(2016, 2, 10), 0)]
    assert got[0].pct_after == pytest.approx(100 * 5 / 165.5, rel=0.01)


def test_reach_of_any_period_is_within_five_percent(spark, data_dir):
    clean = reports.clean(spark, f"{data_dir}/sf0.01")
    watched, sessions = defaultdict(set), defaultdict(int)
    for r in clean.select("user_id", "channel", "view_date").collect():
        sessions[r.view_date, r.channel] += 1
        watched[r.view_date, r.channel] |= {r.user_id} - {None}
    dates, channels = sorted({d for d, _ in sessions}), {c for _, c in sessions}
    got = {(r.view_date, r.channel): (r.sessions, r.approx_viewers) for r in jobs.rolling_channel_reach_job(spark, f"{data_dir}/sf0.01").collect()}
    expected = 0
    for date in dates:
        for channel in channels:
            period = [(date - n * DAY, channel) for n in range(28) if (date - n * DAY, channel) in sessions]
            if period:
                expected += 1
                exact = len(set().union(*(watched[key] for key in period)))
                assert got[date, channel][0] == sum(sessions[key] for key in period)
                assert abs(got[date, channel][1] - exact) <= 0.05 * exact
    assert len(got) == expected
    first, last = dates[3], dates[50]
    for r in reach.reach_between(reach.daily_summaries(clean), first, last).collect():
        exact = len(set().union(*(users for (d, c), users in watched.items() if c == r.channel and first <= d <= last)))
        assert abs(r.approx_viewers - exact) <= 0.05 * exact


def test_differences_turn_one_version_into_the_other(spark):
    row = lambda i, name, age=None: (i, name, None, "", "None", None, age, "x", None)
    old = [row(1, "a")] * 3 + [row(2, "b"), row(None, "c"), row(None, "c"), row(4, "same", 5)]
    new = [row(1, "a"), row(2, "B"), row(2, "B"), row(None, "c"), row(4, "same", 5)]
    a, b = spark.createDataFrame(old, PROFILE), spark.createDataFrame(new, PROFILE)
    found = changes.table_differences(a, b)
    assert {(r.change, r.copies, r.user_id, r.name) for r in found.collect()} == {("delete", 2, 1, "a"), ("delete", 1, 2, "b"), ("insert", 2, 2, "B"), ("delete", 1, None, "c")}
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(changes.apply_differences(a, found).collect()) == order(new)
    assert changes.table_differences(a, a).isEmpty()
