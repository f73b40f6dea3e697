"""Channel sequences against a search through every viewer's sessions."""

import datetime as dt
import random

import pytest

from viewlens.operators import journeys

COLUMNS = "user_id long, channel string, local_ts timestamp_ntz"


def follows(sessions, sequence):
    """Whether sessions (time, channel) hold the sequence at strictly increasing times."""
    last = dt.datetime.min
    for channel in sequence:
        later = [at for at, name in sessions if name == channel and at > last]
        if not later:
            return False
        last = min(later)
    return True


@pytest.mark.parametrize("min_pct", [12, 30])
def test_sequences_equal_a_search_through_all_sessions(spark, min_pct):
    rng, start, rows = random.Random(3), dt.datetime(2016, 1, 4, 20), []
    for user in range(40):
        for _ in range(60 if user == 0 else rng.randrange(1, 9)):
            # Few distinct times, so that sessions often start together, within a day and across days.
            at = start + dt.timedelta(hours=rng.choice([0, 1, 2, 5, 30, 31, 80]))
            rows.append((user, rng.choice(["a", "a", "b", "B", "é x", "rare" if user < 3 else "a"]), at))
    rows += rows[:50] + [(None, "a", start), (1, None, start), (99, "a", None)]
    viewers = {}
    for user, channel, at in rows:
        if user is not None and channel is not None:
            viewers.setdefault(user, set()).update([(at, channel)] if at else [])
    expected, grown = {}, [(c,) for c in ("a", "b", "B", "é x", "rare")]
    while grown:
        grown = [(*s, c) for s in grown for c in ("a", "b", "B", "é x", "rare")]
        counts = {s: sum(follows(v, s) for v in viewers.values()) for s in grown}
        grown = [s for s, n in counts.items() if 100 * n >= min_pct * len(viewers)]
        expected |= {" > ".join(s): (len(s), counts[s]) for s in grown}
    got = journeys.channel_sequences(spark.createDataFrame(rows, COLUMNS), min_pct).collect()
    assert {r.sequence: (r.channels, r.viewers) for r in got} == expected and len(got) == len(expected) > 2
    assert all(r.pct_of_viewers == pytest.approx(100 * r.viewers / len(viewers), abs=0.00501) for r in got)


def test_no_sessions_give_no_sequences(spark):
    assert journeys.channel_sequences(spark.createDataFrame([], COLUMNS)).collect() == []


def test_busy_accounts_follow_the_same_sequences(spark, monkeypatch):
    monkeypatch.setattr(journeys, "LONGEST_HISTORY", 5)
    test_sequences_equal_a_search_through_all_sessions(spark, 12)


def test_no_stored_table_outgrows_the_sessions(spark, monkeypatch):
    start, stored, saved = dt.datetime(2016, 1, 4, 20), [], journeys.saved

    def counted(df, purpose):
        table = saved(df, purpose)
        stored.append(table.count())
        return table

    monkeypatch.setattr(journeys, "saved", counted)
    rng = random.Random(4)
    rows = [(user, channel, start + dt.timedelta(hours=i)) for user in range(60) for i, channel in enumerate(rng.sample("aabbccddeeff", 12))]
    assert journeys.channel_sequences(spark.createDataFrame(rows, COLUMNS), 75).count() > 0
    assert max(stored) <= len(rows)
