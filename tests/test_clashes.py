"""Shared viewing time of channels, against a count of every second."""

import datetime as dt
import random
from collections import Counter

import pytest

from viewlens.operators import clashes

COLUMNS = "channel string, local_ts timestamp_ntz, duration_ms long"


@pytest.mark.parametrize(("changes", "cells"), [(50_000, 2_000_000), (7, 20)])
def test_shared_time_equals_a_count_of_every_second(spark, monkeypatch, changes, cells):
    monkeypatch.setattr(clashes, "SLICE_CHANGES", changes)  # 7 cuts busy hours into many slices
    monkeypatch.setattr(clashes, "CELLS", cells)
    rng, start, rows = random.Random(1), dt.datetime(2016, 1, 4, 22), []
    for _ in range(250):
        second = rng.choice([0, 3600, rng.randrange(10_000), rng.randrange(90_000)])
        length = rng.choice([None, 0, 1, 30, 600, 3600, 5000, 86_400, 86_401])
        rows.append((rng.choice(["b", "B", "é", "z", None]), second, length))
    sessions = [(c, start + dt.timedelta(seconds=s), None if n is None else n * 1000) for c, s, n in rows]
    playing = Counter()
    for channel, second, length in rows:
        if channel and length and length <= 86_400:
            playing.update((s, channel) for s in range(second, second + length))
    mins, shared = Counter(), Counter()
    for (second, channel), n in playing.items():
        hour = (22 + second // 3600) % 24
        mins[channel, hour] += n
        for other in ("B", "b", "z", "é"):
            if channel < other and (second, other) in playing:
                shared[channel, other, hour] += min(n, playing[second, other])
    expected = {(a, b, h): (mins[a, h] / 60, mins[b, h] / 60, n / 60) for (a, b, h), n in shared.items()}
    got = clashes.channel_clashes(spark.createDataFrame(sessions, COLUMNS)).collect()
    assert {tuple(r)[:3] for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]], abs=1e-9)
