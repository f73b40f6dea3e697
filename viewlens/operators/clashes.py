"""How much audience channels compete for at the same time.

Each session is cut at full hours.  A busy hour is cut further into slices of
equal length, and every slice is told how many sessions of each channel are
already running when it begins.  So a task holds one slice, however many
sessions an hour has, and each moment is counted once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.durations import MS_PER_MINUTE

HOUR_MICROS = 3_600_000_000
SLICE_CHANGES = 50_000  # starts and ends of sessions in one slice, about
CELLS = 2_000_000  # moments times channels that are compared at once


def hourly_pieces(sessions: DataFrame, longest_minutes: int) -> DataFrame:
    """The part of each session in each hour: (channel, hour, begin, end), in microseconds of that hour."""
    kept = sessions.where(f"channel is not null and duration_ms > 0 and duration_ms <= {longest_minutes * MS_PER_MINUTE}")
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("local_ts"))
    kept = kept.select("channel", start.alias("start"), (start + F.col("duration_ms").cast("bigint") * 1000).alias("stop"))
    whole = lambda moment: f"(({moment}) - pmod({moment}, {HOUR_MICROS})) div {HOUR_MICROS}"  # rounds down before 1970 too
    pieces = kept.select("channel", "start", "stop", F.explode(F.expr(f"sequence({whole('start')}, {whole('stop - 1')})")).alias("hour"))
    begins = F.col("hour") * HOUR_MICROS
    return pieces.select("channel", "hour", (F.greatest("start", begins) - begins).alias("begin"), (F.least("stop", begins + HOUR_MICROS) - begins).alias("end"))


def sliced_changes(pieces: DataFrame) -> DataFrame:
    """Changes in each channel's number of sessions: (hour, slice, slice_end, channel, at, change).

    The sessions that run into a slice from earlier ones are a change at its beginning.
    """
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).cast("bigint").alias("change"))
    changes = pieces.select("hour", "channel", F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).cast("bigint").alias("change")), ends)))
    changes = changes.where(F.col("at") < HOUR_MICROS).groupBy("hour", "channel", "at").agg(F.sum("change").alias("change"))
    slices = changes.groupBy("hour").agg(F.ceil(F.count(F.lit(1)) / SLICE_CHANGES).alias("slices"))
    changes = changes.join(slices, "hour").withColumn("slice", F.expr(f"at * slices div {HOUR_MICROS}"))

    in_order = Window.partitionBy("hour", "channel").orderBy("slice")
    totals = changes.groupBy("hour", "slices", "channel", "slice").agg(F.sum("change").alias("change"))
    running = totals.select(
        "hour", "slices", "channel",
        F.sum("change").over(in_order).alias("change"),
        F.expr("slice + 1").alias("next"),
        F.coalesce(F.lead("slice").over(in_order), F.col("slices") - 1).alias("last"),
    )
    carried = running.where("change > 0 and next <= last").select("hour", "slices", "channel", "change", F.explode(F.sequence("next", "last")).alias("slice"))
    # The first microsecond that belongs to a slice.
    first = lambda number: f"({number} * {HOUR_MICROS} + slices - 1) div slices"
    columns = ["hour", "slice", F.expr(first("(slice + 1)")).alias("slice_end"), "channel"]
    return changes.select(*columns, "at", "change").unionAll(carried.select(*columns, F.expr(first("slice")), "change"))


def shared_time(table: pa.Table) -> pa.Table:
    """Microseconds of one slice that each two channels share: the smaller number of sessions, over time."""
    at, change = table.column("at").to_numpy(), table.column("change").to_numpy()
    names, channel = np.unique(np.array([c.encode() for c in table.column("channel").to_pylist()], object), return_inverse=True)
    moments, place = np.unique(at, return_inverse=True)
    lengths = np.diff(np.append(moments, table.column("slice_end")[0].as_py()))
    order = np.argsort(place, kind="stable")
    place, channel, change = place[order], channel[order], change[order]
    level = np.zeros(len(names), np.int64)
    shared = np.zeros((len(names), len(names)), np.int64)
    step = max(1, CELLS // len(names))
    for begin in range(0, len(moments), step):
        a, b = np.searchsorted(place, [begin, begin + step])
        levels = np.zeros((min(step, len(moments) - begin), len(names)), np.int64)
        np.add.at(levels, (place[a:b] - begin, channel[a:b]), change[a:b])
        levels = np.cumsum(levels, axis=0) + level
        level = levels[-1]
        for one in range(len(names) - 1):
            shared[one, one + 1 :] += lengths[begin : begin + step] @ np.minimum(levels[:, one, None], levels[:, one + 1 :])
    one, two = np.nonzero(shared)
    text = lambda picked: pa.array([names[i].decode() for i in picked], pa.string())
    hours = np.full(len(one), table.column("hour")[0].as_py())
    return pa.table([text(one), text(two), pa.array(hours, pa.int64()), pa.array(shared[one, two])], ["channel_a", "channel_b", "hour", "shared"])


def channel_clashes(sessions: DataFrame, longest_minutes: int = 1440) -> DataFrame:
    """Per pair of channels and local hour of day, the minutes of each and those they share.

    ``sessions`` holds clean sessions, each once.  Sessions without a channel or
    a length, or longer than ``longest_minutes``, don't count.  At each moment
    two channels share the smaller of their numbers of sessions in progress.
    Pairs that never run at the same moment in an hour of the day have no row.
    """
    pieces = hourly_pieces(sessions, longest_minutes)
    exact = lambda column: F.sum(F.col(column).cast("decimal(20,0)"))
    hour_of_day = F.pmod("hour", F.lit(24)).cast("int").alias("local_hour")
    minutes = lambda column: (F.col(column).cast("double") / 60_000_000)
    shared = sliced_changes(pieces).groupBy("hour", "slice").applyInArrow(shared_time, "channel_a string, channel_b string, hour bigint, shared bigint")
    shared = shared.groupBy("channel_a", "channel_b", hour_of_day).agg(exact("shared").alias("shared"))
    watched = pieces.withColumn("length", F.col("end") - F.col("begin")).groupBy("channel", hour_of_day).agg(exact("length").alias("watched"))
    one, two = (watched.select(F.col("channel").alias(f"channel_{x}"), "local_hour", minutes("watched").alias(f"mins_{x}")) for x in "ab")
    return shared.join(one, ["channel_a", "local_hour"]).join(two, ["channel_b", "local_hour"]).select(
        "channel_a", "channel_b", "local_hour", "mins_a", "mins_b", minutes("shared").alias("shared_mins")
    )
