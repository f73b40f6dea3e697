"""Sequences of channels that many viewers follow over time.

Sequences grow by one channel at a time, and only those that enough viewers
follow grow further.  A viewer's history is one row, so each round reads the
histories once and exchanges nothing but counts.  The histories of busy accounts
stay apart as single views, and growing their sequences is a join within one
day: no task holds the whole history of a busy account.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.rounding import pct
from viewlens.session import saved

LONGEST_HISTORY = 2000  # views of one viewer that are kept in one row
VIEWERS_AT_ONCE = 1000
_COUNTS = "sequence array<string>, viewers long"


def _count_followers(candidates: set[tuple[str, ...]]):
    """A function for ``mapInArrow`` that counts how many of the histories follow each candidate."""
    following = defaultdict(set)
    for sequence in candidates:
        for i, channel in enumerate(sequence):
            following[sequence[:i]].add(channel)

    def count(batches):
        viewers = Counter()

        def grow(sequence, begin, end, places, after):
            # begin, end: for each viewer who follows the sequence, the views after its first completion.
            for channel in following[sequence] & places.keys():
                found = places[channel][np.searchsorted(places[channel], begin)]
                have, longer = found < end, (*sequence, channel)
                if longer in candidates:
                    viewers[longer] += int(have.sum())
                elif have.any():
                    grow(longer, after[found[have]], end[have], places, after)

        for batch in batches:
            for first in range(0, batch.num_rows, VIEWERS_AT_ONCE):
                views = batch.column("views").slice(first, VIEWERS_AT_ONCE)
                ends = np.cumsum(views.value_lengths().to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                at, channel = views.flatten().flatten()
                at, channel = at.cast(pa.int64()).to_numpy(), channel.dictionary_encode()
                # Views that start together are one moment, and the next channel comes after it.
                new = np.concatenate([[True], at[1:] != at[:-1]])
                new[begins] = True
                after = np.append(np.flatnonzero(new)[1:], len(at))[np.cumsum(new) - 1]
                codes = channel.indices.to_numpy()
                order, sizes = np.argsort(codes, kind="stable"), np.bincount(codes)
                places = dict(zip(channel.dictionary.to_pylist(), (np.append(p, len(at)) for p in np.split(order, np.cumsum(sizes)[:-1]))))
                grow((), begins, ends, places, after)
        yield pa.RecordBatch.from_arrays([pa.array([list(s) for s in viewers], pa.list_(pa.string())), pa.array(list(viewers.values()), pa.int64())], ["sequence", "viewers"])

    return count


def first_on_later_days(views: DataFrame) -> DataFrame:
    """For each day of a viewer, when they first watch each channel on a later day: (user_id, day, channel, next_at)."""
    firsts = views.groupBy("user_id", "day", "channel").agg(F.min("next_at").alias("first"))
    grid = firsts.select("user_id", "day").distinct().join(firsts.select("user_id", "channel").distinct(), "user_id")
    later = Window.partitionBy("user_id", "channel").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    found = grid.join(firsts, ["user_id", "day", "channel"], "left").withColumn("next_at", F.last("first", ignorenulls=True).over(later))
    return found.select("user_id", "day", "channel", "next_at").where("next_at is not null")


def channel_sequences(sessions: DataFrame, min_pct: float = 5) -> DataFrame:
    """Sequences of two or more channels that at least ``min_pct`` percent of all viewers follow.

    A viewer follows a sequence if they have sessions on its channels in this
    order, each starting later than the one before; other sessions may lie
    between.  Returns (sequence, channels, viewers, pct_of_viewers).  Sessions
    without a viewer or channel do not count; those without a start count only
    towards the number of viewers.  Repeated sessions change nothing.
    """
    if min_pct <= 0:
        raise ValueError("min_pct must be above 0")
    views = sessions.where("user_id is not null and channel is not null").select("user_id", "channel", F.col("local_ts").alias("at"))
    sizes = saved(views.groupBy("user_id").agg(F.count("at").alias("views")), "history-sizes")
    total, busy = sizes.count(), F.broadcast(sizes.where(F.col("views") > LONGEST_HISTORY).select("user_id"))
    enough = F.col("viewers") * 100 >= F.lit(min_pct) * total
    views = views.where("at is not null")
    histories = views.join(busy, "user_id", "left_anti").groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("at", "channel"))).alias("views"))
    histories = saved(histories.select("views"), "histories")
    single = saved(views.join(busy, "user_id", "left_semi").distinct().select("user_id", F.to_date("at").alias("day"), "channel", F.col("at").alias("next_at")), "busy-views")
    later = saved(first_on_later_days(single), "later-days")

    # For busy accounts one row says when they first complete a sequence.
    reached = single.groupBy("user_id", F.array("channel").alias("sequence")).agg(F.min("next_at").alias("at"))
    counts = histories.select(F.explode(F.array_distinct("views.channel")).alias("channel")).groupBy(F.array("channel").alias("sequence")).agg(F.count("*").alias("viewers"))
    found = []
    while True:
        counts = counts.unionByName(reached.groupBy("sequence").agg(F.count("*").alias("viewers")))
        frequent = saved(counts.groupBy("sequence").agg(F.sum("viewers").alias("viewers")).where(enough), "frequent-sequences")
        found.append(frequent)
        known = {tuple(r.sequence) for r in frequent.select("sequence").toLocalIterator()}
        # Whoever follows a sequence also follows it without its first channel.
        ends = defaultdict(list)
        for s in known:
            ends[s[:-1]].append(s[-1])
        candidates = {(*s, c) for s in known for c in ends[s[1:]]}
        if not candidates:
            break
        counts = histories.mapInArrow(_count_followers(candidates), _COUNTS)
        reached = reached.join(F.broadcast(frequent), "sequence", "left_semi").withColumn("day", F.to_date("at"))
        longer = reached.join(single, ["user_id", "day"]).where("next_at > at").unionByName(reached.join(later, ["user_id", "day"]))
        longer = longer.groupBy("user_id", F.concat("sequence", F.array("channel")).alias("sequence")).agg(F.min("next_at").alias("at"))
        reached = saved(longer, "busy-sequences")
    sequences = reduce(DataFrame.unionAll, found).where("size(sequence) > 1")
    return sequences.select(
        F.array_join("sequence", " > ").alias("sequence"),
        F.size("sequence").alias("channels"),
        "viewers",
        pct("viewers", F.lit(total), 2).alias("pct_of_viewers"),
    )
