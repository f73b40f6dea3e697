"""What moved the audience: the effect of an event on a channel's fans, and the
days on which a channel's share of viewing changed its level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.lifecycle import AS_OF, FROM_DATE
from viewlens.operators.prepare import CLEAN_CTE

EVENT_CHANNEL = "ICC Cricket World Cup 2011"
EVENT_DATE = dt.date(2016, 3, 1)
PLACEBO_DATE = dt.date(2016, 2, 1)
ORDERS = 20_000  # random orders that a shift is compared with
MAX_P = 0.01


def event_effect(
    clean: DataFrame, channel: str = EVENT_CHANNEL, event: dt.date = EVENT_DATE, placebo: dt.date = PLACEBO_DATE, days: int = 28
) -> DataFrame:
    """Extra sessions that an event brought from a channel's fans, with a 95% interval.

    Fans watched the channel in the ``days`` before the event.  They are
    compared with viewers who had as many sessions in that time, but none on the
    channel.  The same is worked out for a date without an event, where the
    effect should be near zero.  Groups with fewer than two fans or two others
    are left out.
    """
    spark = clean.sparkSession
    dates = spark.createDataFrame([(event, False), (placebo, True)], "start_date date, is_placebo boolean")
    offset = F.datediff("view_date", "start_date")
    rows = clean.where("user_id is not null").select("user_id", "view_date", (F.col("channel") == channel).alias("on_channel"))
    rows = rows.withColumn("start_date", F.explode(F.array(F.lit(event), F.lit(placebo)))).where(offset.between(-days, days - 1))
    viewers = rows.groupBy("start_date", "user_id").agg(
        F.count_if(offset < 0).alias("before"), F.count_if((offset < 0) & F.col("on_channel")).alias("fan"), F.count_if(offset >= 0).alias("after")
    )
    fan = F.col("fan") > 0
    groups = viewers.where("before > 0").groupBy("start_date", "before").agg(
        F.count_if(fan).alias("fans"),
        F.count_if(~fan).alias("others"),
        *(measure(F.when(of, F.col("after"))).alias(f"{name}_{who}") for who, of in (("fans", fan), ("others", ~fan)) for name, measure in (("mean", F.avg), ("var", F.var_samp))),
    )
    groups = groups.where("fans > 1 and others > 1")
    noise = F.col("fans") * F.col("fans") * (F.col("var_fans") / F.col("fans") + F.col("var_others") / F.col("others"))
    totals = groups.groupBy("start_date").agg(
        F.sum("fans").alias("fans"),
        F.sum("others").alias("others"),
        F.sum(F.col("fans") * (F.col("mean_fans") - F.col("mean_others"))).alias("extra_sessions"),
        F.sqrt(F.sum(noise)).alias("error"),
    )
    per_fan, margin = F.col("extra_sessions") / F.col("fans"), 1.96 * F.col("error") / F.col("fans")
    return dates.join(totals, "start_date", "left").select(
        "start_date", "is_placebo",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("fans", "others")),
        per_fan.alias("extra_per_fan"), "extra_sessions", (per_fan - margin).alias("low"), (per_fan + margin).alias("high"),
    )


def find_shifts(values: np.ndarray, orders: int = ORDERS, max_p: float = MAX_P) -> list[tuple[int, float, float, float]]:
    """Places where a series moves to a new level: (place, mean before, mean after, p-value).

    A stretch is cut where the values before the cut differ most, in sum, from
    its mean.  The cut stands if few random orders of the same values have one
    as clear; then both sides are searched in the same way.
    """
    found, stretches = [], [(0, len(values))]
    while stretches:
        begin, end = stretches.pop()
        if end - begin < 2:
            continue
        part = values[begin:end]
        around = part - part.mean()
        sums = np.abs(np.cumsum(around)[:-1])
        least = sums.max() - 1e-9 * np.abs(part).max()  # sums that differ by rounding only are equal
        rng, clear = np.random.default_rng(len(part)), 0
        for done in range(0, orders, 1000):
            mixed = rng.permuted(np.tile(around, (min(1000, orders - done), 1)), axis=1)
            clear += int((np.abs(np.cumsum(mixed, axis=1)[:, :-1]).max(axis=1) >= least).sum())
        if clear <= max_p * orders:
            cut = int(np.argmax(sums >= least)) + 1
            found.append((begin + cut, float(part[:cut].mean()), float(part[cut:].mean()), clear / orders))
            stretches += [(begin, begin + cut), (begin + cut, end)]
    return sorted(found)


def audience_shifts(clean: DataFrame, from_date: dt.date = FROM_DATE, to_date: dt.date = AS_OF) -> DataFrame:
    """Days on which a channel's share of all sessions moved to a new level.

    A channel's series has one value for each day with sessions, 0 included; a
    task searches the series of one channel.
    """
    counts = clean.where(F.col("view_date").between(F.lit(from_date), F.lit(to_date))).groupBy("view_date", "channel").agg(F.count(F.lit(1)).alias("n"))
    totals = {r.view_date: r.n for r in counts.groupBy("view_date").agg(F.sum("n").alias("n")).collect()}  # one row for each day
    days = sorted(totals)

    def search(table: pa.Table) -> pa.Table:
        values = np.zeros(len(days))
        for day, n in zip(table.column("view_date").to_pylist(), table.column("n").to_pylist(), strict=True):
            values[days.index(day)] = 100 * n / totals[day]
        shifts = [(table.column("channel")[0].as_py(), days[at], *rest) for at, *rest in find_shifts(values)]
        types = [pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.float64()]
        columns = zip(*shifts, strict=True) if shifts else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["channel", "shift_date", "pct_before", "pct_after", "p_value"])

    schema = "channel string, shift_date date, pct_before double, pct_after double, p_value double"
    return counts.where("channel is not null").groupBy("channel").applyInArrow(search, schema)


EVENT_EFFECT_SQL = f"""WITH {CLEAN_CTE},
dates AS (SELECT * FROM (VALUES (DATE '2016-03-01', false), (DATE '2016-02-01', true)) d(start_date, is_placebo)),
people AS (SELECT start_date, user_id, count(*) FILTER (view_date < start_date) AS before,
                  count(*) FILTER (view_date < start_date AND channel = '{EVENT_CHANNEL}') > 0 AS fan,
                  count(*) FILTER (view_date >= start_date) AS after
           FROM clean JOIN dates ON view_date >= start_date - 28 AND view_date < start_date + 28
           WHERE user_id IS NOT NULL GROUP BY ALL HAVING before > 0),
matched AS (SELECT start_date, before, count(*) FILTER (fan) AS f, count(*) FILTER (NOT fan) AS o,
                   avg(after) FILTER (fan) - avg(after) FILTER (NOT fan) AS diff,
                   var_samp(after) FILTER (fan) / f + var_samp(after) FILTER (NOT fan) / o AS noise
            FROM people GROUP BY ALL HAVING f > 1 AND o > 1),
sums AS (SELECT start_date, sum(f) AS fans, sum(o) AS others, sum(f * diff) / sum(f) AS extra, sqrt(sum(f * f * noise)) / sum(f) AS error
         FROM matched GROUP BY ALL)
SELECT start_date, is_placebo, CAST(coalesce(fans, 0) AS BIGINT) AS fans, CAST(coalesce(others, 0) AS BIGINT) AS others,
       extra AS extra_per_fan, extra * fans AS extra_sessions, extra - 1.96 * error AS low, extra + 1.96 * error AS high
FROM dates LEFT JOIN sums USING (start_date)"""
