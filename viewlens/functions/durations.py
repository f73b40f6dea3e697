"""Parsing of typed session lengths.

A session length arrives as text in one of two accepted forms:

* clock form, three runs of ASCII digits joined by two colons (``H:MM:SS``,
  ``25:0:0``); parts are not bounded, so ``0:90:00`` is ninety minutes;
* day-fraction form, ASCII digits with at most one decimal point that is not
  the last character (``0.0125``, ``.5``, ``5``), read as a number of days.

Anything else (empty, spaced, signed, exponent, non-ASCII digits, two parts,
free text) is unreadable and gives NULL.

Besides minutes as a double, the parsers give the length in whole
milliseconds.  Both forms are exact in milliseconds (a second is 1000 ms and a
day fraction is rounded to 0.0001 minute = 6 ms), so sums and means computed
from ``duration_ms`` do not depend on the order in which partitions are added.
Milliseconds are decimals, since a broken length can exceed a 64-bit integer;
such a length has the precision of a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns (Java regex; \A and \z anchor at the true ends, so a
# trailing newline does not slip through).
CLOCK_PATTERN = r"\A[0-9]+:[0-9]+:[0-9]+\z"
DAY_FRACTION_PATTERN = r"\A[0-9]*\.?[0-9]+\z"

MINUTES_PER_DAY = 1440
MS_PER_MINUTE = 60_000
MILLIS = "decimal(28,0)"  # lengths that need more digits, beyond 10**17 years, count as the largest value
LONGEST_MS = Decimal(10**28 - 1)

FORMAT_MISSING = "missing"
FORMAT_CLOCK = "clock"
FORMAT_DAY_FRACTION = "day_fraction"
FORMAT_UNREADABLE = "unreadable"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock(raw) -> Column:
    return _col(raw).rlike(CLOCK_PATTERN)


def is_day_fraction(raw) -> Column:
    return _col(raw).rlike(DAY_FRACTION_PATTERN)


def duration_format(raw) -> Column:
    """Which accepted form a raw value has: missing, clock, day_fraction or unreadable."""
    raw = _col(raw)
    return (
        F.when(raw.isNull(), F.lit(FORMAT_MISSING))
        .when(is_clock(raw), F.lit(FORMAT_CLOCK))
        .when(is_day_fraction(raw), F.lit(FORMAT_DAY_FRACTION))
        .otherwise(F.lit(FORMAT_UNREADABLE))
    )


def _day_fraction_minutes_decimal(raw: Column) -> Column:
    # Exact decimal product, rounded half away from zero to 4 places.
    days = raw.try_cast("decimal(30,16)")
    return F.round(days * F.lit(MINUTES_PER_DAY).cast("decimal(4,0)"), 4)


def parse_columns(raw, fmt=None, parts=None) -> dict[str, Column]:
    """Minutes and milliseconds from a raw value, given its already computed
    format and colon-split parts, so each pattern is matched once per row."""
    raw = _col(raw)
    fmt = duration_format(raw) if fmt is None else _col(fmt)
    parts = F.split(raw, ":") if parts is None else _col(parts)
    hd, md, sd = (F.get(parts, i).try_cast("double") for i in range(3))
    hl, ml, sl = (F.get(parts, i).try_cast("bigint") for i in range(3))
    clock_ms = F.try_add(
        F.try_add(F.try_multiply(hl, F.lit(3_600_000)), F.try_multiply(ml, F.lit(60_000))),
        F.try_multiply(sl, F.lit(1000)),
    )
    day_mins = _day_fraction_minutes_decimal(raw)
    is_c, is_f = fmt == FORMAT_CLOCK, fmt == FORMAT_DAY_FRACTION
    long_mins = raw.try_cast("double") * MINUTES_PER_DAY  # more days than the exact product holds
    ms = F.when(is_c, clock_ms).when(is_f, (day_mins * F.lit(MS_PER_MINUTE)).try_cast("bigint"))
    mins = F.when(is_c, hd * 60 + md + sd / 60).when(is_f, F.coalesce(day_mins.cast("double"), long_mins))
    longer = F.coalesce((mins * MS_PER_MINUTE).try_cast(MILLIS), F.lit(LONGEST_MS).cast(MILLIS))
    return {"duration_mins": mins, "duration_ms": F.when(is_c | is_f, F.coalesce(ms.cast(MILLIS), longer))}


def duration_minutes(raw) -> Column:
    """Session length in minutes as a double, NULL when unreadable.

    Clock form gives ``h*60 + m + s/60`` without rounding; day-fraction form
    gives ``days * 1440`` rounded half away from zero to 4 places.
    """
    return parse_columns(raw)["duration_mins"]


def duration_millis(raw) -> Column:
    """Session length in whole milliseconds (a decimal), NULL when unreadable."""
    return parse_columns(raw)["duration_ms"]


def total_millis(length="duration_ms") -> Column:
    """Sum of known lengths, which no single length can overflow; NULL if none is known."""
    return F.sum(_col(length).cast(MILLIS))
