"""Exact rounding of ratios, half away from zero.

Reports round ratios of integers (counts, millisecond sums).  Dividing in
floating point first and rounding afterwards can land on the wrong side of a
tie (``29/200`` is 0.145 exactly but not as a double), so the quotient is
rounded with integer arithmetic on DECIMAL(38,0) values:
``round(n/d, p) = sign * floor((2*|n|*10^p + |d|) / (2*|d|)) / 10^p``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    # a >= 0, b > 0, both DECIMAL(38,0): exact integer quotient.
    return ((a - a % b) / b).cast("decimal(38,0)")


def round_ratio(numerator, denominator, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero; NULL if either is NULL or the divisor is 0."""
    n = _col(numerator).cast("decimal(38,0)")
    d = F.nullif(_col(denominator).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    scale = F.lit(10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(two * an * scale + ad, two * ad)
    value = q.cast("double") / F.lit(float(10**places))
    negative = ((n < 0) != (d < 0)) & (q > 0)
    return F.when(negative, -value).otherwise(value)


def pct(part, whole, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return round_ratio(_col(part).cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"), whole, places)


def ms_to_minutes(total_ms, places: int) -> Column:
    return round_ratio(total_ms, F.lit(60_000), places)


def ms_to_hours(total_ms, places: int) -> Column:
    return round_ratio(total_ms, F.lit(3_600_000), places)


def mean_minutes(total_ms, known, places: int = 2) -> Column:
    """Mean length in minutes of ``known`` sessions totalling ``total_ms``."""
    return round_ratio(total_ms, _col(known).cast("decimal(38,0)") * F.lit(60_000).cast("decimal(38,0)"), places)


def sql_round_ratio(numerator: str, denominator: str, places: int) -> str:
    """The same exact rounding written as DuckDB SQL text, for reference queries."""
    scale = 10**places
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"NULLIF(CAST(({denominator}) AS HUGEINT), 0)"
    q = f"((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) AND {q} > 0 "
        f"THEN -(CAST({q} AS DOUBLE) / {float(scale)}) ELSE CAST({q} AS DOUBLE) / {float(scale)} END)"
    )


def sql_pct(part: str, whole: str, places: int = 1) -> str:
    return sql_round_ratio(f"100 * CAST(({part}) AS HUGEINT)", whole, places)
