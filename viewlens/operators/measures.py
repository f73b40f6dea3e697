"""Shared measures and the grouped roll-up behind most reports.

Reports are defined over the rows of the enriched session table: clean
sessions left-joined to subscriber profiles, where an id stored twice in the
profiles counts its sessions twice.  ``rollup`` computes the standard
measures (sessions, sessions with a known length, total milliseconds and
distinct users) for any grouping, in one of two ways:

* from a materialised enriched table, with a single grouped aggregate;
* from clean sessions and profiles, by first reducing sessions to one row per
  user and session-side group (partial aggregation happens before any
  shuffle, and a hot user such as a shared demo account shrinks to a handful
  of rows), then joining that reduced table to the profiles and aggregating
  again.  Profiles are reduced in the same way, to one row per user and
  profile-side group with its number of rows as weight.  When no profile column
  is needed, only the ids stored more than once are joined.

Both ways give identical results; the second never joins raw sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.calendar import WEEKDAYS, month_start, week_start
from viewlens.functions.classify import AGE_DEFAULT, age_group, day_type, genre, time_band
from viewlens.functions.durations import total_millis
from viewlens.functions.rounding import mean_minutes, ms_to_hours, ms_to_minutes, pct, sql_pct, sql_round_ratio
from viewlens.operators.prepare import enrich_sessions, profile_keys


@dataclass
class Audience:
    """The inputs of the audience reports.

    ``clean`` holds clean sessions (with ``duration_ms``), ``profiles`` the
    subscriber table as stored.  ``enriched``, when given, is a materialised
    result of ``enrich_sessions(clean, profiles)`` that reports may read
    instead of joining again.
    """

    clean: DataFrame
    profiles: DataFrame
    enriched: DataFrame | None = None

    def enriched_rows(self) -> DataFrame:
        return self.enriched if self.enriched is not None else enrich_sessions(self.clean, self.profiles)


# Grouping columns derived from session columns and from profile columns.
SESSION_DERIVED: dict[str, Callable[[], Column]] = {
    "time_band": lambda: time_band("local_hour"),
    "genre": lambda: genre("channel"),
    "day_type": lambda: day_type("day_of_week"),
    "month_start": lambda: month_start("view_date"),
    "week_start": lambda: week_start("view_date"),
}
PROFILE_DERIVED: dict[str, Callable[[], Column]] = {
    "age_group": lambda: age_group("age"),
}
PROFILE_COLUMNS = {"gender", "race", "age", "province", "social_handle", "name", "surname", "email"}


def _weekday_aggs(col: str, func) -> list[Column]:
    return [func(col, day).alias(day.lower()) for day in WEEKDAYS]


def rollup(
    audience: Audience,
    by: Sequence[str],
    *,
    session_filter: Column | None = None,
    profile_filter: Column | None = None,
    profile_derived: dict[str, Column] | None = None,
    session_derived: dict[str, Column] | None = None,
    weekdays: bool = False,
) -> DataFrame:
    """Standard measures per group of enriched session rows.

    Returns ``by`` plus ``sessions`` (rows), ``known`` (rows with a length),
    ``total_ms`` (sum of known lengths, NULL if none) and ``unique_users``
    (distinct non-NULL ``user_id``), and with ``weekdays`` one count column
    per weekday (``monday`` ... ``sunday``).

    ``session_filter`` and ``session_derived`` (extra grouping columns) may
    use clean-session columns; ``profile_filter`` and ``profile_derived`` may
    use profile columns too.
    """
    by = list(by)
    profile_derived = dict(profile_derived or {})
    session_derived = dict(session_derived or {})
    profile_side = set(PROFILE_DERIVED) | PROFILE_COLUMNS | set(profile_derived)

    if audience.enriched is not None:
        rows = audience.enriched
        if session_filter is not None:
            rows = rows.where(session_filter)
        rows = rows.withColumns(
            {d: SESSION_DERIVED[d]() for d in by if d in SESSION_DERIVED and d not in rows.columns}
        )
        rows = rows.withColumns(session_derived).withColumns(profile_derived)
        if profile_filter is not None:
            rows = rows.where(profile_filter)
        aggs = [
            F.count(F.lit(1)).alias("sessions"),
            F.count("duration_ms").alias("known"),
            total_millis().alias("total_ms"),
            F.count_distinct("user_id").alias("unique_users"),
        ]
        if weekdays:
            aggs += _weekday_aggs("day_of_week", lambda c, d: F.count_if(F.col(c) == d))
        return rows.groupBy(*by).agg(*aggs)

    clean = audience.clean
    if session_filter is not None:
        clean = clean.where(session_filter)
    session_by = [d for d in by if d not in profile_side]
    clean = clean.withColumns({d: SESSION_DERIVED[d]() for d in session_by if d in SESSION_DERIVED})
    clean = clean.withColumns(session_derived)
    part_aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count("duration_ms").alias("k"),
        total_millis().alias("ms"),
    ]
    if weekdays:
        part_aggs += [F.count_if(F.col("day_of_week") == d).alias(f"wd_{d.lower()}") for d in WEEKDAYS]
    parts = clean.groupBy("user_id", *session_by).agg(*part_aggs)

    if profile_filter is not None or any(d in profile_derived for d in by):
        rows = parts.join(profile_keys(audience.profiles), "user_id", "left")
        rows = rows.withColumns({d: make() for d, make in PROFILE_DERIVED.items()})
        rows = rows.withColumns(profile_derived)
        if profile_filter is not None:
            rows = rows.where(profile_filter)
        aggs = [
            F.sum("n").alias("sessions"),
            F.sum("k").alias("known"),
            F.sum("ms").alias("total_ms"),
            F.count_distinct("user_id").alias("unique_users"),
        ]
        if weekdays:
            aggs += [F.sum(f"wd_{d.lower()}").alias(d.lower()) for d in WEEKDAYS]
        return rows.groupBy(*by).agg(*aggs)

    # Each user meets each group once, with the number of its profile rows as weight.
    profile_by = [d for d in by if d in profile_side]
    known = audience.profiles.where(F.col("user_id").isNotNull()).withColumns({d: PROFILE_DERIVED[d]() for d in profile_by if d in PROFILE_DERIVED})
    copies = known.groupBy("user_id", *profile_by).agg(F.count(F.lit(1)).alias("copies"))
    if not profile_by:
        copies = copies.where(F.col("copies") > 1)  # other ids don't change the row count
    rows = parts.join(copies, "user_id", "left").withColumn("w", F.coalesce("copies", F.lit(1)))
    if "age_group" in profile_by:
        rows = rows.fillna(AGE_DEFAULT, ["age_group"])  # users without a profile
    w = F.col("w")
    aggs = [
        F.sum(F.col("n") * w).alias("sessions"),
        F.sum(F.col("k") * w).alias("known"),
        F.sum(F.col("ms") * w).alias("total_ms"),
        F.count("user_id").alias("unique_users"),
    ]
    if weekdays:
        aggs += [F.sum(F.col(f"wd_{d.lower()}") * w).alias(d.lower()) for d in WEEKDAYS]
    return rows.groupBy(*by).agg(*aggs)


def hours(places: int = 1, src: str = "total_ms") -> Column:
    return ms_to_hours(src, places)


def minutes(places: int = 1, src: str = "total_ms") -> Column:
    return ms_to_minutes(src, places)


def avg_mins(places: int = 2, total: str = "total_ms", known: str = "known") -> Column:
    return mean_minutes(total, known, places)


def share(col: str = "sessions", places: int = 1, partition: Sequence[str] = ()) -> Column:
    """Percentage of ``col`` within its partition of an aggregated result.

    Used on aggregated rows only (a handful to a few thousand groups), so the
    window's single partition stays small.
    """
    return pct(col, F.sum(col).over(Window.partitionBy(*partition)), places)


def counts_as_bigint(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("bigint") for c in cols})


# The standard measures as DuckDB SQL text, for reference queries over the
# enriched rows.
SQL_SESSIONS = "CAST(count(*) AS BIGINT)"
SQL_USERS = "CAST(count(DISTINCT user_id) AS BIGINT)"


def sql_total_mins(places: int = 1) -> str:
    return sql_round_ratio("sum(duration_ms)", "60000", places)


def sql_total_hours(places: int = 1) -> str:
    return sql_round_ratio("sum(duration_ms)", "3600000", places)


def sql_avg_mins(places: int = 2) -> str:
    return sql_round_ratio("sum(duration_ms)", "60000 * count(duration_ms)", places)


def sql_share(partition: str = "", places: int = 1) -> str:
    over = f"PARTITION BY {partition}" if partition else ""
    return sql_pct("count(*)", f"sum(count(*)) OVER ({over})", places)
