"""Cleaning and enrichment of viewing sessions.

``clean_sessions`` keeps every dated row (repeats, NULL users, NULL channels
and unreadable durations included), shifts it to local time, adds calendar
fields and parses the typed length.  ``enrich_sessions`` attaches subscriber
profiles with a left join and classifies each session.  Neither collects,
caches or calls Python per row; both are narrow projections plus, for
enrichment, one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.calendar import DEFAULT_OFFSET_MINUTES, calendar_columns, to_local
from viewlens.functions.classify import age_group, genre, time_band
from viewlens.functions.durations import duration_format, parse_columns

CLEAN_COLUMNS = [
    "user_id",
    "channel",
    "local_ts",
    "local_hour",
    "month_num",
    "day_of_week",
    "month_name",
    "view_date",
    "week_num",
    "duration_mins",
]
PROFILE_ATTRIBUTES = ["gender", "race", "age", "province", "social_handle"]
ENRICHED_COLUMNS = CLEAN_COLUMNS + PROFILE_ATTRIBUTES + ["age_group", "time_band", "genre"]


def clean_sessions(sessions: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Dated sessions in local time with calendar fields and parsed lengths.

    Adds ``duration_ms`` (exact whole milliseconds) next to ``duration_mins``;
    measures aggregate the integer column so totals are exact.
    """
    local = sessions.where(F.col("started_at").isNotNull()).select(
        "user_id",
        "channel",
        to_local("started_at", offset_minutes).alias("local_ts"),
        "duration_raw",
        duration_format("duration_raw").alias("_fmt"),
        F.split("duration_raw", ":").alias("_parts"),
    )
    return local.select(
        "user_id",
        "channel",
        "local_ts",
        *[c.alias(n) for n, c in calendar_columns("local_ts").items()],
        *[c.alias(n) for n, c in parse_columns("duration_raw", "_fmt", "_parts").items()],
    )


def rejected_sessions(sessions: DataFrame) -> DataFrame:
    """Raw rows that cleaning sets aside: those without a start time."""
    return sessions.where(F.col("started_at").isNull())


def profile_keys(profiles: DataFrame, columns=PROFILE_ATTRIBUTES) -> DataFrame:
    """Profile rows that can match a session (non-NULL id), with the given columns."""
    return profiles.where(F.col("user_id").isNotNull()).select("user_id", *columns)


def enrich_sessions(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clean sessions with demographics and three classifications.

    Left join on ``user_id``: each matching profile row gives one output row
    (an id stored twice doubles its sessions, as the profile table says), and
    a session without a match keeps NULL profile fields.  The join is on the
    session's user, whose hottest key (a shared demo account) adaptive
    execution splits across tasks.
    """
    return classified(with_profiles(clean, profiles))


def with_profiles(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each session with the demographics of each of its viewer's profile rows."""
    return clean.join(profile_keys(profiles), "user_id", "left")


def classified(rows: DataFrame) -> DataFrame:
    """Add age group, part of the day and genre."""
    return rows.withColumns(
        {
            "age_group": age_group("age"),
            "time_band": time_band("local_hour"),
            "genre": genre("channel"),
        }
    )


# Reference SQL (DuckDB dialect) over tables registered under their stored
# names.  Later reference queries start from these common table expressions.
_CLOCK = "regexp_full_match(duration_raw, '[0-9]+:[0-9]+:[0-9]+')"
_FRACTION = "regexp_full_match(duration_raw, '[0-9]*[.]?[0-9]+')"
_DAYS = "CAST(duration_raw AS DECIMAL(30,16)) * CAST(1440 AS DECIMAL(4,0))"


def _part(i: int, to: str) -> str:
    return f"CAST(split_part(duration_raw, ':', {i}) AS {to})"


CLEAN_CTE = f"""
shifted AS (
    SELECT *, started_at + INTERVAL 120 MINUTE AS local_ts
    FROM viewing_sessions WHERE started_at IS NOT NULL
),
clean AS (
    SELECT
        user_id, channel, local_ts,
        CAST(hour(local_ts) AS INTEGER) AS local_hour,
        CAST(month(local_ts) AS INTEGER) AS month_num,
        strftime(local_ts, '%A') AS day_of_week,
        strftime(local_ts, '%B') AS month_name,
        CAST(local_ts AS DATE) AS view_date,
        CAST(weekofyear(local_ts) AS INTEGER) AS week_num,
        CASE WHEN {_CLOCK} THEN {_part(1, 'DOUBLE')} * 60 + {_part(2, 'DOUBLE')} + {_part(3, 'DOUBLE')} / 60
             WHEN {_FRACTION} THEN CAST(round({_DAYS}, 4) AS DOUBLE) END AS duration_mins,
        CASE WHEN {_CLOCK} THEN {_part(1, 'BIGINT')} * 3600000 + {_part(2, 'BIGINT')} * 60000 + {_part(3, 'BIGINT')} * 1000
             WHEN {_FRACTION} THEN CAST(round({_DAYS}, 4) * 60000 AS BIGINT) END AS duration_ms
    FROM shifted
)"""


def _sql_bands(col: str, bands, default: str) -> str:
    arms = " ".join(f"WHEN {col} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {arms} ELSE '{default}' END"


def _sql_genre(col: str) -> str:
    from viewlens.functions.classify import GENRE_DEFAULT, GENRES

    arms = " ".join(
        "WHEN {c} IN ({names}) THEN '{label}'".format(
            c=col, names=", ".join("'" + n.replace("'", "''") + "'" for n in names), label=label
        )
        for label, names in GENRES.items()
    )
    return f"CASE {arms} ELSE '{GENRE_DEFAULT}' END"


def _enriched_cte() -> str:
    from viewlens.functions.classify import AGE_BANDS, AGE_DEFAULT, TIME_BANDS, TIME_DEFAULT

    return f"""
enriched AS (
    SELECT c.*, p.gender, p.race, p.age, p.province, p.social_handle,
        {_sql_bands('p.age', AGE_BANDS, AGE_DEFAULT)} AS age_group,
        {_sql_bands('c.local_hour', TIME_BANDS, TIME_DEFAULT)} AS time_band,
        {_sql_genre('c.channel')} AS genre
    FROM clean c LEFT JOIN subscribers p ON c.user_id = p.user_id
)"""


ENRICHED_CTE = _enriched_cte()
GENRE_SQL = _sql_genre
AUDIENCE_CTES = "WITH " + CLEAN_CTE + "," + ENRICHED_CTE

CLEAN_SESSIONS_SQL = "WITH " + CLEAN_CTE + "\nSELECT " + ", ".join(CLEAN_COLUMNS) + " FROM clean"
ENRICH_SESSIONS_SQL = AUDIENCE_CTES + "\nSELECT " + ", ".join(ENRICHED_COLUMNS) + " FROM enriched"
