"""Trusted tables: one clean row per subscriber, and each session once with
its catalogue channel and the profile its viewer had at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.calendar import to_local
from viewlens.functions.text import name_key, single_spaced, sql_name_key, sql_single_spaced
from viewlens.operators.changes import UPSERT_SUBSCRIBERS_SQL, upsert_subscribers, valid_changes
from viewlens.operators.prepare import CLEAN_CTE, clean_sessions
from viewlens.operators.sequences import latest_before
from viewlens.sources.tables import PROFILE_COLUMNS

PERSON_NAMES = ("name", "surname")  # may really be "None"
LOWER_CASE = ("gender", "race", "province", "email")
AGES = (1, 110)
VIEWER_COLUMNS = ["gender", "age", "province"]
UNLISTED = "Unlisted"
CURATED_COLUMNS = ["user_id", "channel", "catalog_genre", "local_ts", "view_date", "duration_mins", *VIEWER_COLUMNS, "profile_source"]


def clean_value(column: str) -> Column:
    """A profile value with tidy spacing and case; NULL for what only stands for a missing one."""
    if column == "age":
        return F.when(F.col("age").between(*AGES), F.col("age"))
    value = single_spaced(column)
    if column in LOWER_CASE:
        value = F.lower(value)
    missing = value == ""
    if column not in PERSON_NAMES:
        missing = missing | (F.lower(value) == "none")
    if column == "email":
        missing = missing | ~value.rlike("(?s)^[^@]+@[^@]+$")
    return F.when(~missing, value)


def agreed_profiles(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """One row per subscriber with the clean value that all its rows agree on.

    A column whose values disagree is NULL and named in ``conflicts``.
    """
    values = profiles.where("user_id is not null").select("user_id", *[clean_value(c).alias(c) for c in columns])
    ranges = values.groupBy("user_id").agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))])
    agree = {c: F.col(f"low_{c}") == F.col(f"high_{c}") for c in columns}
    return ranges.select(
        "user_id",
        *[F.when(same, F.col(f"low_{c}")).alias(c) for c, same in agree.items()],
        F.concat_ws(",", *[F.when(~same, F.lit(c)) for c, same in agree.items()]).alias("conflicts"),
    )


def subscriber_master(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """One clean row per subscriber after applying the change feed, with the columns on which its rows disagree."""
    return agreed_profiles(upsert_subscribers(subscribers, updates), PROFILE_COLUMNS)


def with_catalog_channel(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each channel by its catalogue spelling and add ``catalog_genre``; an unknown channel stays as it is."""
    exact = catalog.select("channel", F.struct("channel", "genre").alias("_exact"))
    similar = catalog.groupBy(name_key("channel").alias("_key")).agg(F.min(F.struct("channel", "genre")).alias("_similar"))
    found = F.coalesce("_exact", "_similar")
    unlisted = F.when(F.col("_exact").isNull(), name_key("channel"))  # only these need a similar name
    joined = sessions.join(exact, "channel", "left").withColumn("_key", unlisted).join(similar, "_key", "left")
    joined = joined.withColumns({"channel": F.coalesce(found["channel"], "channel"), "catalog_genre": F.coalesce(found["genre"], F.lit(UNLISTED))})
    return joined.drop("_key", "_exact", "_similar")


def profile_versions(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """What is known of each subscriber from when on: (user_id, local_ts, update_id, profile).

    The stored profile has no time, as it holds until the first change.
    """
    profile = lambda source, value: F.struct(F.lit(source).alias("source"), *[value(c).alias(c) for c in VIEWER_COLUMNS]).alias("profile")
    stored = agreed_profiles(subscribers, VIEWER_COLUMNS).select(
        "user_id", F.lit(None).cast("timestamp_ntz").alias("local_ts"), F.lit(None).cast("long").alias("update_id"), profile("subscriber", F.col)
    )
    kept = lambda c: F.when(F.col("op") == "upsert", clean_value(c))
    return stored.unionByName(valid_changes(updates).select("user_id", to_local("changed_at").alias("local_ts"), "update_id", profile("change", kept)))


def curated_sessions(sessions: DataFrame, subscribers: DataFrame, updates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dated sessions, each stored once in ``sessions``, with catalogue channel and the viewer's profile at the time."""
    clean = clean_sessions(sessions).select("user_id", "channel", "local_ts", "view_date", "duration_mins")
    known = latest_before(with_catalog_channel(clean, catalog), profile_versions(subscribers, updates), "user_id", "local_ts", "update_id", "profile")
    source = F.coalesce("profile.source", F.lit("none")).alias("profile_source")
    return known.select(*CURATED_COLUMNS[:6], *[f"profile.{c}" for c in VIEWER_COLUMNS], source)


# Reference SQL (DuckDB).
def _sql_value(column: str) -> str:
    if column == "age":
        return f"CASE WHEN age BETWEEN {AGES[0]} AND {AGES[1]} THEN age END"
    value = sql_single_spaced(column)
    value = f"lower({value})" if column in LOWER_CASE else value
    value = f"nullif({value}, '')"
    if column not in PERSON_NAMES:
        value = f"CASE WHEN lower({value}) <> 'none' THEN {value} END"
    return f"CASE WHEN regexp_full_match({value}, '[^@]+@[^@]+') THEN {value} END" if column == "email" else value


def _sql_agreed(columns: list[str]) -> str:
    return ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in columns)


SUBSCRIBER_MASTER_SQL = f"""WITH merged AS ({UPSERT_SUBSCRIBERS_SQL}),
c AS (SELECT user_id, {", ".join(f"{_sql_value(c)} AS {c}" for c in PROFILE_COLUMNS)} FROM merged WHERE user_id IS NOT NULL)
SELECT user_id, {_sql_agreed(PROFILE_COLUMNS)},
  concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in PROFILE_COLUMNS)}) AS conflicts
FROM c GROUP BY user_id"""

_VIEWER = ", ".join(f"{_sql_value(c)} AS {c}" for c in VIEWER_COLUMNS)
CURATED_SESSIONS_SQL = f"""WITH {CLEAN_CTE.replace("FROM viewing_sessions", "FROM (SELECT DISTINCT user_id, channel, started_at, duration_raw FROM viewing_sessions)")},
k AS (SELECT {sql_name_key("channel")} AS key, min(channel) AS channel FROM channel_catalog GROUP BY 1),
s AS (SELECT row_number() OVER () AS id, clean.*, coalesce(e.channel, k.channel, clean.channel) AS listed
      FROM clean LEFT JOIN channel_catalog e ON e.channel = clean.channel LEFT JOIN k ON k.key = {sql_name_key("clean.channel")}),
p AS (SELECT user_id, {_sql_agreed(VIEWER_COLUMNS)} FROM (SELECT user_id, {_VIEWER} FROM subscribers WHERE user_id IS NOT NULL) GROUP BY 1),
v AS (SELECT user_id, update_id, changed_at + INTERVAL 120 MINUTE AS at, lower(trim(op)) AS op, {_VIEWER}
      FROM subscriber_updates WHERE lower(trim(op)) IN ('upsert', 'delete') AND changed_at IS NOT NULL),
w AS (SELECT s.id, arg_max(v, (v.at, v.update_id)) AS v FROM s JOIN v ON v.user_id = s.user_id AND v.at <= s.local_ts GROUP BY 1)
SELECT s.user_id, listed AS channel, coalesce(g.genre, '{UNLISTED}') AS catalog_genre, local_ts, view_date, duration_mins,
  {", ".join(f"CASE WHEN w.id IS NULL THEN p.{c} WHEN w.v.op = 'upsert' THEN w.v.{c} END AS {c}" for c in VIEWER_COLUMNS)},
  CASE WHEN w.id IS NOT NULL THEN 'change' WHEN p.user_id IS NOT NULL THEN 'subscriber' ELSE 'none' END AS profile_source
FROM s LEFT JOIN channel_catalog g ON g.channel = listed LEFT JOIN w ON w.id = s.id LEFT JOIN p ON p.user_id = s.user_id"""
