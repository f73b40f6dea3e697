"""Subscriber-level reports: activity, engagement, win-back and activation.

Sessions are always reduced to one row per user before they meet the
subscriber table, so a user with millions of sessions is a single row at the
join.  Profiles are matched on non-NULL ids only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.calendar import week_start
from viewlens.functions.classify import GENRE_ORDER, GENRES, TIER_ORDER, engagement_tier, genre, ordinal, present
from viewlens.functions.durations import total_millis
from viewlens.functions.rounding import mean_minutes, ms_to_hours, ms_to_minutes, pct, round_ratio
from viewlens.functions.rounding import sql_pct, sql_round_ratio
from viewlens.operators.prepare import CLEAN_CTE, GENRE_SQL

CONTACT_COLUMNS = ["user_id", "name", "surname", "email", "gender", "age", "province", "social_handle"]


def active_ids(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL users with at least one clean (dated) session."""
    return clean.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def _distinct(column: str) -> Column:
    """Number of distinct values of a viewer's channels or days.

    These are few for each viewer, so they are kept as a set.  Several
    ``count_distinct`` would repeat every session for each of them.
    """
    return F.size(F.collect_set(column)).cast("bigint")


def user_activity(clean: DataFrame) -> DataFrame:
    """Raw per-user activity aggregates over clean sessions (one row per non-NULL user)."""
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            _distinct("channel").alias("channels_watched"),
            _distinct("view_date").alias("active_days"),
            total_millis().alias("total_ms"),
            F.count("duration_ms").alias("known"),
            F.min("local_ts").alias("first_view"),
            F.max("local_ts").alias("last_view"),
        )
    )


def _activity_measures() -> list:
    return [
        ms_to_hours("total_ms", 2).alias("total_hours"),
        mean_minutes("total_ms", "known", 2).alias("avg_session_mins"),
        "first_view",
        "last_view",
        F.datediff(F.to_date("last_view"), F.to_date("first_view")).cast("int").alias("days_as_viewer"),
    ]


def viewer_activity(clean: DataFrame) -> DataFrame:
    """Per viewer: sessions, channels, active days, hours, mean length, first and
    last view, span in days and engagement tier."""
    a = user_activity(clean)
    return a.select(
        "user_id",
        "total_sessions",
        "channels_watched",
        "active_days",
        *_activity_measures(),
        engagement_tier("total_sessions").alias("engagement_tier"),
    )


def engagement_tiers(clean: DataFrame) -> DataFrame:
    """Number and share of viewers in each engagement tier, High first."""
    g = viewer_activity(clean).groupBy("engagement_tier").agg(F.count(F.lit(1)).alias("viewers"))
    return g.select(
        "engagement_tier", "viewers", pct("viewers", F.sum("viewers").over(Window.partitionBy()), 1).alias("pct_of_viewers")
    ).orderBy(ordinal("engagement_tier", TIER_ORDER))


def user_engagement(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Contact details and viewing activity of reachable subscribers.

    One row per distinct profile row with province and handle present.  A
    subscriber without sessions keeps the row: ``viewer_id`` is NULL, both
    session counts read 1, distinct counts 0 and the other measures NULL.
    """
    reachable = profiles.distinct().where(present("province") & present("social_handle")).distinct()
    a = user_activity(clean).withColumn("viewer_id", F.col("user_id"))
    rows = reachable.join(a, "user_id", "left")
    sessions = F.coalesce(F.col("total_sessions"), F.lit(1)).cast("bigint")
    out = rows.select(
        "viewer_id",
        *CONTACT_COLUMNS,
        sessions.alias("dormant_users"),
        sessions.alias("total_sessions"),
        F.coalesce("channels_watched", F.lit(0)).cast("bigint").alias("channels_watched"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        *_activity_measures(),
        engagement_tier(sessions).alias("engagement_tier"),
    )
    return out.orderBy("province", "age", F.col("total_sessions").desc(), "user_id")


def top_viewers(clean: DataFrame, profiles: DataFrame, k: int = 20) -> DataFrame:
    """The k registered subscribers with the most viewing hours.

    Only ids stored in exactly one profile row qualify.  Ranked by hours
    rounded to one place, NULL last, ties to the smaller id.
    """
    single = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("gender").alias("gender"),
            F.any_value("age").alias("age"),
            F.any_value("province").alias("province"),
        )
        .where(F.col("copies") == 1)
    )
    a = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            total_millis().alias("total_ms"),
            F.count_distinct("channel").alias("channels_watched"),
        )
    )
    rows = a.join(single, "user_id").select(
        "user_id", "gender", "age", "province", "sessions", ms_to_hours("total_ms", 1).alias("total_hours"),
        "channels_watched",
    )
    return rows.orderBy(F.col("total_hours").desc_nulls_last(), "user_id").limit(k)


def activation_rate(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per province: registered rows, active users, dormant users and the rate.

    ``registered`` counts profile rows (repeats included); ``active_users``
    counts distinct ids with a clean session stored under that province.
    """
    prov = profiles.where(present("province"))
    registered = prov.groupBy("province").agg(F.count(F.lit(1)).alias("registered"))
    active = (
        prov.where(F.col("user_id").isNotNull())
        .select("user_id", "province")
        .join(active_ids(clean), "user_id", "left_semi")
        .groupBy("province")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    rows = registered.join(active, "province", "left").withColumn(
        "active_users", F.coalesce("active_users", F.lit(0)).cast("bigint")
    )
    return rows.select(
        "province",
        "registered",
        "active_users",
        (F.col("registered") - F.col("active_users")).alias("dormant_users"),
        pct("active_users", "registered", 1).alias("activation_rate_pct"),
    ).orderBy("activation_rate_pct", "province")


def winback_list(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Contact rows of reachable subscribers who never had a dated session."""
    reachable = profiles.distinct().where(
        F.col("user_id").isNotNull() & present("province") & present("social_handle")
    ).select(*CONTACT_COLUMNS)
    return reachable.join(active_ids(clean), "user_id", "left_anti")


def dormant_by_province(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Number of subscribers who never watched, per province."""
    dormant = (
        profiles.where(F.col("user_id").isNotNull() & present("province"))
        .select("user_id", "province")
        .join(active_ids(clean), "user_id", "left_anti")
    )
    return (
        dormant.groupBy("province")
        .agg(F.count_distinct("user_id").alias("dormant_users"))
        .orderBy(F.col("dormant_users").desc(), "province")
    )


def viewing_streaks(clean: DataFrame) -> DataFrame:
    """Per viewer, runs of consecutive local days with a session.

    A viewer's distinct days are one sorted array, with at most one entry per
    calendar day however many sessions they had.  A run starts on each day
    without a session on the day before, and lasts until the next one starts.
    """
    days = clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sort_array(F.collect_set("view_date")).alias("days"))
    first = F.filter(F.sequence(F.lit(1), F.size("days")), lambda i: (i == 1) | (F.datediff(F.get("days", i - 1), F.get("days", i - 2)) > 1))
    runs = days.withColumn("first", first).withColumn("ends", F.concat(F.slice("first", 2, F.size("first")), F.array(F.size("days") + 1)))
    runs = runs.withColumn("lengths", F.zip_with("ends", "first", lambda end, start: end - start))
    longest = F.array_max("lengths")
    return runs.select(
        "user_id",
        F.size("days").cast("bigint").alias("active_days"),
        F.size("first").cast("bigint").alias("streaks"),
        longest.alias("longest_streak_days"),
        F.get("days", F.get("first", (F.array_position("lengths", longest) - 1).cast("int")) - 1).alias("longest_streak_start"),
    )


def first_week_cohorts(clean: DataFrame) -> DataFrame:
    """Weekly retention of viewers grouped by the week of their first view."""
    weeks = (
        clean.where(F.col("user_id").isNotNull()).select("user_id", week_start("view_date").alias("week")).distinct()
    )
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(first, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_viewers"))
    )
    rows = active.join(sizes, "cohort_week")
    return rows.select(
        "cohort_week", "week_offset", "cohort_size", "active_viewers",
        pct("active_viewers", "cohort_size", 1).alias("retention_pct"),
    ).orderBy("cohort_week", "week_offset")


GENRE_FEATURES = {
    "Sport / Events": "sport_sessions",
    "Kids": "kids_sessions",
    "Music / Youth": "music_sessions",
    "Entertainment / News": "entertainment_sessions",
    "Other": "other_sessions",
}


def viewer_genre_mix(clean: DataFrame, mapping=GENRES) -> DataFrame:
    """Per viewer: sessions in each genre, total minutes and main genre."""
    g = genre("channel", mapping)
    a = (
        clean.where(F.col("user_id").isNotNull())
        .withColumn("genre", g)
        .groupBy("user_id")
        .agg(
            *[F.count_if(F.col("genre") == label).alias(name) for label, name in GENRE_FEATURES.items()],
            total_millis().alias("total_ms"),
        )
    )
    top = F.greatest(*[F.col(n) for n in GENRE_FEATURES.values()])
    choice = None
    for label in GENRE_ORDER:
        cond = F.col(GENRE_FEATURES[label]) == top
        choice = F.when(cond, F.lit(label)) if choice is None else choice.when(cond, F.lit(label))
    return a.select(
        "user_id",
        *GENRE_FEATURES.values(),
        ms_to_minutes("total_ms", 2).alias("total_mins"),
        choice.alias("top_genre"),
    )


def channel_reach_frequency(clean: DataFrame) -> DataFrame:
    """Per channel: reach in distinct viewers and how often they watched it."""
    per_user = (
        clean.where(F.col("user_id").isNotNull() & F.col("channel").isNotNull())
        .groupBy("channel", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = per_user.groupBy("channel").agg(
        F.count(F.lit(1)).alias("reach"),
        F.sum("n").alias("sessions"),
        F.count_if(F.col("n") == 1).alias("viewers_once"),
        F.count_if(F.col("n").between(2, 4)).alias("viewers_2_to_4"),
        F.count_if(F.col("n") >= 5).alias("viewers_5_plus"),
    )
    return g.select(
        "channel", "reach", "sessions", round_ratio("sessions", "reach", 2).alias("avg_frequency"),
        "viewers_once", "viewers_2_to_4", "viewers_5_plus",
    ).orderBy(F.col("reach").desc(), "channel")


# Reference SQL (DuckDB).
_ACTIVITY_CTE = f"""WITH {CLEAN_CTE},
act AS (SELECT user_id, count(*) AS total_sessions, count(DISTINCT channel) AS channels_watched,
               count(DISTINCT view_date) AS active_days, sum(duration_ms) AS total_ms,
               count(duration_ms) AS known, min(local_ts) AS first_view, max(local_ts) AS last_view
        FROM clean WHERE user_id IS NOT NULL GROUP BY user_id)"""
_TIER = "CASE WHEN {n} >= 10 THEN 'High' WHEN {n} >= 3 THEN 'Medium' ELSE 'Low' END"
_ACT_MEASURES = f"""{sql_round_ratio('total_ms', '3600000', 2)} AS total_hours,
       {sql_round_ratio('total_ms', '60000 * known', 2)} AS avg_session_mins, first_view, last_view,
       CAST(datediff('day', CAST(first_view AS DATE), CAST(last_view AS DATE)) AS INTEGER) AS days_as_viewer"""

VIEWER_ACTIVITY_SQL = f"""{_ACTIVITY_CTE}
SELECT user_id, CAST(total_sessions AS BIGINT) AS total_sessions, CAST(channels_watched AS BIGINT) AS channels_watched,
       CAST(active_days AS BIGINT) AS active_days, {_ACT_MEASURES},
       {_TIER.format(n='total_sessions')} AS engagement_tier
FROM act"""

ENGAGEMENT_TIERS_SQL = f"""{_ACTIVITY_CTE}
SELECT {_TIER.format(n='total_sessions')} AS engagement_tier, CAST(count(*) AS BIGINT) AS viewers,
       {sql_pct('count(*)', 'sum(count(*)) OVER ()', 1)} AS pct_of_viewers
FROM act GROUP BY 1 ORDER BY list_position(['High', 'Medium', 'Low'], engagement_tier)"""

USER_ENGAGEMENT_SQL = f"""{_ACTIVITY_CTE},
reach AS (SELECT DISTINCT * FROM subscribers WHERE province IS NOT NULL AND province <> ''
          AND social_handle IS NOT NULL AND social_handle <> '')
SELECT act.user_id AS viewer_id, r.user_id, r.name, r.surname, r.email, r.gender, r.age, r.province, r.social_handle,
       CAST(coalesce(total_sessions, 1) AS BIGINT) AS dormant_users,
       CAST(coalesce(total_sessions, 1) AS BIGINT) AS total_sessions,
       CAST(coalesce(channels_watched, 0) AS BIGINT) AS channels_watched,
       CAST(coalesce(active_days, 0) AS BIGINT) AS active_days, {_ACT_MEASURES},
       {_TIER.format(n='coalesce(total_sessions, 1)')} AS engagement_tier
FROM reach r LEFT JOIN act ON r.user_id = act.user_id
ORDER BY r.province, r.age, total_sessions DESC"""

TOP_VIEWERS_SQL = f"""{_ACTIVITY_CTE},
single AS (SELECT user_id, any_value(gender) AS gender, any_value(age) AS age, any_value(province) AS province
           FROM subscribers WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1)
SELECT s.user_id, s.gender, s.age, s.province, CAST(a.total_sessions AS BIGINT) AS sessions,
       {sql_round_ratio('a.total_ms', '3600000', 1)} AS total_hours,
       CAST(a.channels_watched AS BIGINT) AS channels_watched
FROM act a JOIN single s ON a.user_id = s.user_id
ORDER BY total_hours DESC NULLS LAST, s.user_id LIMIT 20"""

ACTIVATION_RATE_SQL = f"""WITH {CLEAN_CTE},
prov AS (SELECT * FROM subscribers WHERE province IS NOT NULL AND province <> ''),
reg AS (SELECT province, count(*) AS registered FROM prov GROUP BY province),
act AS (SELECT province, count(DISTINCT user_id) AS active_users FROM prov
        WHERE user_id IN (SELECT user_id FROM clean WHERE user_id IS NOT NULL) GROUP BY province)
SELECT reg.province, CAST(registered AS BIGINT) AS registered, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
       CAST(registered - coalesce(active_users, 0) AS BIGINT) AS dormant_users,
       {sql_pct('coalesce(active_users, 0)', 'registered', 1)} AS activation_rate_pct
FROM reg LEFT JOIN act ON reg.province = act.province ORDER BY activation_rate_pct"""

WINBACK_LIST_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT user_id, name, surname, email, gender, age, province, social_handle FROM subscribers
WHERE user_id IS NOT NULL AND province IS NOT NULL AND province <> '' AND social_handle IS NOT NULL
  AND social_handle <> '' AND user_id NOT IN (SELECT user_id FROM clean WHERE user_id IS NOT NULL)"""

DORMANT_BY_PROVINCE_SQL = f"""WITH {CLEAN_CTE}
SELECT province, CAST(count(DISTINCT user_id) AS BIGINT) AS dormant_users FROM subscribers
WHERE user_id IS NOT NULL AND province IS NOT NULL AND province <> ''
  AND user_id NOT IN (SELECT user_id FROM clean WHERE user_id IS NOT NULL)
GROUP BY province ORDER BY dormant_users DESC, province"""

VIEWING_STREAKS_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT DISTINCT user_id, view_date FROM clean WHERE user_id IS NOT NULL),
i AS (SELECT user_id, view_date, view_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY view_date) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS len, min(view_date) AS start FROM i GROUP BY user_id, island)
SELECT user_id, CAST(sum(len) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS streaks,
       CAST(max(len) AS INTEGER) AS longest_streak_days, arg_min(start, (-len, start)) AS longest_streak_start
FROM r GROUP BY user_id"""

FIRST_WEEK_COHORTS_SQL = f"""WITH {CLEAN_CTE},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', view_date) AS DATE) AS week FROM clean WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week),
a AS (SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_viewers
      FROM w JOIN f ON w.user_id = f.user_id GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_viewers AS BIGINT) AS active_viewers,
       {sql_pct('a.active_viewers', 's.cohort_size', 1)} AS retention_pct
FROM a JOIN s ON a.cohort_week = s.cohort_week ORDER BY 1, 2"""

VIEWER_GENRE_MIX_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT user_id, {GENRE_SQL('channel')} AS genre, duration_ms FROM clean WHERE user_id IS NOT NULL),
a AS (SELECT user_id,
        {", ".join(f"CAST(count(*) FILTER (WHERE genre = '{lb}') AS BIGINT) AS {nm}" for lb, nm in GENRE_FEATURES.items())},
        sum(duration_ms) AS total_ms FROM g GROUP BY user_id)
SELECT user_id, {", ".join(GENRE_FEATURES.values())}, {sql_round_ratio('total_ms', '60000', 2)} AS total_mins,
       CASE {" ".join(f"WHEN {GENRE_FEATURES[lb]} = greatest({', '.join(GENRE_FEATURES.values())}) THEN '{lb}'" for lb in GENRE_ORDER)} END AS top_genre
FROM a"""

CHANNEL_REACH_FREQUENCY_SQL = f"""WITH {CLEAN_CTE},
u AS (SELECT channel, user_id, count(*) AS n FROM clean WHERE user_id IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
SELECT channel, CAST(count(*) AS BIGINT) AS reach, CAST(sum(n) AS BIGINT) AS sessions,
       {sql_round_ratio('sum(n)', 'count(*)', 2)} AS avg_frequency,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS viewers_once,
       CAST(count(*) FILTER (WHERE n BETWEEN 2 AND 4) AS BIGINT) AS viewers_2_to_4,
       CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS viewers_5_plus
FROM u GROUP BY channel ORDER BY reach DESC, channel"""
