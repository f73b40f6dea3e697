"""Channel and genre reports: what is watched, by whom and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.calendar import WEEKDAYS, weekday_order
from viewlens.functions.classify import GENRE_ORDER, ordinal, present
from viewlens.functions.durations import total_millis
from viewlens.operators.measures import (
    SQL_SESSIONS,
    SQL_USERS,
    Audience,
    avg_mins,
    hours,
    rollup,
    share,
    sql_avg_mins,
    sql_share,
    sql_total_hours,
)
from viewlens.operators.prepare import AUDIENCE_CTES, CLEAN_CTE

WEEKDAY_COLUMNS = [d.lower() for d in WEEKDAYS]


def _channel_measures(g: DataFrame, keys: list[str]) -> DataFrame:
    return g.select(
        *keys,
        "sessions",
        F.col("unique_users").alias("unique_viewers"),
        hours(1).alias("total_hours"),
        avg_mins(2).alias("avg_session_mins"),
        share().alias("pct_of_sessions"),
    )


def channel_matrix(audience: Audience) -> DataFrame:
    """Channel measures by channel, age group, local hour and genre at once,
    with one session count per weekday."""
    keys = ["channel", "age_group", "local_hour", "genre"]
    g = rollup(audience, keys, weekdays=True)
    out = g.select(
        *keys,
        "sessions",
        F.col("unique_users").alias("unique_viewers"),
        hours(1).alias("total_hours"),
        avg_mins(2).alias("avg_session_mins"),
        share().alias("pct_of_sessions"),
        *[F.col(c).cast("bigint").alias(c) for c in WEEKDAY_COLUMNS],
    )
    return out.orderBy(F.col("channel").asc_nulls_first(), F.col("sessions").desc(), "age_group", "local_hour")


def channel_performance(audience: Audience) -> DataFrame:
    """Sessions, viewers, hours, mean length and share per channel."""
    return _channel_measures(rollup(audience, ["channel"]), ["channel"]).orderBy(
        F.col("sessions").desc(), "channel"
    )


def channel_by_age(audience: Audience) -> DataFrame:
    """Channel measures per channel and viewer age group (share of all rows)."""
    keys = ["channel", "age_group"]
    return _channel_measures(rollup(audience, keys), keys).orderBy(F.col("sessions").desc(), *keys)


def channel_by_hour(audience: Audience) -> DataFrame:
    """Channel measures per channel and local hour (share of all rows)."""
    keys = ["channel", "local_hour"]
    return _channel_measures(rollup(audience, keys), keys).orderBy(F.col("sessions").desc(), *keys)


def genre_summary(audience: Audience) -> DataFrame:
    """Sessions, viewers, hours, mean length and share per genre."""
    return _channel_measures(rollup(audience, ["genre"]), ["genre"]).orderBy(
        F.col("sessions").desc(), ordinal("genre", GENRE_ORDER)
    )


def channel_weekday_pivot(audience: Audience) -> DataFrame:
    """Sessions per channel for each weekday, one column per day, 0 when none."""
    g = rollup(audience, ["channel"], weekdays=True)
    return g.select("channel", *[F.col(c).cast("bigint").alias(c) for c in WEEKDAY_COLUMNS]).orderBy(
        sum(F.col(c) for c in WEEKDAY_COLUMNS).desc(), "channel"
    )


def gender_channels(audience: Audience, gender: str = "female") -> DataFrame:
    """Channel preferences of one gender (compared exactly, case-sensitive)."""
    g = rollup(audience, ["channel"], profile_filter=F.col("gender") == gender)
    return g.select(
        "channel", F.col("sessions").alias(f"{gender.lower()}_sessions"), avg_mins(2).alias("avg_mins")
    ).orderBy(F.col(f"{gender.lower()}_sessions").desc(), "channel")


def age_group_channels(audience: Audience, group: str = "18-25") -> DataFrame:
    """Channel preferences of one age group."""
    g = rollup(audience, ["channel"], profile_filter=F.col("age_group") == group)
    return g.select("channel", "sessions", avg_mins(2).alias("avg_mins")).orderBy(
        F.col("sessions").desc(), "channel"
    )


def month_channel_share(audience: Audience) -> DataFrame:
    """Each channel's share of its calendar month's sessions."""
    g = rollup(audience, ["month_num", "channel"])
    return g.select(
        "month_num", "channel", "sessions", share(partition=["month_num"]).alias("pct_of_month")
    ).orderBy("month_num", F.col("sessions").desc(), "channel")


def genre_summary_from_catalog(clean: DataFrame, catalog: DataFrame, unlisted: str = "Unlisted") -> DataFrame:
    """Sessions, users and hours per genre taken from the channel catalogue.

    Sessions are first reduced per channel and user; only that small table
    meets the catalogue, whose size the planner checks before broadcasting.
    """
    parts = clean.groupBy("channel", "user_id").agg(
        F.count(F.lit(1)).alias("n"), total_millis().alias("ms")
    )
    genres = catalog.select("channel", F.col("genre").alias("catalog_genre"))
    rows = parts.join(genres, "channel", "left").withColumn(
        "catalog_genre", F.coalesce("catalog_genre", F.lit(unlisted))
    )
    g = rows.groupBy("catalog_genre").agg(
        F.sum("n").alias("sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("ms").alias("total_ms"),
    )
    return g.select(
        "catalog_genre", "sessions", "unique_users", hours(1).alias("total_hours"), share().alias("pct_of_total")
    ).orderBy(F.col("sessions").desc(), "catalog_genre")


def province_top_channels(audience: Audience, k: int = 3) -> DataFrame:
    """The k most watched channels of each province (ties by channel name)."""
    g = rollup(
        audience,
        ["province", "channel"],
        session_filter=F.col("channel").isNotNull(),
        profile_filter=present("province"),
    )
    rank = F.row_number().over(Window.partitionBy("province").orderBy(F.col("sessions").desc(), "channel"))
    return (
        g.select("province", "channel", "sessions", rank.cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("province", "rank", "channel", "sessions")
        .orderBy("province", "rank")
    )


def hour_weekday_heatmap(audience: Audience) -> DataFrame:
    """Sessions and mean length for every weekday and local hour that occur."""
    g = rollup(audience, ["day_of_week", "local_hour"])
    return g.select("day_of_week", "local_hour", "sessions", avg_mins(2).alias("avg_session_mins")).orderBy(
        weekday_order("day_of_week"), "day_of_week", "local_hour"
    )


def genre_time_band_mix(audience: Audience) -> DataFrame:
    """How each genre's sessions spread over the parts of the day."""
    g = rollup(audience, ["genre", "time_band"])
    return g.select("genre", "time_band", "sessions", share(partition=["genre"]).alias("pct_of_genre")).orderBy(
        "genre", F.col("sessions").desc(), "time_band"
    )


# Length buckets in minutes: (label, upper bound inclusive); above the last is '180+'.
DURATION_BUCKETS = [("0-5", 5), ("5-15", 15), ("15-30", 30), ("30-60", 60), ("60-180", 180)]
BUCKET_ORDER = ["unknown", "0"] + [b for b, _ in DURATION_BUCKETS] + ["180+"]


def duration_bucket(mins="duration_mins") -> Column:
    m = F.col(mins) if isinstance(mins, str) else mins
    expr = F.when(m.isNull(), F.lit("unknown")).when(m == 0, F.lit("0"))
    for label, upper in DURATION_BUCKETS:
        expr = expr.when(m <= upper, F.lit(label))
    return expr.otherwise(F.lit("180+"))


def duration_histogram(audience: Audience) -> DataFrame:
    """Distribution of session lengths per genre in fixed minute buckets."""
    g = rollup(audience, ["genre", "bucket"], session_derived={"bucket": duration_bucket()})
    return g.select("genre", "bucket", "sessions", share(partition=["genre"]).alias("pct_of_genre")).orderBy(
        "genre", ordinal("bucket", BUCKET_ORDER)
    )


# Reference SQL (DuckDB) for the reports above.
_CHANNEL_MEASURES = (
    f"{SQL_SESSIONS} AS sessions, {SQL_USERS} AS unique_viewers, {sql_total_hours(1)} AS total_hours, "
    f"{sql_avg_mins(2)} AS avg_session_mins, {sql_share()} AS pct_of_sessions"
)
_WEEKDAY_SQL = ", ".join(f"CAST(count(*) FILTER (WHERE day_of_week = '{d}') AS BIGINT) AS {d.lower()}" for d in WEEKDAYS)

CHANNEL_MATRIX_SQL = f"""{AUDIENCE_CTES}
SELECT channel, age_group, local_hour, genre, {_CHANNEL_MEASURES}, {_WEEKDAY_SQL}
FROM enriched GROUP BY channel, age_group, local_hour, genre ORDER BY channel NULLS FIRST, sessions DESC"""

CHANNEL_PERFORMANCE_SQL = f"""{AUDIENCE_CTES}
SELECT channel, {_CHANNEL_MEASURES} FROM enriched GROUP BY channel ORDER BY sessions DESC"""

CHANNEL_BY_AGE_SQL = f"""{AUDIENCE_CTES}
SELECT channel, age_group, {_CHANNEL_MEASURES} FROM enriched GROUP BY channel, age_group ORDER BY sessions DESC"""

CHANNEL_BY_HOUR_SQL = f"""{AUDIENCE_CTES}
SELECT channel, local_hour, {_CHANNEL_MEASURES} FROM enriched GROUP BY channel, local_hour ORDER BY sessions DESC"""

GENRE_SUMMARY_SQL = f"""{AUDIENCE_CTES}
SELECT genre, {_CHANNEL_MEASURES} FROM enriched GROUP BY genre ORDER BY sessions DESC"""

CHANNEL_WEEKDAY_PIVOT_SQL = f"""{AUDIENCE_CTES}
SELECT channel, {_WEEKDAY_SQL} FROM enriched GROUP BY channel ORDER BY count(*) DESC"""

GENDER_CHANNELS_SQL = f"""{AUDIENCE_CTES}
SELECT channel, {SQL_SESSIONS} AS female_sessions, {sql_avg_mins(2)} AS avg_mins
FROM enriched WHERE gender = 'female' GROUP BY channel ORDER BY female_sessions DESC"""

AGE_GROUP_CHANNELS_SQL = f"""{AUDIENCE_CTES}
SELECT channel, {SQL_SESSIONS} AS sessions, {sql_avg_mins(2)} AS avg_mins
FROM enriched WHERE age_group = '18-25' GROUP BY channel ORDER BY sessions DESC"""

MONTH_CHANNEL_SHARE_SQL = f"""{AUDIENCE_CTES}
SELECT month_num, channel, {SQL_SESSIONS} AS sessions, {sql_share('month_num')} AS pct_of_month
FROM enriched GROUP BY month_num, channel ORDER BY month_num, sessions DESC"""

GENRE_SUMMARY_FROM_CATALOG_SQL = f"""WITH {CLEAN_CTE}
SELECT coalesce(k.genre, 'Unlisted') AS catalog_genre, {SQL_SESSIONS} AS sessions, {SQL_USERS} AS unique_users,
       {sql_total_hours(1)} AS total_hours, {sql_share()} AS pct_of_total
FROM clean c LEFT JOIN channel_catalog k ON c.channel = k.channel GROUP BY 1 ORDER BY sessions DESC"""

PROVINCE_TOP_CHANNELS_SQL = f"""{AUDIENCE_CTES},
g AS (SELECT province, channel, count(*) AS sessions FROM enriched
      WHERE province IS NOT NULL AND province <> '' AND channel IS NOT NULL GROUP BY province, channel),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY sessions DESC, channel) AS rk FROM g)
SELECT province, CAST(rk AS INTEGER) AS rank, channel, CAST(sessions AS BIGINT) AS sessions
FROM r WHERE rk <= 3 ORDER BY province, rk"""

HOUR_WEEKDAY_HEATMAP_SQL = f"""{AUDIENCE_CTES}
SELECT day_of_week, local_hour, {SQL_SESSIONS} AS sessions, {sql_avg_mins(2)} AS avg_session_mins
FROM enriched GROUP BY day_of_week, local_hour"""

GENRE_TIME_BAND_MIX_SQL = f"""{AUDIENCE_CTES}
SELECT genre, time_band, {SQL_SESSIONS} AS sessions, {sql_share('genre')} AS pct_of_genre
FROM enriched GROUP BY genre, time_band ORDER BY genre, sessions DESC"""

DURATION_HISTOGRAM_SQL = f"""{AUDIENCE_CTES},
b AS (SELECT genre, CASE WHEN duration_mins IS NULL THEN 'unknown' WHEN duration_mins = 0 THEN '0'
        {' '.join(f"WHEN duration_mins <= {u} THEN '{lb}'" for lb, u in DURATION_BUCKETS)} ELSE '180+' END AS bucket
      FROM enriched)
SELECT genre, bucket, {SQL_SESSIONS} AS sessions, {sql_share('genre')} AS pct_of_genre
FROM b GROUP BY genre, bucket"""


def approx_daily_channel_reach(clean: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per local day and channel: exact sessions and a HyperLogLog estimate of
    distinct viewers from a sketch of 2**``log_registers`` registers, which is
    exact for small audiences and cheap to merge over long histories."""
    return clean.groupBy("view_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)), F.lit(0)).alias("approx_viewers"),
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: timed sessions and approximate 50th, 90th and 99th
    percentile lengths; each estimate is a stored value whose rank is within
    ``n / accuracy`` of the exact rank."""
    q = F.percentile_approx("duration_mins", [0.5, 0.9, 0.99], accuracy)
    g = clean.where(F.col("duration_mins").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("timed_sessions"), q.alias("q")
    )
    return g.select(
        "channel", "timed_sessions",
        F.col("q")[0].alias("p50_mins"), F.col("q")[1].alias("p90_mins"), F.col("q")[2].alias("p99_mins"),
    )
