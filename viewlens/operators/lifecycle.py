"""Where subscribers stand between signing up and leaving: tenure, activation,
lapsed viewers, growth accounting and a campaign list for the quiet day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.calendar import month_start, to_local, week_start
from viewlens.functions.classify import present
from viewlens.functions.rounding import pct, round_ratio
from viewlens.operators.measures import Audience
from viewlens.operators.prepare import CLEAN_CTE
from viewlens.operators.scheduling import day_channel_index
from viewlens.operators.viewers import viewer_activity, viewer_genre_mix

FROM_DATE = dt.date(2016, 1, 1)
AS_OF = dt.date(2016, 3, 31)
CONTACTS = ["user_id", "name", "surname", "email", "province", "social_handle"]


def signup_dates(signups: DataFrame) -> DataFrame:
    """Local date of each subscriber's first dated signup, NULL without one."""
    first = signups.where("user_id is not null").groupBy("user_id").agg(F.min("signed_up_at").alias("at"))
    return first.select("user_id", F.to_date(to_local("at")).alias("signup_date"))


def reachable(profiles: DataFrame) -> DataFrame:
    """Contact columns of distinct profiles with a province and a social handle."""
    return profiles.distinct().where(F.col("user_id").isNotNull() & present("province") & present("social_handle")).select(CONTACTS)


def viewer_tenure(clean: DataFrame, profiles: DataFrame, signups: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per subscriber: days since signup, first and latest viewing date, and sessions per active week."""
    activity = clean.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.min("view_date").alias("first_view_date"),
        F.max("view_date").alias("last_view_date"),
        F.count_distinct(week_start("view_date")).alias("active_weeks"),
    )
    people = profiles.where("user_id is not null").select("user_id").distinct()
    return people.join(signup_dates(signups), "user_id", "left").join(activity, "user_id", "left").select(
        "user_id",
        "signup_date",
        F.datediff(F.lit(as_of), "signup_date").alias("tenure_days"),
        F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"),
        "first_view_date",
        "last_view_date",
        F.datediff("last_view_date", "first_view_date").alias("days_as_viewer"),
        F.coalesce("active_weeks", F.lit(0)).alias("active_weeks"),
        round_ratio("total_sessions", "active_weeks", 2).alias("sessions_per_active_week"),
    )


def new_subscriber_activation(clean: DataFrame, signups: DataFrame, from_date: dt.date = FROM_DATE, to_date: dt.date = AS_OF) -> DataFrame:
    """Per signup week, how many new subscribers watched within 7 and 30 days of signing up."""
    new = signup_dates(signups).where(F.col("signup_date").between(F.lit(from_date), F.lit(to_date)))
    days = clean.select("user_id", "view_date").distinct()
    after = F.datediff("view_date", "signup_date")
    first = days.join(new, "user_id").where(after >= 0).groupBy("user_id").agg(F.min(after).alias("waited"))
    weeks = new.join(first, "user_id", "left").groupBy(week_start("signup_date").alias("signup_week")).agg(
        F.count(F.lit(1)).alias("new_subscribers"),
        F.count_if(F.col("waited") < 7).alias("active_7d"),
        F.count_if(F.col("waited") < 30).alias("active_30d"),
        (F.date_add(F.max("signup_date"), 29) <= F.lit(to_date)).alias("complete"),
    )
    return weeks.select(
        "signup_week", "new_subscribers", "active_7d", "active_30d",
        pct("active_30d", "new_subscribers", 1).alias("active_30d_pct"), "complete",
    ).orderBy("signup_week")


def lapsed_viewers(clean: DataFrame, profiles: DataFrame, as_of: dt.date = AS_OF, silent_days: int = 28) -> DataFrame:
    """Reachable subscribers who watched before but not in the last ``silent_days`` days, most active first."""
    past = clean.where(F.col("view_date") <= F.lit(as_of))
    activity = viewer_activity(past).withColumn("last_view_date", F.to_date("last_view"))
    activity = activity.withColumn("days_silent", F.datediff(F.lit(as_of), "last_view_date")).where(F.col("days_silent") > silent_days)
    genres = viewer_genre_mix(past).select("user_id", "top_genre")
    return reachable(profiles).join(activity, "user_id").join(genres, "user_id").select(
        *CONTACTS, "last_view_date", "days_silent", "total_sessions", "total_hours", "engagement_tier", "top_genre"
    ).orderBy(F.col("total_sessions").desc(), "user_id")


def monthly_growth_accounting(clean: DataFrame) -> DataFrame:
    """Each month's change in sessions, split into new, returning, retained and lost viewers.

    ``sessions - prev_month_sessions = new_sessions + returning_sessions +
    retained_change - lost_sessions`` holds for every month.
    """
    months = clean.where("user_id is not null").groupBy("user_id", month_start("view_date").alias("month_start")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy("month_start")
    months = months.select(
        "month_start", "n",
        F.lag("month_start").over(order).alias("before"), F.lag("n").over(order).alias("before_n"), F.lead("month_start").over(order).alias("after"),
        F.add_months("month_start", 1).alias("next_month"),
    )
    new = F.col("before").isNull()
    retained = F.coalesce(F.col("before") == F.add_months("month_start", -1), F.lit(False))
    returning = ~new & ~retained
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))
    current = months.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(new).alias("new_viewers"),
        F.count_if(retained).alias("retained_viewers"),
        F.count_if(returning).alias("returning_viewers"),
        F.sum("n").alias("sessions"),
        total(new).alias("new_sessions"),
        total(returning).alias("returning_sessions"),
        (total(retained) - total(retained, "before_n")).alias("retained_change"),
    )
    gone = F.col("after").isNull() | (F.col("after") != F.col("next_month"))
    previous = months.groupBy(F.col("next_month").alias("month_start")).agg(
        F.sum("n").alias("prev_month_sessions"), F.count_if(gone).alias("lost_viewers"), total(gone).alias("lost_sessions")
    )
    return current.join(previous, "month_start", "left").na.fill(0).select(
        "month_start", "viewers", "new_viewers", "retained_viewers", "returning_viewers", "lost_viewers", "sessions",
        "prev_month_sessions", "new_sessions", "returning_sessions", "retained_change", "lost_sessions",
    ).orderBy("month_start")


def quiet_day_campaign(audience: Audience, day: str = "Monday") -> DataFrame:
    """Reachable viewers who never watch on ``day``, each with the channel among theirs that does best that day."""
    index = day_channel_index(audience, day).select("channel", F.col(f"{day.lower()}_index").alias("day_index"))
    watched = audience.clean.where("user_id is not null").groupBy("user_id", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("day_of_week") == day).alias("on_day")
    )
    choice = F.when(F.col("day_index").isNotNull(), F.struct(-F.col("day_index"), -F.col("n"), F.col("channel")))
    people = watched.join(index, "channel", "left").groupBy("user_id").agg(
        F.sum("n").alias("total_sessions"),
        F.sum("on_day").alias("on_day"),
        F.min_by(F.struct("channel", "day_index"), choice).alias("best"),
    )
    return reachable(audience.profiles).join(people.where("on_day = 0"), "user_id").select(
        *CONTACTS, "total_sessions", F.col("best.channel").alias("promoted_channel"), F.col("best.day_index").alias("day_index")
    )


def subscriber_survival(clean: DataFrame, signups: DataFrame, from_date: dt.date = FROM_DATE, as_of: dt.date = AS_OF, silent_days: int = 28) -> DataFrame:
    """Per signup month, the share of new viewers who still watch after so many days.

    Viewers who were last seen more than ``silent_days`` before ``as_of`` have
    stopped.  All others still watch: how long they will is unknown, so they
    count as at risk until then and never as stopped (Kaplan-Meier estimate,
    with Greenwood's 95% interval).  One row for each month and number of days
    after which somebody stopped.
    """
    cutoff = as_of - dt.timedelta(days=silent_days)
    new = signup_dates(signups).where(F.col("signup_date").between(F.lit(from_date), F.lit(cutoff)))
    days = clean.where(F.col("view_date") <= F.lit(as_of)).groupBy("user_id", "view_date").agg(F.lit(1)).select("user_id", "view_date")
    last = days.join(new, "user_id").where("view_date >= signup_date").groupBy("user_id", "signup_date").agg(F.max("view_date").alias("last"))
    gone = F.col("last") < F.lit(cutoff)
    observed = F.datediff(F.when(gone, F.col("last")).otherwise(F.lit(cutoff)), "signup_date")
    counts = last.groupBy(month_start("signup_date").alias("signup_month"), observed.alias("day")).agg(F.count(F.lit(1)).alias("members"), F.count_if(gone).alias("stopped"))
    longer = Window.partitionBy("signup_month").orderBy(F.desc("day"))
    so_far = Window.partitionBy("signup_month").orderBy("day")
    left = F.col("at_risk") - F.col("stopped")
    counts = counts.withColumn("at_risk", F.sum("members").over(longer)).where("stopped > 0").select(
        "signup_month", "day", "at_risk", "stopped",
        F.product(left / F.col("at_risk")).over(so_far).alias("survival"),
        F.sum(F.when(left > 0, F.col("stopped") / (F.col("at_risk").cast("double") * left))).over(so_far).alias("variance"),
    )
    margin = F.coalesce(1.96 * F.col("survival") * F.sqrt("variance"), F.lit(0.0))
    return counts.select(
        "signup_month", "day", "at_risk", "stopped", "survival",
        F.greatest(F.col("survival") - margin, F.lit(0.0)).alias("low"),
        F.least(F.col("survival") + margin, F.lit(1.0)).alias("high"),
    )


SUBSCRIBER_SURVIVAL_SQL = f"""WITH {CLEAN_CTE},
signed AS (SELECT user_id, CAST(min(signed_up_at) + INTERVAL 120 MINUTE AS DATE) AS signup_date
           FROM subscriber_signups WHERE user_id IS NOT NULL GROUP BY user_id),
members AS (SELECT s.user_id, signup_date, max(view_date) AS last
            FROM signed s JOIN clean c ON c.user_id = s.user_id AND view_date BETWEEN signup_date AND DATE '2016-03-31'
            WHERE signup_date BETWEEN DATE '2016-01-01' AND DATE '2016-03-03' GROUP BY ALL),
spans AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, last < DATE '2016-03-03' AS gone,
                 CAST(least(last, DATE '2016-03-03') - signup_date AS INTEGER) AS day FROM members),
steps AS (SELECT signup_month, day, count(*) AS stopped,
                 (SELECT count(*) FROM spans r WHERE r.signup_month = s.signup_month AND r.day >= s.day) AS at_risk
          FROM spans s WHERE gone GROUP BY ALL),
curve AS (SELECT *, product(1 - stopped / at_risk) OVER w AS survival,
                 sum(CASE WHEN at_risk > stopped THEN stopped / (at_risk * (at_risk - stopped)) END) OVER w AS variance
          FROM steps WINDOW w AS (PARTITION BY signup_month ORDER BY day))
SELECT signup_month, day, CAST(at_risk AS BIGINT) AS at_risk, CAST(stopped AS BIGINT) AS stopped, survival,
       greatest(survival - coalesce(1.96 * survival * sqrt(variance), 0), 0) AS low,
       least(survival + coalesce(1.96 * survival * sqrt(variance), 0), 1) AS high
FROM curve"""
