"""Jobs that write tables: cleaning, enrichment, merges, quarantines and exports.

Every job takes explicit input and output locations.  Outputs are Parquet
folders, and re-running a job replaces the whole earlier output.  Rows are
brought together by date before a table partitioned by date is written, so the
number of files follows the data.  Jobs only ever write into the folders they
are given.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.calendar import calendar_columns, to_local
from viewlens.operators import changes, curation, identity, quality, reach
from viewlens.operators.measures import Audience
from viewlens.operators.prepare import CLEAN_COLUMNS, ENRICHED_COLUMNS, classified, clean_sessions, enrich_sessions, rejected_sessions, with_profiles
from viewlens.session import new_work_dir, path_exists
from viewlens.sources import load_catalog, load_sessions, load_subscribers, load_updates
from viewlens.sources.tables import PROFILE_COLUMNS, SESSIONS, SIGNUPS, SUBSCRIBERS, SUBSCRIBERS_SCHEMA, UPDATES, load_signups


def _by_date(df: DataFrame, time: Column) -> DataFrame:
    """Bring the rows of each date together; Spark splits large dates and merges small ones."""
    return df.withColumn("_date", F.to_date(time)).hint("rebalance", "_date").drop("_date")


def _write_dates(df: DataFrame, path: str) -> None:
    """Write one folder per view date."""
    df.write.mode("overwrite").option("compression", "zstd").partitionBy("view_date").parquet(path)


def write_clean_sessions(sessions: DataFrame, clean_path: str, rejected_path: str) -> None:
    """Write clean sessions partitioned by local view date, and set aside undated rows."""
    # The stored columns move between tasks; what cleaning adds to them is worked out afterwards.
    dated = sessions.where("started_at is not null").select("user_id", "channel", "started_at", "duration_raw")
    _write_dates(clean_sessions(_by_date(dated, to_local("started_at"))), clean_path)
    rejected_sessions(sessions).write.mode("overwrite").parquet(rejected_path)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read a written clean table with the columns in their usual order."""
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS, "duration_ms")


def write_enriched(clean: DataFrame, profiles: DataFrame, path: str, columns=ENRICHED_COLUMNS) -> None:
    """Persist the enriched fact once, partitioned by view date, for all reports."""
    sessions = clean.select("user_id", "channel", "local_ts", "duration_mins", "duration_ms")
    joined = _by_date(with_profiles(sessions, profiles), F.col("local_ts"))
    _write_dates(classified(joined.withColumns(calendar_columns("local_ts"))).select(*columns, "duration_ms"), path)


def read_enriched(spark: SparkSession, path: str, columns=ENRICHED_COLUMNS) -> DataFrame:
    return spark.read.parquet(path).select(*columns, "duration_ms")


def persisted_audience(spark: SparkSession, root: str, work: str) -> Audience:
    """Clean and enrich once into ``work`` and return the inputs of the reports."""
    sessions, profiles = load_sessions(spark, root), load_subscribers(spark, root)
    write_clean_sessions(sessions, f"{work}/clean_sessions", f"{work}/rejected_sessions")
    clean = read_clean(spark, f"{work}/clean_sessions")
    write_enriched(clean, profiles, f"{work}/enriched_sessions")
    return Audience(clean, profiles, read_enriched(spark, f"{work}/enriched_sessions"))


def merge_subscriber_changes(
    spark: SparkSession, base: DataFrame, updates: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Merge the change feed into the subscriber table at ``table_path``.

    The table is created from ``base`` on first use.  Each merge writes a new
    version beside the earlier ones and readers take the latest finished one,
    so a merge that breaks off loses nothing.  Applying the same feed again
    gives the same table.
    """
    version = latest_version(spark, table_path)
    current = spark.read.schema(SUBSCRIBERS_SCHEMA).parquet(f"{table_path}/v{version}") if version else base
    changes.invalid_changes(updates).write.mode("overwrite").parquet(quarantine_path)
    merged = changes.upsert_subscribers(current.select("user_id", *PROFILE_COLUMNS), updates)
    merged.write.mode("overwrite").parquet(f"{table_path}/v{version + 1}")
    return spark.read.schema(SUBSCRIBERS_SCHEMA).parquet(f"{table_path}/v{version + 1}")


def latest_version(spark: SparkSession, table_path: str) -> int:
    """Number of the latest version that was written to its end; 0 without one."""
    version = 0
    while path_exists(spark, f"{table_path}/v{version + 1}/_SUCCESS"):
        version += 1
    return version


def write_history(updates: DataFrame, path: str) -> None:
    """Write the subscriber history table, replacing the previous version."""
    changes.subscriber_history(updates).write.mode("overwrite").parquet(path)


def write_deduplicated(sessions: DataFrame, path: str) -> DataFrame:
    """Write one row per distinct session; returns a one-row report of rows removed."""
    quality.dedupe_sessions(sessions).write.mode("overwrite").parquet(path)
    written = sessions.sparkSession.read.parquet(path)
    return written.agg(
        F.sum("copies").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("rows_removed"),
    )


def write_subscriber_master(subscribers: DataFrame, updates: DataFrame, path: str, no_id_path: str) -> DataFrame:
    """Write the subscriber master and set aside rows without an id; returns a one-row report of conflicts."""
    subscribers.where("user_id is null").write.mode("overwrite").parquet(no_id_path)
    curation.subscriber_master(subscribers, updates).write.mode("overwrite").parquet(path)
    written = subscribers.sparkSession.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("conflicts") != "").alias("with_conflicts"))


def write_curated_sessions(
    sessions: DataFrame, subscribers: DataFrame, updates: DataFrame, catalog: DataFrame, path: str, undated_path: str, staging: str
) -> None:
    """Write each dated session once, partitioned by view date, and set aside undated ones.

    Fails if the written table does not have exactly one row for each session.
    """
    spark = sessions.sparkSession
    write_deduplicated(sessions, staging)
    once = spark.read.parquet(staging)
    once.where("started_at is null").write.mode("overwrite").parquet(undated_path)
    _write_dates(_by_date(curation.curated_sessions(once, subscribers, updates, catalog), F.col("local_ts")), path)
    expected, written = once.where("started_at is not null").count(), spark.read.parquet(path).count()
    if written != expected:
        raise RuntimeError(f"{path} has {written} rows for {expected} sessions")


def erase_deleted_subscribers(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write new versions of the tables without the subscribers that the change feed deleted.

    Sessions stay but lose their id; all other rows of these subscribers go.
    ``tables`` maps table names to their rows, the change feed included.
    Returns how many rows of each table were changed.
    """
    spark = tables[UPDATES].sparkSession
    changes.deleted_ids(tables[UPDATES]).write.mode("overwrite").parquet(f"{out}/erased_ids")
    ids = spark.read.parquet(f"{out}/erased_ids")
    report = None
    for name, rows in tables.items():
        kept = changes.without_id(rows, ids) if name == SESSIONS else rows.join(ids, "user_id", "left_anti").select(rows.columns)
        kept.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        measure = F.count("user_id") if name == SESSIONS else F.count(F.lit(1))
        after = spark.read.parquet(f"{out}/{name}.parquet").agg(measure.alias("after"))
        one = after.select(F.lit(name).alias("table_name"), (rows.agg(measure).scalar() - F.col("after")).alias("rows_changed"))
        report = one if report is None else report.unionByName(one)
    return report


DASHBOARD_REPORTS = ["kpi_summary", "daily_trend", "weekly_growth", "channel_performance", "demographic_matrix", "activation_rate"]
CONTACT_FIELDS = {"name", "surname", "email", "social_handle"}


def export_dashboard_tables(spark: SparkSession, audience: Audience, out: str) -> DataFrame:
    """Write the enriched fact (partitioned by view date) and the main reports
    as tables without personal contact columns; return each table's row count."""
    from viewlens.operators import content, demographics, trends, viewers

    builders = {
        "kpi_summary": lambda: trends.kpi_summary(audience),
        "daily_trend": lambda: trends.daily_trend(audience),
        "weekly_growth": lambda: trends.weekly_growth(audience),
        "channel_performance": lambda: content.channel_performance(audience),
        "demographic_matrix": lambda: demographics.demographic_matrix(audience),
        "activation_rate": lambda: viewers.activation_rate(audience.clean, audience.profiles),
    }
    fact_cols = [c for c in ENRICHED_COLUMNS if c not in CONTACT_FIELDS]
    rows = audience.enriched_rows().select(*fact_cols)
    # A stored enriched table has its dates together already.
    _write_dates(rows if audience.enriched is not None else _by_date(rows, F.col("local_ts")), f"{out}/enriched_sessions")
    for name in DASHBOARD_REPORTS:
        df = builders[name]()
        df.select([c for c in df.columns if c not in CONTACT_FIELDS]).write.mode("overwrite").parquet(f"{out}/{name}")
    counts = None
    for name in ["enriched_sessions", *DASHBOARD_REPORTS]:
        one = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        one = one.select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Functions of (spark, root): each runs its job into a fresh folder below the
# shared checkpoint folder and returns the written result.


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean sessions as view ``viewership`` and the enriched ones
    as ``merged`` for SQL in this session; return each view's row count."""
    clean = clean_sessions(load_sessions(spark, root))
    clean.select(*CLEAN_COLUMNS).createOrReplaceTempView("viewership")
    enrich_sessions(clean, load_subscribers(spark, root)).select(*ENRICHED_COLUMNS).createOrReplaceTempView("merged")
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows") for v in ("viewership", "merged")]
    return counts[0].unionByName(counts[1])


def clean_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "clean-sessions")
    write_clean_sessions(load_sessions(spark, root), f"{work}/clean_sessions", f"{work}/rejected_sessions")
    return read_clean(spark, f"{work}/clean_sessions").select(*CLEAN_COLUMNS)


def enrich_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "enrich-sessions")
    audience = persisted_audience(spark, root, work)
    return audience.enriched.select(*ENRICHED_COLUMNS)


def upsert_subscribers_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "upsert-subscribers")
    return merge_subscriber_changes(
        spark, load_subscribers(spark, root), load_updates(spark, root), f"{work}/subscribers", f"{work}/invalid_changes"
    )


def subscriber_table_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Write what the change feed does to the subscriber table, and check that it leads to the new version."""
    work = new_work_dir(spark, "table-diff")
    old, new = load_subscribers(spark, root), upsert_subscribers_job(spark, root)
    changes.table_differences(old, new).write.mode("overwrite").parquet(f"{work}/changes")
    written = spark.read.parquet(f"{work}/changes")
    if not changes.table_differences(changes.apply_differences(old, written), new).isEmpty():
        raise RuntimeError(f"{work}/changes does not turn the old version into the new one")
    return written


def rolling_channel_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary for each day and channel, and answer every period from these alone."""
    work = new_work_dir(spark, "channel-reach")
    reach.daily_summaries(clean_sessions(load_sessions(spark, root))).write.mode("overwrite").parquet(f"{work}/daily_summaries")
    return reach.rolling_reach(spark.read.parquet(f"{work}/daily_summaries"))


def subscriber_history_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "subscriber-history")
    write_history(load_updates(spark, root), f"{work}/subscriber_history")
    return spark.read.parquet(f"{work}/subscriber_history")


def subscriber_update_audit_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "subscriber-update-audit")
    updates = load_updates(spark, root)
    changes.invalid_changes(updates).write.mode("overwrite").parquet(f"{work}/quarantine")
    return changes.subscriber_update_audit(updates, load_subscribers(spark, root))


def dedupe_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "dedupe-sessions")
    report = write_deduplicated(load_sessions(spark, root), f"{work}/sessions_deduplicated")
    report.write.mode("overwrite").parquet(f"{work}/rows_removed")
    return spark.read.parquet(f"{work}/sessions_deduplicated")


def subscriber_master_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "subscriber-master")
    report = write_subscriber_master(load_subscribers(spark, root), load_updates(spark, root), f"{work}/subscriber_master", f"{work}/without_id")
    report.write.mode("overwrite").parquet(f"{work}/conflicts")
    return spark.read.parquet(f"{work}/subscriber_master")


def duplicate_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the links between ids of the subscriber master, and return the persons that they lead to."""
    work = new_work_dir(spark, "duplicate-people")
    links, totals = identity.linked_people(curation.subscriber_master(load_subscribers(spark, root), load_updates(spark, root)))
    links.write.mode("overwrite").parquet(f"{work}/linked_ids")
    return identity.duplicate_people(spark.read.parquet(f"{work}/linked_ids"), totals)


def curated_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "curated-sessions")
    write_curated_sessions(
        load_sessions(spark, root), load_subscribers(spark, root), load_updates(spark, root), load_catalog(spark, root),
        f"{work}/curated_sessions", f"{work}/undated_sessions", f"{work}/sessions_deduplicated",
    )
    return spark.read.parquet(f"{work}/curated_sessions").select(curation.CURATED_COLUMNS)


def erase_deleted_subscribers_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "erasure")
    loaders = {SESSIONS: load_sessions, SUBSCRIBERS: load_subscribers, UPDATES: load_updates, SIGNUPS: load_signups}
    erase_deleted_subscribers({name: load(spark, root) for name, load in loaders.items()}, work).write.parquet(f"{work}/rows_changed")
    return load_sessions(spark, work)


def duration_parse_audit_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "duration-audit")
    sessions = load_sessions(spark, root)
    quality.unreadable_durations(sessions).write.mode("overwrite").parquet(f"{work}/unreadable_durations")
    return quality.duration_parse_audit(sessions)


def subscriber_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "key-audit")
    profiles = load_subscribers(spark, root)
    quality.subscriber_key_summary(profiles).write.mode("overwrite").parquet(f"{work}/key_summary")
    return quality.subscriber_key_audit(profiles)


def export_dashboard_tables_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "dashboard-export")
    audience = persisted_audience(spark, root, os.path.join(work, "staging"))
    return export_dashboard_tables(spark, audience, os.path.join(work, "tables"))


def audience_reports(audience: Audience, catalog: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """A function for each audience report over one set of inputs, by name.

    Models are trained when their report is made.  They take longest, so they come first.
    """
    from viewlens.operators import behaviour, content, demographics, models, scheduling, trends, viewers

    a, c, p = audience, audience.clean, audience.profiles
    out = {
        "winback_priorities": lambda: models.winback_priorities(c, p),
        "march_activity_model": lambda: models.activity_model(c, p, models.latest_march(c)),
        "viewer_segments": lambda: models.viewer_segments(c, p),
        "channel_recommendations": lambda: models.channel_recommendations(c),
        "daily_sessions_forecast": lambda: models.forecast_sessions(models.daily_genre_sessions(a)),
        "kpi_summary": lambda: trends.kpi_summary(a),
        "daily_trend": lambda: trends.daily_trend(a),
        "monthly_trend": lambda: trends.monthly_trend(a),
        "monthly_trend_by_year": lambda: trends.monthly_trend_by_year(a),
        "weekday_profile": lambda: trends.weekday_profile(a),
        "hourly_profile": lambda: trends.hourly_profile(a),
        "time_band_profile": lambda: trends.time_band_profile(a),
        "weekly_growth": lambda: trends.weekly_growth(a),
        "weekly_growth_by_year": lambda: trends.weekly_growth_by_year(a),
        "month_share": lambda: trends.month_share(a),
        "channel_matrix": lambda: content.channel_matrix(a),
        "channel_performance": lambda: content.channel_performance(a),
        "channel_by_age": lambda: content.channel_by_age(a),
        "channel_by_hour": lambda: content.channel_by_hour(a),
        "genre_summary": lambda: content.genre_summary(a),
        "channel_weekday_pivot": lambda: content.channel_weekday_pivot(a),
        "gender_channels": lambda: content.gender_channels(a),
        "age_group_channels": lambda: content.age_group_channels(a),
        "month_channel_share": lambda: content.month_channel_share(a),
        "province_top_channels": lambda: content.province_top_channels(a),
        "hour_weekday_heatmap": lambda: content.hour_weekday_heatmap(a),
        "genre_time_band_mix": lambda: content.genre_time_band_mix(a),
        "duration_histogram": lambda: content.duration_histogram(a),
        "demographic_matrix": lambda: demographics.demographic_matrix(a),
        "sessions_by_age": lambda: demographics.sessions_by_age(a),
        "sessions_by_gender": lambda: demographics.sessions_by_gender(a),
        "sessions_by_race": lambda: demographics.sessions_by_race(a),
        "sessions_by_province": lambda: demographics.sessions_by_province(a),
        "segment_depth": lambda: demographics.segment_depth(a),
        "audience_cube": lambda: demographics.audience_cube(a),
        "quietest_days": lambda: scheduling.quietest_days(a),
        "day_channels": lambda: scheduling.day_channels(a),
        "day_channel_index": lambda: scheduling.day_channel_index(a),
        "day_hourly_profile": lambda: scheduling.day_hourly_profile(a),
        "quiet_day_preferences": lambda: scheduling.quiet_day_preferences(a),
        "day_type_time_bands": lambda: scheduling.day_type_time_bands(a),
        "viewer_activity": lambda: viewers.viewer_activity(c),
        "engagement_tiers": lambda: viewers.engagement_tiers(c),
        "user_engagement": lambda: viewers.user_engagement(c, p),
        "top_viewers": lambda: viewers.top_viewers(c, p),
        "activation_rate": lambda: viewers.activation_rate(c, p),
        "winback_list": lambda: viewers.winback_list(c, p),
        "dormant_by_province": lambda: viewers.dormant_by_province(c, p),
        "viewing_streaks": lambda: viewers.viewing_streaks(c),
        "first_week_cohorts": lambda: viewers.first_week_cohorts(c),
        "viewer_genre_mix": lambda: viewers.viewer_genre_mix(c),
        "channel_reach_frequency": lambda: viewers.channel_reach_frequency(c),
        "channel_co_viewing": lambda: behaviour.channel_co_viewing(c),
        "channel_transitions": lambda: behaviour.channel_transitions(c),
        "viewing_visits": lambda: behaviour.viewing_visits(c),
        "peak_concurrency": lambda: behaviour.peak_concurrency(c),
        "daily_rolling_reach": lambda: behaviour.daily_rolling_reach(c),
        "channel_month_growth": lambda: behaviour.channel_month_growth(c),
        "channel_churn": lambda: behaviour.channel_churn(c),
        "approx_daily_channel_reach": lambda: content.approx_daily_channel_reach(c),
        "approx_duration_quantiles": lambda: content.approx_duration_quantiles(c),
    }
    if catalog is not None:
        out["genre_summary_from_catalog"] = lambda: content.genre_summary_from_catalog(c, catalog)
    return out


def write_tables(tables: dict[str, Callable[[], DataFrame]], out: str, at_once: int = 6) -> None:
    """Make each table and write it below ``out``, several at a time, so that the last tasks of one leave no machine idle."""
    with ThreadPoolExecutor(at_once) as pool:
        written = [pool.submit(lambda name, make: make().write.mode("overwrite").parquet(f"{out}/{name}"), *table) for table in tables.items()]
        for one in written:
            one.result()


def quarterly_audience_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole analysis in one session: audits, then clean and enriched
    tables persisted once, then every report written as its own table.
    Returns one row per written table with its row count."""
    from viewlens.operators import models

    sessions, profiles = load_sessions(spark, root), load_subscribers(spark, root)
    audits = {
        "null_audit_sessions": lambda: quality.null_audit_sessions(sessions),
        "null_audit_profiles": lambda: quality.null_audit_profiles(profiles),
        "duration_parse_audit": lambda: quality.duration_parse_audit(sessions),
        "late_arrival_report": lambda: quality.late_arrival_report(sessions),
        "channel_name_variants": lambda: quality.channel_name_variants(sessions),
        "session_length_outliers": lambda: quality.session_length_outliers(sessions),
        "demographic_value_audit": lambda: quality.demographic_value_audit(profiles),
        "subscriber_key_audit": lambda: quality.subscriber_key_audit(profiles),
    }
    write_tables(audits, out)
    audience = persisted_audience(spark, root, f"{out}/base")
    reports = audience_reports(audience, load_catalog(spark, root))
    write_tables(reports, out)
    # These sum up reports that are stored by now.
    summaries = {
        "viewer_segment_profiles": lambda: models.segment_profiles(spark.read.parquet(f"{out}/viewer_segments")),
        "activity_model_quality": lambda: models.activity_model_quality(spark.read.parquet(f"{out}/march_activity_model")),
    }
    write_tables(summaries, out)
    counts = None
    for name in [*audits, *reports, *summaries]:
        one = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        one = one.select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def quarterly_audience_run_job(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_audience_run(spark, root, new_work_dir(spark, "quarterly-run"))
