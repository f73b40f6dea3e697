"""Report jobs over the raw tables below ``root``.

Every function takes ``(spark, root)`` and returns the report as a lazy
DataFrame.  Inputs are read with declared schemas; cleaning and enrichment
are composed into each plan, so Spark prunes columns and pushes filters down
to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import behaviour, changes, clashes, content, demographics, impact, journeys, lifecycle, models, quality, scheduling, trends, viewers
from viewlens.operators.measures import Audience
from viewlens.operators.prepare import clean_sessions
from viewlens.sources import load_catalog, load_sessions, load_subscribers, load_updates, tables


def audience(spark: SparkSession, root: str) -> Audience:
    """Clean sessions and raw profiles, the inputs of the audience reports."""
    return Audience(clean_sessions(load_sessions(spark, root)), load_subscribers(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_sessions(load_sessions(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.kpi_summary(audience(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_trend(audience(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_trend(audience(spark, root))


def monthly_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_trend_by_year(audience(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekday_profile(audience(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.hourly_profile(audience(spark, root))


def time_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.time_band_profile(audience(spark, root))


def weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_growth(audience(spark, root))


def weekly_growth_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_growth_by_year(audience(spark, root))


def month_share(spark: SparkSession, root: str) -> DataFrame:
    return trends.month_share(audience(spark, root))


def channel_matrix(spark: SparkSession, root: str) -> DataFrame:
    return content.channel_matrix(audience(spark, root))


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    return content.channel_performance(audience(spark, root))


def channel_by_age(spark: SparkSession, root: str) -> DataFrame:
    return content.channel_by_age(audience(spark, root))


def channel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return content.channel_by_hour(audience(spark, root))


def genre_summary(spark: SparkSession, root: str) -> DataFrame:
    return content.genre_summary(audience(spark, root))


def channel_weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    return content.channel_weekday_pivot(audience(spark, root))


def gender_channels(spark: SparkSession, root: str) -> DataFrame:
    return content.gender_channels(audience(spark, root))


def age_group_channels(spark: SparkSession, root: str) -> DataFrame:
    return content.age_group_channels(audience(spark, root))


def month_channel_share(spark: SparkSession, root: str) -> DataFrame:
    return content.month_channel_share(audience(spark, root))


def genre_summary_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    return content.genre_summary_from_catalog(clean(spark, root), load_catalog(spark, root))


def province_top_channels(spark: SparkSession, root: str) -> DataFrame:
    return content.province_top_channels(audience(spark, root))


def hour_weekday_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return content.hour_weekday_heatmap(audience(spark, root))


def genre_time_band_mix(spark: SparkSession, root: str) -> DataFrame:
    return content.genre_time_band_mix(audience(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return content.duration_histogram(audience(spark, root))


def demographic_matrix(spark: SparkSession, root: str) -> DataFrame:
    return demographics.demographic_matrix(audience(spark, root))


def sessions_by_age(spark: SparkSession, root: str) -> DataFrame:
    return demographics.sessions_by_age(audience(spark, root))


def sessions_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return demographics.sessions_by_gender(audience(spark, root))


def sessions_by_race(spark: SparkSession, root: str) -> DataFrame:
    return demographics.sessions_by_race(audience(spark, root))


def sessions_by_province(spark: SparkSession, root: str) -> DataFrame:
    return demographics.sessions_by_province(audience(spark, root))


def segment_depth(spark: SparkSession, root: str) -> DataFrame:
    return demographics.segment_depth(audience(spark, root))


def quietest_days(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.quietest_days(audience(spark, root))


def day_channels(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.day_channels(audience(spark, root))


def day_channel_index(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.day_channel_index(audience(spark, root))


def day_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.day_hourly_profile(audience(spark, root))


def quiet_day_preferences(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.quiet_day_preferences(audience(spark, root))


def day_type_time_bands(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.day_type_time_bands(audience(spark, root))


def viewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return viewers.viewer_activity(clean(spark, root))


def engagement_tiers(spark: SparkSession, root: str) -> DataFrame:
    return viewers.engagement_tiers(clean(spark, root))


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    return viewers.user_engagement(clean(spark, root), load_subscribers(spark, root))


def top_viewers(spark: SparkSession, root: str) -> DataFrame:
    return viewers.top_viewers(clean(spark, root), load_subscribers(spark, root))


def activation_rate(spark: SparkSession, root: str) -> DataFrame:
    return viewers.activation_rate(clean(spark, root), load_subscribers(spark, root))


def winback_list(spark: SparkSession, root: str) -> DataFrame:
    return viewers.winback_list(clean(spark, root), load_subscribers(spark, root))


def dormant_by_province(spark: SparkSession, root: str) -> DataFrame:
    return viewers.dormant_by_province(clean(spark, root), load_subscribers(spark, root))


def viewing_streaks(spark: SparkSession, root: str) -> DataFrame:
    return viewers.viewing_streaks(clean(spark, root))


def first_week_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return viewers.first_week_cohorts(clean(spark, root))


def viewer_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    return viewers.viewer_genre_mix(clean(spark, root))


def channel_reach_frequency(spark: SparkSession, root: str) -> DataFrame:
    return viewers.channel_reach_frequency(clean(spark, root))


def audience_cube(spark: SparkSession, root: str) -> DataFrame:
    return demographics.audience_cube(audience(spark, root))


def approx_daily_channel_reach(spark: SparkSession, root: str) -> DataFrame:
    return content.approx_daily_channel_reach(clean(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return content.approx_duration_quantiles(clean(spark, root))


def channel_co_viewing(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.channel_co_viewing(clean(spark, root))


def channel_transitions(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.channel_transitions(clean(spark, root))


def viewing_visits(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.viewing_visits(clean(spark, root))


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.peak_concurrency(clean(spark, root))


def daily_rolling_reach(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.daily_rolling_reach(clean(spark, root))


def channel_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.channel_month_growth(clean(spark, root))


def channel_churn(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.channel_churn(clean(spark, root))


def session_length_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.session_length_outliers(load_sessions(spark, root))


def null_audit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit_sessions(load_sessions(spark, root))


def null_audit_profiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit_profiles(load_subscribers(spark, root))


def describe_schemas(spark: SparkSession, root: str) -> DataFrame:
    return tables.describe_schemas(spark, root)


def duration_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duration_parse_audit(load_sessions(spark, root))


def demographic_value_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.demographic_value_audit(load_subscribers(spark, root))


def subscriber_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.subscriber_key_audit(load_subscribers(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(load_sessions(spark, root))


def channel_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.channel_name_variants(load_sessions(spark, root))


def channel_catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.channel_catalog_reconciliation(load_sessions(spark, root), load_catalog(spark, root))


def upsert_subscribers_view(spark: SparkSession, root: str) -> DataFrame:
    """The merged subscriber table, computed without writing it."""
    return changes.upsert_subscribers(load_subscribers(spark, root), load_updates(spark, root))


def subscriber_history_view(spark: SparkSession, root: str) -> DataFrame:
    return changes.subscriber_history(load_updates(spark, root))


def subscriber_update_audit_view(spark: SparkSession, root: str) -> DataFrame:
    return changes.subscriber_update_audit(load_updates(spark, root), load_subscribers(spark, root))


def viewer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.viewer_segments(clean(spark, root), load_subscribers(spark, root))


def channel_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.channel_recommendations(clean(spark, root))


def march_activity_model(spark: SparkSession, root: str) -> DataFrame:
    rows = clean(spark, root)
    return models.activity_model(rows, load_subscribers(spark, root), models.latest_march(rows))


def daily_sessions_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.forecast_sessions(models.daily_genre_sessions(audience(spark, root)))


def viewer_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return models.segment_profiles(viewer_segments(spark, root))


def activity_model_quality(spark: SparkSession, root: str) -> DataFrame:
    return models.activity_model_quality(march_activity_model(spark, root))


def winback_priorities(spark: SparkSession, root: str) -> DataFrame:
    return models.winback_priorities(clean(spark, root), load_subscribers(spark, root))


def viewer_tenure(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.viewer_tenure(clean(spark, root), load_subscribers(spark, root), tables.load_signups(spark, root))


def new_subscriber_activation(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.new_subscriber_activation(clean(spark, root), tables.load_signups(spark, root))


def lapsed_viewers(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.lapsed_viewers(clean(spark, root), load_subscribers(spark, root))


def monthly_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.monthly_growth_accounting(clean(spark, root))


def quiet_day_campaign(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.quiet_day_campaign(audience(spark, root))


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.shared_accounts(clean_sessions(quality.dedupe_sessions(load_sessions(spark, root))))


def channel_clashes(spark: SparkSession, root: str) -> DataFrame:
    return clashes.channel_clashes(clean_sessions(quality.dedupe_sessions(load_sessions(spark, root))))


def subscriber_survival(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.subscriber_survival(clean(spark, root), tables.load_signups(spark, root))


def event_effect(spark: SparkSession, root: str) -> DataFrame:
    return impact.event_effect(clean(spark, root))


def audience_shifts(spark: SparkSession, root: str) -> DataFrame:
    return impact.audience_shifts(clean(spark, root))


def channel_sequences(spark: SparkSession, root: str) -> DataFrame:
    return journeys.channel_sequences(clean(spark, root))
