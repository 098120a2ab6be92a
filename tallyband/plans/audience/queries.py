"""Audience queries over the tables in a data directory. Models are saved to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.plans.audience import (
    clusters,
    identity,
    inactivity,
    profiles,
    reach,
    recommendations,
    segments,
    transitions,
)
from tallyband.sources.tables import load_table
from tallyband.workspace import scratch_path

# Last date (inclusive) of the data that models use for prediction.
PREDICTION_CUTOFF = "2025-10-05"


def _load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_usage_daily")


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_events")


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people in the default demographic segment."""
    return segments.filter_segment(load_table(spark, data_dir, "people"))


def segment_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage per level 1 category inside and outside the segment."""
    return segments.segment_category_usage(
        load_table(spark, data_dir, "people"), _load_usage(spark, data_dir)
    )


def subscriber_timeband_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mobile number's usage by time band."""
    return profiles.subscriber_timeband_profile(_load_events(spark, data_dir))


def subscriber_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's top three categories by duration at every level."""
    return profiles.subscriber_top_categories(_load_usage(spark, data_dir))


def rolling_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day features per subscription, level 1 category and day."""
    return profiles.rolling_usage_features(_load_usage(spark, data_dir))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a mobile number's volume exceeds ten times its rolling median."""
    return profiles.usage_spikes(_load_usage(spark, data_dir))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each mobile number's events, splitting at gaps longer than 30 minutes."""
    return profiles.usage_sessions(_load_events(spark, data_dir))


def category_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily usage and exact reach for every node of the category hierarchy."""
    return reach.category_hierarchy_rollup(_load_usage(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of mobile numbers per day and category."""
    return reach.approx_category_reach(_load_usage(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate rolling 7-day reach per category."""
    return reach.rolling_reach(
        reach.store_audience_sketches(
            _load_usage(spark, data_dir), scratch_path(spark, "sketches")
        )
    )


def category_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each level 1 category."""
    return reach.category_weekly_retention(_load_usage(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure audience overlap between pairs of categories."""
    return reach.category_affinity(_load_usage(spark, data_dir))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of subscription assignments for each mobile number."""
    return identity.subscription_history(_load_usage(spark, data_dir))


def subscriber_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mobile numbers linked by shared subscriptions."""
    return identity.subscriber_identity_groups(_load_usage(spark, data_dir))


def app_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score apps by PageRank over the app transition graph."""
    return transitions.app_transition_rank(_load_events(spark, data_dir))


def subscriber_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mobile numbers into six clusters by their distribution of usage time."""
    return clusters.subscriber_usage_clusters(
        _load_usage(spark, data_dir), scratch_path(spark, "centres")
    )


def predict_subscriber_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active subscription's risk of inactivity in the next week and log the held-out ROC AUC."""
    return inactivity.run_inactivity_job(
        _load_usage(spark, data_dir),
        PREDICTION_CUTOFF,
        scratch_path(spark, "inactivity"),
    )


def recommend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five previously unused categories for each mobile number."""
    return recommendations.recommend_categories(
        _load_usage(spark, data_dir), PREDICTION_CUTOFF
    )
