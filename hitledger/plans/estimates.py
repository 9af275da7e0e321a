"""Sketches, samples and models over the dataset. Results are tested against error bounds, not reference SQL."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs.publishing import store_user_sketches
from hitledger.models import forecast, outliers, robots, segments, suggestions
from hitledger.plans.dataset import Workspace, access_logs, user_labels
from hitledger.reports import estimates, records
from hitledger.sources.tables import read_table

LABEL_HOLDOUT_START = datetime(2025, 3, 7, tzinfo=timezone.utc)
TRAFFIC_HOLDOUT_START = datetime(2025, 2, 24, tzinfo=timezone.utc)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour, day and week from stored hourly sketches."""
    table = Workspace(spark).table("user_sketches")
    store_user_sketches(access_logs(spark, data_dir), table)
    return estimates.distinct_users_from_sketches(read_table(spark, table))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day."""
    return estimates.size_quantiles(access_logs(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses, users and pages with at least 0.5% of all requests, with estimated counts."""
    return estimates.heavy_hitters(access_logs(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests for a deterministic 10% sample of users, keeping sessions intact."""
    return records.sample_users(access_logs(spark, data_dir))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for each user, training on earlier labels and holding out later ones for evaluation."""
    return robots.score_robots(
        access_logs(spark, data_dir), user_labels(spark, data_dir), LABEL_HOLDOUT_START
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly page views from the previous three weeks, alongside the actual values."""
    return forecast.hourly_forecast(access_logs(spark, data_dir), TRAFFIC_HOLDOUT_START)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by site usage."""
    return segments.segment_users(access_logs(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen pages to each user, training on the first three weeks."""
    return suggestions.recommend_pages(
        access_logs(spark, data_dir), TRAFFIC_HOLDOUT_START
    )


def unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's traffic outlier score and what drives it, to surface new kinds of abuse."""
    return outliers.score_user_outliers(access_logs(spark, data_dir))
