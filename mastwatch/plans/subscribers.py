"""Jobs for subscriber experience, usage and mobility reports."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import estimates, mobility, subscribers, zones
from mastwatch.session import materialize_as_parquet
from mastwatch.sources.tables import history, read_table


def subscriber_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage, quality of service and primary tower for each registered subscriber."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    return subscribers.experience(history(spark, data_dir), subscribers_df)


def handset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each handset model's poor service with that of other models on the same towers."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    return subscribers.handset_quality(history(spark, data_dir), subscribers_df)


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's events and report traffic, towers and quality per session."""
    return subscribers.sessions(history(spark, data_dir))


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heaviest subscribers' share of total traffic, by usage percentile."""
    return subscribers.traffic_concentration(history(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches per province and estimate weekly subscribers with poor service."""
    daily_sketches = materialize_as_parquet(
        estimates.daily_reach_sketches(history(spark, data_dir)), "daily_reach"
    )
    return estimates.rolling_reach(daily_sketches)


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by event volume without counting events for every subscriber."""
    return estimates.heavy_subscribers(history(spark, data_dir))


def handover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and ping-pong handovers between towers."""
    return mobility.handover_matrix(history(spark, data_dir))


def tower_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tower's PageRank in the handover graph."""
    return mobility.tower_importance(history(spark, data_dir))


def degraded_tower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of neighbouring towers that were degraded on the same date."""
    return mobility.degraded_clusters(history(spark, data_dir))


def handover_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition towers into connected operating zones with similar load and few cross-zone handovers."""
    return zones.handover_zones(history(spark, data_dir))
