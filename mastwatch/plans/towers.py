"""Jobs for tower-level dashboards: comparisons between towers and trends over time."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import estimates, incidents, tower_history, towers
from mastwatch.sources.tables import history, read_live_events, read_table


def tower_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tower's KPIs and share of poor service over the full history."""
    return towers.scorecard(history(spark, data_dir))


def abnormal_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag latency outliers among towers of the same technology."""
    return towers.abnormal_towers(history(spark, data_dir))


def tower_peak_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towers by peak-hour slowdown."""
    return towers.peak_slowdown(history(spark, data_dir))


def worst_towers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst towers per province and week."""
    return towers.worst_by_province(history(spark, data_dir))


def tower_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailing seven days with the previous seven, per tower and date."""
    return tower_history.rolling_week(history(spark, data_dir))


def tower_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per tower and date."""
    return tower_history.busy_hour(history(spark, data_dir))


def degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of hours with sustained high latency or packet loss for each tower."""
    return tower_history.degradation_episodes(history(spark, data_dir))


def tower_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled minute series per registered tower, with inactivity and last known latency."""
    towers_df = read_table(spark, data_dir, "towers")
    return tower_history.minute_grid(read_live_events(spark, data_dir), towers_df)


def tower_latency_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each tower's largest level shift in latency."""
    return tower_history.latency_shift(history(spark, data_dir))


def technology_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tower's technology history as validity intervals."""
    return tower_history.technology_history(history(spark, data_dir))


def upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each tower's 4G-to-5G upgrade on download, latency and quality."""
    return tower_history.upgrade_impact(history(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected subscribers per trouble ticket and compare latency with the previous week."""
    tickets = read_table(spark, data_dir, "tower_incidents")
    return incidents.incident_impact(history(spark, data_dir), tickets)


def episode_ticket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which degradation episodes were ticketed or missed, and the time to first ticket."""
    episodes = tower_history.degradation_episodes(history(spark, data_dir))
    return incidents.ticket_coverage(
        episodes, read_table(spark, data_dir, "tower_incidents")
    )


def approx_tower_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subscribers per tower and week."""
    return estimates.tower_subscribers(history(spark, data_dir))


def approx_tower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tower's p50, p95 and p99 latency and p5 download."""
    return estimates.tower_percentiles(history(spark, data_dir))
