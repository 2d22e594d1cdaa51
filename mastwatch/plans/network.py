"""Network-wide dashboard jobs."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import estimates, network
from mastwatch.reports.root_cause import find_degraded_segments, find_root_causes
from mastwatch.sources.tables import history, read_table


def quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of Excellent, Good and Poor service per province and technology."""
    return network.quality_mix(history(spark, data_dir))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network KPIs by hour, day and week of event time."""
    return network.performance_trend(history(spark, data_dir))


def peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network KPIs between peak and off-peak hours."""
    return network.peak_comparison(history(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour heat map of load, active subscribers and quality."""
    return network.weekday_hour_profile(history(spark, data_dir))


def network_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over date, province, technology and peak hour, with all subtotals."""
    return network.kpi_cube(history(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per province and technology."""
    return network.latency_percentiles(history(spark, data_dir))


def signal_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download speed, latency and packet loss per technology and 5 dB signal bucket."""
    return network.signal_response_curve(history(spark, data_dir))


def degradation_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top traffic segments that explain the latest week's increase in poor service."""
    return find_root_causes(
        history(spark, data_dir), read_table(spark, data_dir, "subscribers")
    )


def followup_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top segments that explain the follow-up period's degradation relative to history."""
    followup = history(spark, data_dir, "followup_events")
    subscribers = read_table(spark, data_dir, "subscribers")
    return find_degraded_segments(history(spark, data_dir), followup, subscribers)


def stratified_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted, stratified sample of up to 20 events per tower and quality grade."""
    return estimates.stratified_sample(history(spark, data_dir))
