"""Models trained on the event history and trouble tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.models import coverage, latency_effects, load, outliers
from mastwatch.models.tickets import predict_incident_causes, predict_tower_risk
from mastwatch.session import new_work_dir
from mastwatch.sources.tables import history, read_table


def download_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict download speed from signal, technology, location and time for the latest week."""
    return coverage.score_download_holdout(
        history(spark, data_dir), new_work_dir(spark, "download_model")
    )


def poor_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest week's poor-service probability from signal, technology, location and time."""
    return coverage.score_poor_quality_holdout(history(spark, data_dir))


def tower_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tower's risk of a next-day trouble ticket for the latest seven complete dates."""
    return predict_tower_risk(
        history(spark, data_dir), read_table(spark, data_dir, "tower_incidents")
    )


def incident_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict causes for the latest week of tickets, among those closed by the end of the history."""
    history_end = (
        read_table(spark, data_dir, "network_events").agg(F.max("publish_ts")).scalar()
    )
    tickets = read_table(spark, data_dir, "tower_incidents")
    closed_tickets = tickets.filter(tickets.closed_ts <= history_end)
    return predict_incident_causes(history(spark, data_dir), closed_tickets)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each province's hourly load one week ahead and return it alongside the actuals."""
    return load.traffic_forecast(history(spark, data_dir))


def tower_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towers into four clusters by daily load profile."""
    return load.cluster_towers_by_load(history(spark, data_dir))


def tower_adjusted_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tower's latency, adjusted for subscriber effects."""
    return latency_effects.estimate_adjusted_latency(history(spark, data_dir))


def event_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's multivariate outlier score relative to its technology."""
    return outliers.outlier_scores(history(spark, data_dir))
