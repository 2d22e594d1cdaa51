"""Data quality audits of the telemetry."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import data_quality
from mastwatch.sources.tables import (
    history,
    read_live_events,
    read_bus_messages,
    read_table,
)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected deliveries by reason, with first and last occurrence times."""
    return data_quality.reject_reasons(read_bus_messages(spark, data_dir))


def field_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, empty and invalid values per field and date."""
    return data_quality.field_fault_profile(
        read_table(spark, data_dir, "network_events")
    )


def faulty_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers that send unusually many invalid events, with their most common validation error."""
    return data_quality.faulty_senders(read_table(spark, data_dir, "network_events"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events: redeliveries, retries and conflicts."""
    return data_quality.duplicate_audit(history(spark, data_dir))


def tower_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tower clock skew from the median lag between event time and bus publish time."""
    return data_quality.clock_skew(history(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail bus delivery lag per five-minute arrival window."""
    return data_quality.delivery_lag(read_table(spark, data_dir, "bus_messages"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each candidate watermark delay would drop from the minute KPIs."""
    return data_quality.lateness_tradeoff(read_live_events(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in message payloads."""
    return data_quality.payload_schema_drift(read_bus_messages(spark, data_dir))


def tower_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tower register with telemetry to find unknown, silent and outdated entries."""
    register = read_table(spark, data_dir, "towers")
    return data_quality.register_audit(history(spark, data_dir), register)


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift from historical to live events, per technology."""
    return data_quality.measure_drift(
        history(spark, data_dir), read_live_events(spark, data_dir)
    )
