"""Batch jobs that turn raw messages and history into validated events, features and minute KPIs."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch import schemas
from mastwatch.operators import kpi
from mastwatch.operators.events import filter_valid, get_rejected_messages
from mastwatch.operators.ingest import decode, parse
from mastwatch.session import new_work_dir
from mastwatch.sinks.lake import Lake
from mastwatch.sources.tables import (
    history,
    read_live_events,
    read_bus_messages,
    read_table,
)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery into a parse status and eleven typed event fields."""
    return parse(decode(read_bus_messages(spark, data_dir))).select(
        "delivery_id", "status", *schemas.EVENT
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that pass completeness and physical range checks."""
    return filter_valid(read_table(spark, data_dir, "network_events"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected delivery with its rejection reason and original bytes."""
    quarantine = Lake(spark, new_work_dir(spark, "lake"))["quarantine"]
    quarantine.append(get_rejected_messages(read_bus_messages(spark, data_dir)))
    return quarantine.read()


def quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's signal, latency, packet loss and overall quality grades."""
    return history(spark, data_dir).select("message_id", *schemas.GRADES)


def throughput_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's total traffic and its download and upload ratios."""
    return history(spark, data_dir).select("message_id", *schemas.THROUGHPUT)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's hour, weekday and peak flag in its local time, plus its timestamp."""
    return history(spark, data_dir).select(
        "message_id", *schemas.TIME_SLOT, "timestamp"
    )


def gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event history to the 21-column Gold events table."""
    table = Lake(spark, new_work_dir(spark, "lake"))["gold_events"]
    table.append(history(spark, data_dir))
    return table.read()


def tower_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and measure averages per tower and publish minute from raw messages."""
    return kpi.tower_kpi(read_live_events(spark, data_dir))


def time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide event counts and measure averages per publish minute and time slot."""
    return kpi.time_kpi(read_live_events(spark, data_dir))
