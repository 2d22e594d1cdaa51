"""Readers for input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch import schemas
from mastwatch.operators.events import enrich, filter_valid, parse_and_enrich
from mastwatch.sources.messages import NO_FILE_AGE_LIMIT_OPTIONS

_TABLE_SCHEMAS = {
    "archive_lines": schemas.ARCHIVE_LINES,
    "bus_messages": schemas.BUS_MESSAGES,
    "followup_events": schemas.NETWORK_EVENTS,
    "network_events": schemas.NETWORK_EVENTS,
    "subscribers": schemas.SUBSCRIBERS,
    "tower_incidents": schemas.TOWER_INCIDENTS,
    "towers": schemas.TOWERS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(
        schemas.to_struct_type(_TABLE_SCHEMAS[table_name])
    ).parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. Uses a glob pattern because a literal path must be a folder."""
    reader = spark.readStream.schema(
        schemas.to_struct_type(_TABLE_SCHEMAS[table_name])
    ).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def history(
    spark: SparkSession, data_dir: str, table_name: str = "network_events"
) -> DataFrame:
    """Read and enrich the valid events from a historical events table."""
    return enrich(filter_valid(read_table(spark, data_dir, table_name)))


def read_bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``bus_messages`` table."""
    return read_table(spark, data_dir, "bus_messages")


def stream_bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``bus_messages`` table as a stream."""
    return stream_table(spark, data_dir, "bus_messages")


def read_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``bus_messages`` into valid, enriched events."""
    return parse_and_enrich(read_bus_messages(spark, data_dir))


def stream_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``bus_messages`` into a stream of valid, enriched events."""
    return parse_and_enrich(stream_bus_messages(spark, data_dir))
