"""Maintains each tower's latest reading and running totals for the live dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import POOR_COUNT, rollup_sum_exprs
from mastwatch.functions.clocks import timestamp_sort_key
from mastwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from mastwatch.sinks.merge import merge
from mastwatch.sinks.table import TransactionId, Table
from mastwatch.streaming.runner import Runner

_LATEST_READING_SCHEMA = {
    "last_publish_ts": TIMESTAMP,
    "last_delivery_id": LONG,
    "province": STRING,
    "technology": STRING,
    "latency_ms": DOUBLE,
    "packet_loss": DOUBLE,
    "network_quality": STRING,
}


def status_table(spark: SparkSession, path: str) -> Table:
    """Return the status table: one row per tower with its running totals and latest reading."""
    totals_schema = {"tower_id": STRING, "event_count": LONG, "poor_count": LONG}
    return Table(spark, path, totals_schema | _LATEST_READING_SCHEMA)


def start_status(events: DataFrame, table: Table, runner: Runner) -> StreamingQuery:
    """Upsert events into the status table. Older events update the counts but not the reading."""
    latest_reading = f"max(struct({', '.join(_LATEST_READING_SCHEMA)}))"
    merge_exprs = rollup_sum_exprs("event_count", "poor_count") | {
        n: f"{latest_reading}.{n}" for n in _LATEST_READING_SCHEMA
    }
    # Group by the string columns so Spark uses hash aggregation instead of sort aggregation.
    string_columns = [
        name for name, dtype in _LATEST_READING_SCHEMA.items() if dtype == STRING
    ]
    latest_exprs = {
        name: f"max_by({name}, turn)"
        for name in _LATEST_READING_SCHEMA
        if name not in string_columns
    }

    def upsert_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        preaggregated_df = batch_df.groupBy("tower_id", *string_columns).agg(
            *named_columns(
                event_count="count(*)", poor_count=POOR_COUNT, **latest_exprs
            )
        )
        table.purge()
        merge(
            table,
            preaggregated_df.groupBy("tower_id").agg(*named_columns(**merge_exprs)),
            merge_exprs,
            txn_id,
        )

    column_renames = {
        "publish_ts": "last_publish_ts",
        "delivery_id": "last_delivery_id",
    }
    readings = events.select(
        "*", *named_columns(turn=timestamp_sort_key(*column_renames))
    ).withColumnsRenamed(column_renames)
    readings = readings.select("tower_id", "turn", *_LATEST_READING_SCHEMA)
    return runner.for_each_batch(readings, "status", upsert_batch)
