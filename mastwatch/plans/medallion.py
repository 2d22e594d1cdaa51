"""Streaming, restart, backfill, replay and query jobs for the Bronze, Silver and Gold layers."""

import math

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions import named_columns
from mastwatch.functions.clocks import MINUTE, period_start
from mastwatch.maintenance.backfill import (
    append_gold,
    backfill,
    rebuild_from_bronze,
    replay_text_archive,
)
from mastwatch.reports.layers import (
    delivery_batches,
    late_data_report,
    layer_totals,
    reconcile_deliveries,
)
from mastwatch.reports.towers import tower_load
from mastwatch.session import new_work_dir
from mastwatch.sinks.lake import LAYERS, Lake
from mastwatch.sinks.table import TransactionId
from mastwatch.sources.messages import LandingZone
from mastwatch.sources.tables import (
    read_live_events,
    stream_bus_messages,
    read_bus_messages,
    read_table,
)
from mastwatch.sources.text_archive import write_lines
from mastwatch.streaming.medallion import start_live_job
from mastwatch.streaming.recovery import simulate_external_reader, simulate_restart
from mastwatch.streaming.runner import (
    FAST_TRIGGER_INTERVAL,
    Runner,
    await_all,
    process_arrivals,
)


def medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job and count the rows, events and towers in each layer."""
    return layer_totals(_stream_to_lake(spark, data_dir, *LAYERS), count_towers=True)


def stream_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every streamed delivery, valid or not, losslessly in Bronze."""
    return _stream_to_lake(spark, data_dir, "bronze")["bronze"].read()


def stream_bronze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream as per-minute raw text files, storing undecodable messages separately."""
    lake = _stream_to_lake(spark, data_dir, "bronze_text")
    window_start = named_columns(window_start=period_start("publish_ts", MINUTE))
    undecodable = lake["undecodable"].read().select(*window_start, "undecoded")
    return lake.raw_text().read().unionByName(undecodable, allowMissingColumns=True)


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream's valid, enriched events as JSON lines, preserving unknown keys."""
    return _stream_to_lake(spark, data_dir, "silver")["silver"].read()


def stream_gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream's valid, enriched events to the Gold events table."""
    return _stream_to_lake(spark, data_dir, "gold_events")["gold_events"].read()


def stream_tower_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-tower KPIs as each one-minute window closes."""
    return _stream_to_lake(spark, data_dir, "gold_tower_kpi")["gold_tower_kpi"].read()


def stream_time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append network-wide KPIs per time slot as each one-minute window closes."""
    return _stream_to_lake(spark, data_dir, "gold_time_kpi")["gold_time_kpi"].read()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on 30-minute batches in arrival order and report late events."""
    work_dir = new_work_dir(spark, "lake")
    lake = Lake(spark, work_dir, keep_publish_time=True)
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    runner = Runner(f"{work_dir}/checkpoints", FAST_TRIGGER_INTERVAL)
    arrivals = landing_zone.deliver_in_order(
        read_bus_messages(spark, data_dir), 30 * MINUTE
    )
    layers = ("gold_events", "late_events", "gold_tower_kpi")
    process_arrivals(
        arrivals, *start_live_job(landing_zone.stream(), lake, runner, layers)
    )
    return late_data_report(lake)


def stream_bus_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog through the CLI, limiting each micro-batch to a quarter of its rows."""
    # Imported here to avoid a circular import: the CLI lists this module's jobs at import time.
    from mastwatch import cli

    work_dir = new_work_dir(spark, "backlog")
    deliveries = read_bus_messages(spark, data_dir)
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    max_batch_rows = max(1, math.ceil(deliveries.count() / 4))
    landing_zone.deliver_backlog(deliveries, rows_per_file=max_batch_rows)
    source_args = [
        "--source",
        landing_zone.path,
        "--option",
        "pathGlobFilter",
        "*.parquet",
    ]
    cli.main(
        [
            "live",
            *source_args,
            "--max-batch-rows",
            str(max_batch_rows),
            "--lake",
            f"{work_dir}/lake",
        ],
        spark,
    )
    return delivery_batches(Lake(spark, f"{work_dir}/lake"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with a quarantine table and check for lost or duplicated deliveries."""
    return reconcile_deliveries(
        _stream_to_lake(spark, data_dir, "bronze", "silver", "quarantine")
    )


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the streaming job before its checkpoint commit, restart it, and report counts per run."""
    return simulate_restart(
        read_bus_messages(spark, data_dir), new_work_dir(spark, "drill")
    )


def medallion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all layers, reprocess only the latest date, and return totals per layer and date."""
    lake = Lake(spark, new_work_dir(spark, "lake"))
    deliveries = read_bus_messages(spark, data_dir)
    if dates := backfill(deliveries, lake):
        backfill(deliveries, lake, first_date=dates[-1], last_date=dates[-1])
    return layer_totals(lake, "publish_date")


def replay_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Gold tables from archived text files and return tower KPIs by event time."""
    work_dir = new_work_dir(spark, "lake")
    lake = Lake(spark, work_dir)
    write_lines(
        read_table(spark, data_dir, "archive_lines"), "line_text", f"{work_dir}/archive"
    )
    replay_text_archive(f"{work_dir}/archive", lake)
    return lake["gold_tower_kpi"].read()


def replay_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream, rebuild Silver and Gold from Bronze alone, and return the tower KPIs."""
    lake = _stream_to_lake(spark, data_dir, "bronze")
    rebuild_from_bronze(lake)
    return lake["gold_tower_kpi"].read()


def gold_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three Gold tables, register them as SQL views, and query each tower's load."""
    lake = Lake(spark, new_work_dir(spark, "lake"))
    append_gold(read_live_events(spark, data_dir), lake, TransactionId("bus_messages"))
    lake.register_snapshots()
    return tower_load(spark)


def gold_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Gold table counts seen by an external SQL reader during appends and compaction."""
    return simulate_external_reader(
        read_bus_messages(spark, data_dir), new_work_dir(spark, "drill")
    )


def _stream_to_lake(spark: SparkSession, data_dir: str, *layers: str) -> Lake:
    lake = Lake(spark, new_work_dir(spark, "lake"))
    runner = Runner(f"{lake.root}/checkpoints")
    await_all(
        *start_live_job(stream_bus_messages(spark, data_dir), lake, runner, layers)
    )
    return lake
