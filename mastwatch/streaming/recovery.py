"""Simulations that check the live job's recovery and read consistency on a given storage system."""

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.maintenance.compaction import compact
from mastwatch.reports.layers import GOLD_TOTALS_SQL, layer_totals
from mastwatch.schemas import LONG, STRING
from mastwatch.session import run_concurrently, from_records
from mastwatch.sinks.lake import GOLD_LAYERS, Lake
from mastwatch.sources.messages import LandingZone
from mastwatch.streaming.medallion import KPI_QUERY, start_live_job
from mastwatch.streaming.runner import Runner, await_all


class PlannedStop(RuntimeError):
    """Injected failure that stops a query between writing a batch and checkpointing its commit."""


def simulate_restart(messages: DataFrame, work_dir: str) -> DataFrame:
    """Run the live job three times in a new directory and return layer totals after each run.

    Run 1 gets the first half of the publish-time range and fails between write and commit. Run 2
    gets the rest, replays the uncommitted batches and finalizes the open windows. Run 3 has no new
    input.
    """
    spark = messages.sparkSession
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    lake = Lake(spark, f"{work_dir}/lake")
    checkpoint_dir = f"{work_dir}/checkpoints"
    first_half, second_half = _split_by_publish_time(messages)

    landing_zone.deliver(first_half)
    failing_runner = Runner(checkpoint_dir, after_batch=_stop_after_last_batch)
    _await_planned_stops(start_live_job(landing_zone.stream(), lake, failing_runner))
    counts = [layer_totals(lake).selectExpr("1L AS run_no", "*")]

    landing_zone.deliver(second_half)
    for run_no in (2, 3):
        await_all(*start_live_job(landing_zone.stream(), lake, Runner(checkpoint_dir)))
        counts.append(layer_totals(lake).selectExpr(f"{run_no}L AS run_no", "*"))
    return reduce(DataFrame.union, counts)


def simulate_external_reader(messages: DataFrame, work_dir: str) -> DataFrame:
    """Query Gold table totals through views created once in another session, before any ingestion.

    Totals are collected at four stages: at the start, after the first half of the publish-time
    range, after compaction, and after the second half.
    """
    spark = messages.sparkSession
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    lake = Lake(spark, f"{work_dir}/lake")
    first_half, second_half = _split_by_publish_time(messages)
    reader_session = spark.newSession()
    for statement in lake.view_definitions():
        reader_session.sql(statement)

    def ingest(df: DataFrame) -> None:
        landing_zone.deliver(df)
        await_all(
            *start_live_job(
                landing_zone.stream(), lake, Runner(f"{work_dir}/checkpoints")
            )
        )

    def collect_counts(stage_no: int) -> list[dict]:
        return [
            {"stage_no": stage_no} | r.asDict()
            for r in reader_session.sql(GOLD_TOTALS_SQL).collect()
        ]

    counts = collect_counts(1)
    ingest(first_half)
    counts += collect_counts(2)
    run_concurrently(spark, lambda layer: compact(lake[layer]), GOLD_LAYERS)
    counts += collect_counts(3)
    ingest(second_half)
    counts += collect_counts(4)
    count_columns = dict.fromkeys(("row_count", "event_count", "tower_count"), LONG)
    return from_records(
        spark, counts, {"stage_no": LONG, "layer": STRING, **count_columns}
    )


def _split_by_publish_time(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    publish_micros = "unix_micros(publish_ts)"
    midpoint = (
        messages.selectExpr(
            f"coalesce(min({publish_micros}) + max({publish_micros}), 0)"
        ).first()[0]
        // 2
    )
    return messages.filter(f"{publish_micros} < {midpoint}"), messages.filter(
        f"{publish_micros} >= {midpoint}"
    )


def _stop_after_last_batch(query_name: str, batch: int) -> None:
    """Raise :class:`PlannedStop` after a query's last batch.

    All input arrives in batch 0, and the KPI query emits its closed windows in batch 1.
    """
    if batch == (1 if query_name == KPI_QUERY else 0):
        raise PlannedStop(f"the restart drill stops {query_name} after batch {batch}")


def _await_planned_stops(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise
