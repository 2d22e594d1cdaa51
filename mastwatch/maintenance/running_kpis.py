"""Incremental KPI tables that merge new events without reprocessing earlier ones.

The tables store counts and exact sums. Averages are rounded only on read, so any number of merges
gives the same result as a full recomputation.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mastwatch.config import MINUTE_WINDOWS, WindowConfig
from mastwatch.functions import clocks, named_columns
from mastwatch.functions.aggregates import (
    KPI_SUM_COLUMNS,
    POOR_COUNT,
    kpi_sum_exprs,
    rollup_sum_exprs,
)
from mastwatch.operators.kpi import window_close_time, window_sums, with_averages
from mastwatch.schemas import DATE, LONG, STRING, TOWER_KEYS, WINDOW
from mastwatch.sinks.lake import BY_WINDOW_DATE
from mastwatch.sinks.merge import merge
from mastwatch.sinks.table import DatePartition, TransactionId, Table


class RepairableTowerKpi:
    """Windowed tower KPIs that can be corrected with late-arriving events."""

    def __init__(
        self, spark: SparkSession, path: str, windows: WindowConfig = MINUTE_WINDOWS
    ):
        columns = {"tower_id": STRING, **KPI_SUM_COLUMNS, **WINDOW, "late_count": LONG}
        self.table = Table(spark, path, columns, BY_WINDOW_DATE)
        self._windows = windows

    def split_by_arrival(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split events into (on-time, late), using the window end plus the delay as the cutoff."""
        cutoff = window_close_time(self._windows)
        return events.filter(f"receive_ts < {cutoff}"), events.filter(
            f"receive_ts >= {cutoff}"
        )

    def add(self, on_time_events: DataFrame, txn_id: TransactionId) -> None:
        """Merge on-time events into the table. Idempotent per transaction ID."""
        self._merge(on_time_events, "0L", txn_id)

    def repair(self, late_events: DataFrame, txn_id: TransactionId) -> None:
        """Upsert the rows affected by late events. Idempotent per transaction ID."""
        self._merge(late_events, "event_count", txn_id)

    def read(self) -> DataFrame:
        """Return the KPI rows with their late event count and repair status."""
        repair_status = """CASE late_count
            WHEN 0 THEN 'unchanged' WHEN event_count THEN 'inserted' ELSE 'updated' END"""
        return with_averages(self.table.read()).select(
            "*", *named_columns(repair=repair_status)
        )

    def _merge(
        self, events: DataFrame, late_count_expr: str, txn_id: TransactionId
    ) -> None:
        sums = window_sums(events, TOWER_KEYS, self._windows)
        updates = sums.select("*", *named_columns(late_count=late_count_expr))
        merge(
            self.table,
            updates,
            rollup_sum_exprs(*KPI_SUM_COLUMNS, "late_count"),
            txn_id,
        )


class DailyTowerKpi:
    """Tower KPIs per UTC event date. Late events update the date on which they occurred."""

    _TOTALS = {**KPI_SUM_COLUMNS, "poor_count": LONG, "load_count": LONG}

    def __init__(self, spark: SparkSession, path: str):
        columns = {"tower_id": STRING, "event_date": DATE, **self._TOTALS}
        weekly_partition = DatePartition(
            "week_start", clocks.start_of_week("event_date")
        )
        self.table = Table(spark, path, columns, weekly_partition)

    def add(self, events: DataFrame, txn_id: TransactionId) -> None:
        """Merge one load of events into the table. Idempotent per transaction ID."""
        updates = events.groupBy(
            "tower_id", *named_columns(event_date=clocks.utc_date("timestamp"))
        ).agg(*named_columns(**kpi_sum_exprs(), poor_count=POOR_COUNT, load_count="1L"))
        merge(self.table, updates, rollup_sum_exprs(*self._TOTALS), txn_id)

    def read(self) -> DataFrame:
        """Return the KPI rows with their counts of Poor events and contributing loads."""
        return with_averages(self.table.read())


def split_weekly_loads(df: DataFrame) -> Iterator[tuple[TransactionId, DataFrame]]:
    """Split rows into one load per UTC week of ``publish_ts``, oldest first.

    Each load is a simple range filter on ``publish_ts``, so its scan skips other weeks' files.
    """
    week_starts = (
        df.selectExpr(clocks.start_of_week(clocks.utc_date("publish_ts")))
        .distinct()
        .collect()
    )
    for (week_start,) in sorted(week_starts):
        start, end = (
            clocks.start_of_day(f"DATE'{week_start + timedelta(days)}'")
            for days in (0, 7)
        )
        yield TransactionId(f"week of {week_start}"), df.filter(
            f"publish_ts >= {start} AND publish_ts < {end}"
        )
