"""Passes each batch's partial KPI sums from the parsing query to the window aggregation query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.config import WindowConfig
from mastwatch.files import Folder
from mastwatch.functions.aggregates import (
    KPI_SUM_COLUMNS,
    kpi_sum_exprs,
    rollup_sum_exprs,
)
from mastwatch.operators.kpi import window_close_time, aggregate_by_window
from mastwatch.schemas import GOLD_EVENTS, TIMESTAMP, WINDOW, to_struct_type
from mastwatch.sinks.table import TransactionId
from mastwatch.sources.messages import NO_FILE_AGE_LIMIT_OPTIONS

_MAX_TIME_NAME = "_newest"
_NO_EVENT_SENTINEL = -(2**62)


class StagingArea:
    """An append-only folder with one subfolder per batch, published by an atomic rename.

    A subfolder holds one row per window and key, so it contains no personal data. It also records
    the maximum event time so far, which lets the parsing query identify late events exactly, even
    on retries. Only on-time events are staged, so the window query's watermark never drops a row.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], windows: WindowConfig
    ):
        self._spark = spark
        self._keys = list(keys)
        self._windows = windows
        self._folder = Folder(spark, path)
        self._run = self._folder.claim("run-")
        self._folder.create()
        self._handed_over: list[tuple[int, int]] = []

    def is_late(self, txn_id: TransactionId) -> Column:
        """Return a predicate matching events whose window was closed by an earlier batch."""
        return F.expr(
            f"unix_micros({window_close_time(self._windows)})"
        ) <= self._newest_before(txn_id)

    def add(self, events_df: DataFrame, txn_id: TransactionId) -> int:
        """Idempotently stage the sums of a batch's on-time events. Return the late event count."""
        if self._folder.find(f"*/{txn_id.number}"):
            return 0
        time_col = self._windows.clock
        is_late = self.is_late(txn_id)
        aggregates = kpi_sum_exprs() | {time_col: f"max({time_col})"}
        sums_df = aggregate_by_window(
            events_df.filter(~is_late), self._keys, aggregates, self._windows
        )
        temp_dir = f"{self._run}/_{txn_id.number}"
        sums_df.drop(*WINDOW).write.parquet(f"{self._folder.path}/{temp_dir}")

        running_max = F.greatest(
            F.unix_micros(F.max(time_col)), F.lit(self._newest_before(txn_id))
        )
        max_event_micros, late_count = events_df.agg(
            running_max, F.count_if(is_late)
        ).first()
        self._folder.publish_text(f"{temp_dir}/{_MAX_TIME_NAME}", str(max_event_micros))
        self._folder.rename(temp_dir, f"{self._run}/{txn_id.number}")
        self._handed_over.append((txn_id.number, max_event_micros))
        return late_count

    def closed_sums(self) -> DataFrame:
        """Return a stream of per-window totals, each emitted when its window closes."""
        key_columns = {key: GOLD_EVENTS[key] for key in self._keys}
        schema = to_struct_type(
            key_columns | KPI_SUM_COLUMNS | {self._windows.clock: TIMESTAMP}
        )
        reader = self._spark.readStream.schema(schema).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        sums_df = reader.parquet(self._folder.path, recursiveFileLookup=True)
        return aggregate_by_window(
            sums_df, self._keys, rollup_sum_exprs(*KPI_SUM_COLUMNS), self._windows
        )

    def release(self, closed_windows_df: DataFrame, _: TransactionId) -> None:
        """Delete this run's subfolders that the window query has already consumed.

        A window closes only after a batch with later events is committed to that query's state. The
        last two subfolders are retained in case the last batch is retried.
        """
        if len(self._handed_over) > 2:
            max_window_end = (
                closed_windows_df.selectExpr("unix_micros(max(window_end))").first()[0]
                or _NO_EVENT_SENTINEL
            )
            while (
                len(self._handed_over) > 2 and self._handed_over[0][1] < max_window_end
            ):
                self._folder.discard(f"{self._run}/{self._handed_over.pop(0)[0]}")

    def _newest_before(self, txn_id: TransactionId) -> int:
        max_time_files = self._folder.find(f"*/{txn_id.number - 1}/{_MAX_TIME_NAME}")
        return (
            int(self._folder.read_text(max_time_files[0]))
            if max_time_files
            else _NO_EVENT_SENTINEL
        )
