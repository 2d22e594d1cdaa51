"""Raises an alert when a tower stays degraded, and clears it when the tower has recovered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import IS_DEGRADED
from mastwatch.functions.clocks import utc_date
from mastwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP
from mastwatch.session import checkpoint_df
from mastwatch.sinks.merge import merge
from mastwatch.sinks.table import DatePartition, TransactionId, Table
from mastwatch.streaming.runner import Runner

_ALERT_SCHEMA = {
    "tower_id": STRING,
    "raised_ts": TIMESTAMP,
    "cleared_ts": TIMESTAMP,
    "bad_windows": LONG,
    "worst_latency_ms": DOUBLE,
}
_ALERT_MERGE_AGGREGATES = {
    "cleared_ts": "max(cleared_ts)",
    "bad_windows": "sum(bad_windows)",
    "worst_latency_ms": "max(worst_latency_ms)",
}
# Each tower's most recent windows, with the start time of any alert still open after each window.
_STATE_SCHEMA = {
    "tower_id": STRING,
    "window_end": TIMESTAMP,
    "is_bad": BOOLEAN,
    "open_since": TIMESTAMP,
}


def alert_table(spark: SparkSession, path: str) -> Table:
    """Open the alert table: one row per alert, with a null ``cleared_ts`` until it is cleared."""
    return Table(
        spark, path, _ALERT_SCHEMA, DatePartition("raised_date", utc_date("raised_ts"))
    )


def start_alerts(
    tower_kpis_df: DataFrame, table: Table, runner: Runner, min_consecutive: int = 3
) -> StreamingQuery:
    """Start a query that upserts alerts from a stream of finalized tower KPI windows.

    An alert is raised after ``min_consecutive`` consecutive degraded windows and cleared after the
    same number of healthy ones. Minutes without events do not reset the count.
    """

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, txn_id: TransactionId
    ) -> DataFrame:
        combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        windows_df = checkpoint_df(_with_alerts(combined_df, min_consecutive))
        alert_windows_df = windows_df.filter(
            "is_new AND (is_open OR was_open)"
        ).selectExpr(
            "tower_id",
            "raised_ts",
            "if(is_open, NULL, window_end) AS cleared_ts",
            "bigint(is_bad) AS bad_windows",
            "avg_latency_ms AS worst_latency_ms",
        )
        updates_df = alert_windows_df.groupBy("tower_id", "raised_ts").agg(
            *named_columns(**_ALERT_MERGE_AGGREGATES)
        )
        table.purge()
        merge(table, updates_df, _ALERT_MERGE_AGGREGATES, txn_id)
        return windows_df.filter("is_recent").selectExpr(
            "tower_id",
            "window_end",
            "is_bad",
            "if(is_open, raised_ts, NULL) AS open_since",
        )

    flagged_df = tower_kpis_df.select(
        "tower_id",
        "window_end",
        "avg_latency_ms",
        *named_columns(is_bad=IS_DEGRADED, is_new="true"),
    )
    return runner.with_memory(flagged_df, "alerts", _STATE_SCHEMA, process_batch)


def _with_alerts(windows_df: DataFrame, min_consecutive: int) -> DataFrame:
    """Add alert state columns to each window.

    An alert is open if the latest run of ``min_consecutive`` same-status windows was degraded.
    """
    window_spec = "PARTITION BY tower_id ORDER BY window_end"
    rolling_window = f"OVER ({window_spec} ROWS {min_consecutive - 1} PRECEDING)"
    alert_state_expr = f"""CASE
        WHEN is_new IS NULL THEN open_since IS NOT NULL
        WHEN count_if(is_bad) {rolling_window} = {min_consecutive} THEN true
        WHEN count_if(NOT is_bad) {rolling_window} = {min_consecutive} THEN false END"""
    raised_ts_expr = "if(is_new AND is_open AND NOT was_open, window_end, open_since)"
    return (
        windows_df.selectExpr("*", f"{alert_state_expr} AS verdict")
        .selectExpr("*", f"last(verdict, true) OVER ({window_spec}) IS TRUE AS is_open")
        .selectExpr("*", f"lag(is_open, 1, false) OVER ({window_spec}) AS was_open")
        .selectExpr(
            "*",
            f"max({raised_ts_expr}) OVER ({window_spec}) AS raised_ts",
            f"lead(window_end, {min_consecutive}) OVER ({window_spec}) IS NULL AS is_recent",
        )
    )
