"""Detects towers that stop sending events, which the KPI tables show only as missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.config import MINUTE_WINDOWS
from mastwatch.functions import named_columns
from mastwatch.functions.clocks import (
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    utc_date,
)
from mastwatch.schemas import LONG, STRING, TIMESTAMP
from mastwatch.session import checkpoint_df
from mastwatch.sinks.merge import merge
from mastwatch.sinks.table import DatePartition, TransactionId, Table
from mastwatch.streaming.runner import Runner

# An activity interval containing no silence, with bounds in microseconds since the epoch.
_ACTIVITY_SCHEMA = {"tower_id": STRING, "first": LONG, "last": LONG}
_NO_WATERMARK = -(2**62)


def silence_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one row per silence; ``resumed_ts`` is null while it is ongoing."""
    columns = {"tower_id": STRING, "last_seen_ts": TIMESTAMP, "resumed_ts": TIMESTAMP}
    return Table(
        spark, path, columns, DatePartition("last_seen_date", utc_date("last_seen_ts"))
    )


def start_silences(
    events: DataFrame,
    table: Table,
    runner: Runner,
    timeout_seconds: int = 10 * MINUTE,
    delay_seconds: int = MINUTE_WINDOWS.delay_seconds,
) -> StreamingQuery:
    """Start a query that records when each tower goes silent and when it resumes.

    A tower is silent once the watermark is more than ``timeout_seconds`` past its last event.
    Events are buffered until the watermark reaches them, since they may arrive out of order. Events
    behind the watermark are dropped, so a silence is never retracted. State holds only each tower's
    latest activity interval and the buffered ones.
    """
    timeout_micros = timeout_seconds * MICROS_PER_SECOND
    over_clause = "OVER (PARTITION BY tower_id ORDER BY first, last)"

    def compute_watermark(activity_df: DataFrame) -> int:
        latest_micros = activity_df.selectExpr("max(last)").first()[0]
        return (
            _NO_WATERMARK
            if latest_micros is None
            else latest_micros - delay_seconds * MICROS_PER_SECOND
        )

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, txn_id: TransactionId
    ) -> DataFrame:
        previous_watermark = compute_watermark(state_df)
        activity_df = checkpoint_df(
            batch_df.filter(f"unix_micros(publish_ts) > {previous_watermark}")
            .groupBy(
                "tower_id",
                *named_columns(period=period_number("publish_ts", timeout_seconds)),
            )
            .agg(
                *named_columns(
                    first="unix_micros(min(publish_ts))",
                    last="unix_micros(max(publish_ts))",
                )
            )
            .drop("period")
            .unionByName(state_df)
        )
        current_watermark = compute_watermark(activity_df)
        gaps = activity_df.selectExpr(
            "tower_id",
            "first",
            f"max(last) {over_clause} AS last_seen",
            f"lead(if(first <= {current_watermark}, first, NULL)) {over_clause} AS resumed",
        )
        is_silence = (
            f"coalesce(resumed, {current_watermark}) - last_seen > {timeout_micros}"
        )
        is_changed = f"resumed IS NOT NULL OR {previous_watermark} - last_seen <= {timeout_micros}"
        changes = gaps.filter(f"{is_silence} AND ({is_changed})").selectExpr(
            "tower_id",
            "timestamp_micros(last_seen) AS last_seen_ts",
            "timestamp_micros(resumed) AS resumed_ts",
        )
        table.purge()
        merge(table, changes, {"resumed_ts": "max(resumed_ts)"}, txn_id)
        return gaps.filter("resumed IS NULL").withColumnRenamed("last_seen", "last")

    return runner.with_memory(
        events.select("tower_id", "publish_ts"),
        "silences",
        _ACTIVITY_SCHEMA,
        update_state,
    )
