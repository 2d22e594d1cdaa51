"""Deduplicates redeliveries and producer retries in a stream ordered by ``receive_ts``.

Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary row and doesn't
refresh the TTL when a duplicate arrives. Instead, each batch is joined to a state table of recent
IDs and then appends its own. State is never rewritten; a batch's entries are evicted together once
they have all expired.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions import named_columns
from mastwatch.functions.clocks import (
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    add_seconds,
)
from mastwatch.operators.joins import LookupTable
from mastwatch.schemas import DELIVERED_EVENTS, STRING, TIMESTAMP
from mastwatch.session import checkpoint_df
from mastwatch.sinks.lake import BY_PUBLISH_DATE
from mastwatch.sinks.table import TransactionId, Table, parse_batch_number
from mastwatch.streaming.runner import Runner

_STATE_SCHEMA = {"event_id": STRING, "last_receive_ts": TIMESTAMP}


def unique_events_table(spark: SparkSession, path: str) -> Table:
    """Open the table of deduplicated events: delivery ID, publish time and the Gold columns."""
    return Table(spark, path, DELIVERED_EVENTS, BY_PUBLISH_DATE)


def start_dedup(
    events: DataFrame, table: Table, runner: Runner, ttl_seconds: int = HOUR
) -> StreamingQuery:
    """Append each delivery whose ``event_id`` was not received in the last ``ttl_seconds``."""
    state_table = Table(
        events.sparkSession, f"{runner.checkpoints}/dedup/memory", _STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if state_table.version().has(txn_id):
            return
        candidates_df = checkpoint_df(_aggregate_deliveries(batch_df, ttl_seconds))
        max_receive_micros = candidates_df.selectExpr(
            "unix_micros(max(last_receive_ts))"
        ).first()[0]
        if max_receive_micros is None:
            return
        seen_df = LookupTable(candidates_df.select("event_id"), ["event_id"]).attach(
            state_table.read(), "left_semi"
        )
        table.append(_filter_new_events(candidates_df, seen_df, ttl_seconds), txn_id)

        expired = [
            f
            for f in state_table.folders()
            if parse_batch_number(f)
            < max_receive_micros - ttl_seconds * MICROS_PER_SECOND
        ]
        state_table.commit(
            state_table.stage(candidates_df, batch=f"{max_receive_micros}L"),
            expired,
            txn_id,
        )
        state_table.purge()

    return runner.for_each_batch(
        events.select("receive_ts", *DELIVERED_EVENTS), "dedup", process_batch
    )


def _aggregate_deliveries(batch_df: DataFrame, ttl_seconds: int) -> DataFrame:
    """Aggregate deliveries to one row per event ID and period of ``ttl_seconds``.

    Only the first delivery in a period can be new, so partial aggregation collapses any number of
    duplicates before the shuffle.
    """
    first_expr = f"min(struct(receive_ts, {', '.join(DELIVERED_EVENTS)}))"
    grouped = batch_df.groupBy(
        "event_id", *named_columns(period=period_number("receive_ts", ttl_seconds))
    )
    return grouped.agg(
        *named_columns(first=first_expr, last_receive_ts="max(receive_ts)")
    )


def _filter_new_events(
    candidates_df: DataFrame, seen_df: DataFrame, ttl_seconds: int
) -> DataFrame:
    window_spec = (
        "OVER (PARTITION BY event_id ORDER BY period NULLS FIRST, last_receive_ts)"
    )
    expiry_expr = add_seconds(f"lag(last_receive_ts) {window_spec}", ttl_seconds)
    return (
        candidates_df.unionByName(seen_df, allowMissingColumns=True)
        .select("first", *named_columns(forgotten_at=expiry_expr))
        .filter("first IS NOT NULL AND coalesce(first.receive_ts > forgotten_at, true)")
        .select("first.*")
    )
