"""The live job that populates the Bronze, Silver and Gold layers from one message stream.

The source is read and parsed once. A second query holds the window state, so events are written
without waiting for their window to close::

    messages -- events: decode, parse, validate, enrich -+-> bronze, bronze_text, quarantine
                                                         +-> silver, gold_events, late_events
                                                         +-> sums -- kpi -> the two KPI tables

Late events are excluded only from the KPIs. No query reads from a layer, so compaction and erasure
can run on any layer while the job is active.
"""

import logging
from collections.abc import Collection
from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.config import MINUTE_WINDOWS, THRESHOLDS, Thresholds, WindowConfig
from mastwatch.functions import named_columns
from mastwatch.operators.events import (
    REJECT_REASON,
    enrich,
    parse_and_enrich,
    with_extra_fields,
)
from mastwatch.operators.ingest import decode, parse, restore_payloads
from mastwatch.operators.kpi import roll_up, window_sums
from mastwatch.schemas import BRONZE, EVENT
from mastwatch.sinks.lake import KPI_LAYERS, LAYERS, OPTIONAL_LAYERS, Lake
from mastwatch.sinks.table import TransactionId
from mastwatch.streaming.hand_off import StagingArea
from mastwatch.streaming.runner import Runner

KPI_QUERY = "kpi"

_LOG = logging.getLogger(__name__)
_RAW_LAYERS = {"bronze", "bronze_text"}


def start_live_job(
    messages_df: DataFrame,
    lake: Lake,
    runner: Runner,
    layers: Collection[str] = LAYERS,
    thresholds: Thresholds = THRESHOLDS,
    windows: WindowConfig = MINUTE_WINDOWS,
) -> list[StreamingQuery]:
    """Start the queries that populate the given layers, or resume them from their checkpoints.

    Optional layers can be added to the five default layers at any time. The other layers and the
    window config must stay the same for the lifetime of the runner's checkpoints. If the runner has
    no trigger interval, this call blocks until the events query ends and then starts the KPI query.
    """
    if unknown_layers := set(layers) - {*LAYERS, *OPTIONAL_LAYERS}:
        raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
    keys_by_layer = {
        layer: keys for layer, keys in KPI_LAYERS.items() if layer in layers
    }
    event_layers = set(layers) - keys_by_layer.keys()
    if not keys_by_layer:
        return [
            _start_events_query(
                messages_df, lake, runner, event_layers, thresholds, None
            )
        ]

    # Roll up both tables from one aggregation over all keys, so they always count the same events.
    keys = [key for layer_keys in keys_by_layer.values() for key in layer_keys]
    outputs = {
        lake[layer]: partial(roll_up, keys=layer_keys)
        for layer, layer_keys in keys_by_layer.items()
    }
    if not event_layers:
        sums_df = window_sums(parse_and_enrich(messages_df, thresholds), keys, windows)
        return [runner.append_tables(sums_df, KPI_QUERY, outputs)]

    staging = StagingArea(
        messages_df.sparkSession, f"{runner.checkpoints}/hand-off", keys, windows
    )
    events_query = _start_events_query(
        messages_df, lake, runner, event_layers, thresholds, staging
    )
    if runner.every is None:
        # The query retains its exception and raises it again when the caller awaits it.
        with suppress(StreamingQueryException):
            events_query.awaitTermination()
    kpi_query = runner.append_tables(
        staging.closed_sums(), KPI_QUERY, outputs, staging.release
    )
    return [events_query, kpi_query]


def _start_events_query(
    messages_df: DataFrame,
    lake: Lake,
    runner: Runner,
    layers: set[str],
    thresholds: Thresholds,
    staging: StagingArea | None,
) -> StreamingQuery:
    def enrich_valid_events(batch_df: DataFrame) -> DataFrame:
        return enrich(batch_df.filter("reject_reason IS NULL"), thresholds)

    def stage_kpi_sums(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if late_count := staging.add(enrich_valid_events(batch_df), txn_id):
            _LOG.warning(
                "batch %d has %d events that came after their window",
                txn_id.number,
                late_count,
            )

    def write_late_events(batch_df: DataFrame, txn_id: TransactionId) -> None:
        lake["late_events"].append(
            enrich_valid_events(batch_df).filter(staging.is_late(txn_id)), txn_id
        )

    transforms = {
        "bronze": lambda df: df,
        "quarantine": lambda df: restore_payloads(
            df.filter("reject_reason IS NOT NULL")
        ),
        "silver": lambda df: with_extra_fields(enrich_valid_events(df)),
        "gold_events": enrich_valid_events,
    }
    outputs = {
        lake[layer]: transform
        for layer, transform in transforms.items()
        if layer in layers
    }
    batch_writers = [stage_kpi_sums] if staging else []
    if staging and "late_events" in layers:
        batch_writers.append(write_late_events)
    if "bronze_text" in layers:
        outputs[lake["undecodable"]] = lambda df: df.filter("undecoded IS NOT NULL")
        batch_writers.append(lake.raw_text().append)

    # Select only the required columns, as Spark can't prune columns across foreachBatch.
    stream_df = decode(messages_df).select(*BRONZE)
    if staging or layers - _RAW_LAYERS:
        stream_df = parse(stream_df).select(
            *BRONZE, *EVENT, *named_columns(reject_reason=REJECT_REASON)
        )
    return runner.append_tables(stream_df, "events", outputs, *batch_writers)
