"""Builders for test input rows and tables. All events, messages and tickets are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch import schemas
from mastwatch.operators.events import enrich, filter_valid

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
HOUR, DAY = 3600, 86400
TABLE_SCHEMAS = {
    "network_events": schemas.NETWORK_EVENTS,
    "followup_events": schemas.NETWORK_EVENTS,
    "bus_messages": schemas.BUS_MESSAGES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "towers": schemas.TOWERS,
    "subscribers": schemas.SUBSCRIBERS,
    "tower_incidents": schemas.TOWER_INCIDENTS,
}

_ids = count(1)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def make_event(seconds: float = 0, **overrides) -> dict:
    """Build the JSON fields of a valid event with Excellent quality."""
    return {
        "event_id": f"event-{next(_ids)}",
        "subscriber_id": "S1",
        "tower_id": "T1",
        "province": "North",
        "technology": "5G",
        "download_mb": 300.0,
        "upload_mb": 70.0,
        "latency_ms": 15.0,
        "packet_loss": 0.5,
        "signal_strength_dbm": -75.0,
        "timestamp": timestamp_at(seconds).isoformat().replace("+00:00", "Z"),
    } | overrides


def make_event_row(seconds: float = 0, **overrides) -> dict:
    """Build a ``network_events`` row whose publish time equals its event time."""
    fields = make_event(seconds, **overrides)
    fields["timestamp_text"] = fields.pop("timestamp")
    return {"message_id": next(_ids), "publish_ts": timestamp_at(seconds)} | fields


def delivery(
    seconds: float = 0,
    *,
    payload: bytes | None = None,
    received: float | None = None,
    **overrides,
) -> dict:
    """Build a ``bus_messages`` row. The receive time defaults to the publish time."""
    row_id = next(_ids)
    return {
        "delivery_id": row_id,
        "message_id": row_id,
        "publish_ts": timestamp_at(seconds),
        "receive_ts": timestamp_at(seconds if received is None else received),
        "payload": (
            json.dumps(make_event(seconds, **overrides)).encode()
            if payload is None
            else payload
        ),
    }


def make_ticket(
    tower_id: str | None, opened: float, closed: float | None, cause=None
) -> dict:
    """Build a ``tower_incidents`` row."""
    return {
        "incident_id": next(_ids),
        "tower_id": tower_id,
        "opened_ts": timestamp_at(opened),
        "closed_ts": None if closed is None else timestamp_at(closed),
        "cause": cause,
    }


def make_arrow_table(rows: list[dict], columns: schemas.Columns) -> pa.Table:
    """Build an Arrow table from rows with the given schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.to_struct_type(columns)))


def make_df(spark, rows: list[dict], columns: schemas.Columns):
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_messages_df(spark, *rows: dict):
    """Build a DataFrame from ``bus_messages`` rows."""
    return make_df(spark, list(rows), schemas.BUS_MESSAGES)


def make_enriched_df(spark, rows: list[dict]):
    """Build a DataFrame of valid, enriched events from ``network_events`` rows."""
    return enrich(filter_valid(make_df(spark, rows, schemas.NETWORK_EVENTS)))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns),
            folder / f"{name}.parquet",
            500,
        )
    return str(folder)
