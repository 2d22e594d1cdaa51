"""Schemas for the input datasets and the stored layers."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Columns = Mapping[str, DataType]

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

LABELS = ("event_id", "subscriber_id", "tower_id", "province", "technology")
MEASURES = (
    "download_mb",
    "upload_mb",
    "latency_ms",
    "packet_loss",
    "signal_strength_dbm",
)
KPI_MEASURES = (*MEASURES, "total_throughput")
PAYLOAD_KEYS = (*LABELS, *MEASURES, "timestamp")

READING = {**dict.fromkeys(LABELS, STRING), **dict.fromkeys(MEASURES, DOUBLE)}
EVENT = {**READING, "timestamp_text": STRING}

BUS_MESSAGES = {
    "delivery_id": LONG,
    "message_id": LONG,
    "publish_ts": TIMESTAMP,
    "receive_ts": TIMESTAMP,
    "payload": BINARY,
}
NETWORK_EVENTS = {"message_id": LONG, "publish_ts": TIMESTAMP, **EVENT}
ARCHIVE_LINES = {"file_name": STRING, "line_no": LONG, "line_text": STRING}
TOWERS = {"tower_id": STRING, "province": STRING, "technology": STRING}
SUBSCRIBERS = {"subscriber_id": STRING, "handset_model": STRING, "closed_on": DATE}
TOWER_INCIDENTS = {
    "incident_id": LONG,
    "tower_id": STRING,
    "opened_ts": TIMESTAMP,
    "closed_ts": TIMESTAMP,
    "cause": STRING,
    "note": STRING,
}

GRADES = dict.fromkeys(
    ("signal_level", "latency_category", "packet_loss_category", "network_quality"),
    STRING,
)
THROUGHPUT = dict.fromkeys(
    ("throughput_ratio", "total_throughput", "upload_ratio"), DOUBLE
)
TIME_SLOT = {"hour": LONG, "day_of_week": STRING, "is_peak_hour": BOOLEAN}
FEATURES = {**GRADES, **THROUGHPUT, **TIME_SLOT}

TOWER_KEYS = ("tower_id",)
TIME_KEYS = tuple(TIME_SLOT)
KPI = {"event_count": LONG, **{f"avg_{measure}": DOUBLE for measure in KPI_MEASURES}}
WINDOW = {"window_start": TIMESTAMP, "window_end": TIMESTAMP}

BRONZE = {
    "delivery_id": LONG,
    "message_id": LONG,
    "publish_ts": TIMESTAMP,
    "message": STRING,
    "undecoded": BINARY,
}
QUARANTINE = {
    "delivery_id": LONG,
    "publish_ts": TIMESTAMP,
    "reject_reason": STRING,
    "payload": BINARY,
}
SILVER = {
    "delivery_id": LONG,
    "publish_ts": TIMESTAMP,
    **EVENT,
    **FEATURES,
    "extra_fields": STRING,
}
GOLD_EVENTS = {**READING, **FEATURES, "timestamp": TIMESTAMP}
UNDECODABLE = {"delivery_id": LONG, "publish_ts": TIMESTAMP, "undecoded": BINARY}
DELIVERED_EVENTS = {"delivery_id": LONG, "publish_ts": TIMESTAMP, **GOLD_EVENTS}
GOLD_TOWER_KPI = {"tower_id": STRING, **KPI, **WINDOW}
GOLD_TIME_KPI = {**TIME_SLOT, **KPI, **WINDOW}


def to_struct_type(columns: Columns) -> StructType:
    """Build a Spark schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
