"""Event validation rules and reject reasons."""

from mastwatch.functions.clocks import is_timestamp
from mastwatch.schemas import EVENT, LABELS, MEASURES

# Constraints on non-null values. Spark orders NaN above every number, so it fails each range check.
FIELD_RULES = {
    "download_mb": "(download_mb >= 0 AND download_mb < 1e15)",
    "upload_mb": "(upload_mb >= 0 AND upload_mb < 1e15)",
    "latency_ms": "(latency_ms >= 0 AND latency_ms < 1e15)",
    "packet_loss": "(packet_loss >= 0 AND packet_loss <= 100)",
    "signal_strength_dbm": "(signal_strength_dbm >= -150 AND signal_strength_dbm <= -30)",
    "timestamp_text": is_timestamp("timestamp_text"),
}

# Use a plain conjunction so that null and range predicates are pushed down to Parquet scans.
IS_VALID = " AND ".join(
    [*(f"{label} IS NOT NULL" for label in LABELS), *FIELD_RULES.values()]
)

# In priority order: an event that fails several checks is reported under the first matching reason.
REJECT_CONDITIONS = {
    "missing_field": " OR ".join(f"{field} IS NULL" for field in EVENT),
    "non_finite": " OR ".join(
        f"abs({measure}) >= double('inf')" for measure in MEASURES
    ),
    "negative_value": "least(download_mb, upload_mb, latency_ms, packet_loss) < 0",
    "out_of_range": " OR ".join(f"NOT {FIELD_RULES[measure]}" for measure in MEASURES),
    "bad_timestamp": f"NOT {FIELD_RULES['timestamp_text']}",
}

FIRST_REJECT_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_CONDITIONS.items()
    )
)

REJECT_REASONS = ("bad_encoding", "malformed", *REJECT_CONDITIONS)
