"""Validation and enrichment of typed events."""

from pyspark.sql import DataFrame

from mastwatch.config import THRESHOLDS, Thresholds
from mastwatch.functions import features, json_text, named_columns
from mastwatch.functions.validity import FIRST_REJECT_REASON, IS_VALID
from mastwatch.operators.ingest import decode, parse
from mastwatch.schemas import PAYLOAD_KEYS

REJECT_REASON = f"if(status = 'parsed', {FIRST_REJECT_REASON}, status)"


def filter_valid(events: DataFrame) -> DataFrame:
    """Keep the events that are complete and within physical ranges. Duplicates are not removed."""
    return events.filter(IS_VALID)


def enrich(valid_events: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Add the ten derived features and the event-time ``timestamp`` to valid events."""
    feature_exprs = (
        features.grades(thresholds)
        | features.throughput_features()
        | features.event_time_features(thresholds)
    )
    return valid_events.select("*", *named_columns(**feature_exprs))


def parse_and_enrich(
    messages: DataFrame, thresholds: Thresholds = THRESHOLDS, lenient: bool = False
) -> DataFrame:
    """Decode, parse, validate and enrich raw messages, returning one row per valid delivery."""
    return enrich(filter_valid(parse(decode(messages), lenient)), thresholds)


def with_extra_fields(events: DataFrame) -> DataFrame:
    """Add ``extra_fields``: the message's unknown top-level keys as one JSON object, or null."""
    extra_fields = json_text.extract_unknown_members("message", PAYLOAD_KEYS)
    return events.select("*", *named_columns(extra_fields=extra_fields))


def with_reject_reason(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``reject_reason`` to each raw message; it is null for valid events."""
    parsed = parse(decode(messages), lenient)
    return parsed.select(*messages.columns, *named_columns(reject_reason=REJECT_REASON))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`parse_and_enrich` drops, with their ``reject_reason``."""
    return with_reject_reason(messages).filter("reject_reason IS NOT NULL")


def deduplicate_messages(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id`` and the given columns, and drop duplicate rows."""
    return events.select("message_id", *columns).distinct()
