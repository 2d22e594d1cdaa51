"""Decode and parse message bytes into typed event fields. Malformed payloads never fail a task."""

import string

from pyspark.sql import DataFrame

from mastwatch.functions import json_text, named_columns
from mastwatch.schemas import EVENT, LABELS, MEASURES, PAYLOAD_KEYS

_PAYLOAD_DDL = ", ".join(
    f"{key} {'double' if key in MEASURES else 'string'}" for key in PAYLOAD_KEYS
)
# Matches numbers, standalone or in an array, whose original text Spark's parser may have normalized.
_NORMALIZED_VALUE_PATTERN = r'^(?:\[|(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")$)'


def decode(messages: DataFrame) -> DataFrame:
    """Decode the payload as strict UTF-8 into ``message``; invalid payloads go to ``undecoded``."""
    return messages.select(
        "*",
        *named_columns(
            message="try_validate_utf8(string(payload))",
            undecoded="if(is_valid_utf8(string(payload)), NULL, payload)",
        ),
    )


def restore_payloads(bronze: DataFrame) -> DataFrame:
    """Reverse :func:`decode`, restoring the exact ``payload`` bytes of archived rows."""
    payload = named_columns(payload="coalesce(undecoded, binary(message))")
    return bronze.select("*", *payload).drop("message", "undecoded")


def parse(decoded: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``status`` and the eleven event fields, which are null unless the status is ``parsed``.

    A message is ``malformed`` unless it is exactly one standard JSON object whose measures are
    numbers or null. Duplicate keys resolve to the last value, and a number in a string field keeps
    its original text. Nearly every message needs only one typed parse; only those with an error,
    nested objects, trailing characters or a number in a string field are reparsed.

    ``lenient`` also accepts keys in any ASCII case, and quoted numbers as measures.
    """
    is_fast_path = " AND ".join(
        [
            "typed.unread IS NULL",
            json_text.ends_at_first_brace("message"),
            *(
                f"{_is_normalized_by_parser(f'typed.{key}')} IS NOT TRUE"
                for key in (*LABELS, "timestamp")
            ),
        ]
    )
    parsed_expr = f"""CASE
        WHEN typed IS NULL OR {"false" if lenient else is_fast_path} THEN typed
        ELSE {_reparse_with_last_values("message", lenient)} END"""
    status_expr = """CASE
        WHEN fields IS NOT NULL THEN 'parsed'
        WHEN message IS NULL THEN 'bad_encoding'
        ELSE 'malformed' END"""
    field_exprs = {
        name: f"fields.{key}" for name, key in zip(EVENT, PAYLOAD_KEYS, strict=True)
    }
    # explode() is an optimizer barrier: without it, pushdown copies the parse into every later predicate.
    return (
        decoded.select(
            "*",
            *named_columns(
                typed=json_text.parse_leading_object("message", _PAYLOAD_DDL)
            ),
        )
        .select("*", *named_columns(parsed=parsed_expr))
        .selectExpr("*", "explode(array(parsed)) AS fields")
        .select(*decoded.columns, *named_columns(status=status_expr, **field_exprs))
    )


def _is_normalized_by_parser(value: str) -> str:
    prefilter = (
        f"""contains({value}, '.') OR left({value}, 1) IN ('[', '"') OR {value} = '0'"""
    )
    return f"(({prefilter}) AND {value} RLIKE r'{_NORMALIZED_VALUE_PATTERN}')"


def _reparse_with_last_values(message: str, lenient: bool) -> str:
    """Return SQL that rebuilds the JSON object from the last value of each field and parses it."""
    key_expr, measure_expr = "member.key", "sent"
    if lenient:
        key_expr = f"translate({key_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        measure_expr = f"""regexp_replace(sent, r'^"({json_text.NUMBER})"$', '$1')"""
    value_expr = json_text.bind_variable(
        "sent",
        json_text.get_member_value("members", f"{key_expr} = field"),
        f"if(field IN {MEASURES}, {measure_expr}, {json_text.as_string('sent')})",
    )
    key_value_pairs = f"""transform(array{PAYLOAD_KEYS}, field -> concat('"', field, '":', {value_expr}))"""
    rebuilt_json = f"if(members IS NULL, NULL, concat('{{', array_join({key_value_pairs}, ','), '}}'))"
    rebuilt_json = json_text.bind_variable(
        "members", json_text.parse_members(message), rebuilt_json
    )
    reparsed = json_text.parse_leading_object(rebuilt_json, _PAYLOAD_DDL)
    return json_text.bind_variable(
        "again", reparsed, "if(again.unread IS NULL, again, NULL)"
    )
