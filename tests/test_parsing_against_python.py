"""Fuzz test: parsing randomly mutated synthetic messages matches Python's JSON parser."""

import json
import random

from mastwatch.operators.ingest import decode, parse
from mastwatch.schemas import EVENT, MEASURES, PAYLOAD_KEYS
from tests.builders import delivery, make_event, make_messages_df
from tests.checks import rows

JSON_FRAGMENTS = [
    *'{}[],:"\\ \n\t0.-e',
    "null",
    "true",
    "\\u0041",
    '\\"',
    '"":',
    "{}",
    "[]",
    "é",
]
EXTRA_JSON_MEMBERS = [
    "",
    ', "x": {"y": [1, {"z": "}"}], "": "a\\\\"}',
    ', "tower_id": [2.50, "]"]',
]


class RawJson(str):
    """Raw text of a non-string JSON value."""


def _generate_mutated_payload(rng: random.Random) -> str:
    text = json.dumps(make_event())[:-1] + rng.choice(EXTRA_JSON_MEMBERS) + "}"
    for _ in range(rng.randint(1, 2)):
        index = len(text) - int(rng.random() ** 3 * len(text))
        text = (
            text[:index]
            + rng.choice(JSON_FRAGMENTS)
            + text[index + rng.randint(0, 2) :]
        )
    return text


def _expected_fields(text: str) -> dict | None:
    try:
        parsed = json.loads(
            text, parse_int=RawJson, parse_float=RawJson, parse_constant=int
        )
        fields = {
            name: parsed.get(key) for name, key in zip(EVENT, PAYLOAD_KEYS, strict=True)
        }
    except (ValueError, AttributeError):
        return None
    if any(not isinstance(fields[name], RawJson | None) for name in MEASURES):
        return None
    measures = {
        name: float(fields[name]) for name in MEASURES if fields[name] is not None
    }
    return {
        n: value for n, value in fields.items() if isinstance(value, str | None)
    } | measures


def test_parser_matches_python_json_on_mutated_payloads(spark):
    rng = random.Random(0)
    deliveries = [
        delivery(payload=_generate_mutated_payload(rng).encode()) for _ in range(20_000)
    ]
    parsed = rows(parse(decode(make_messages_df(spark, *deliveries).repartition(4))))
    for row in parsed:
        expected = _expected_fields(row["message"])
        assert row["status"] == ("parsed" if expected else "malformed"), row["message"]
        assert row.items() >= (expected or {}).items(), row["message"]
    assert sum(row["status"] == "parsed" for row in parsed) > 2000
