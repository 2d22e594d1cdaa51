"""Tests for decoding, parsing and validation, using synthetic and deliberately malformed payloads."""

import json
import math

import pytest

from mastwatch.operators.events import (
    parse_and_enrich,
    with_extra_fields,
    with_reject_reason,
)
from mastwatch.operators.ingest import decode, parse, restore_payloads
from mastwatch.schemas import EVENT
from tests.builders import delivery, make_event, make_messages_df
from tests.checks import rows

VALID_PAYLOAD = json.dumps(make_event())


def payload_with_overrides(**fields) -> str:
    return json.dumps(make_event(**fields))


def payload_with_extra_members(members: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {members}}}"


PAYLOADS_BY_REJECT_REASON = {
    None: [
        VALID_PAYLOAD,
        f" \t{VALID_PAYLOAD}\r\n",
        VALID_PAYLOAD.replace(", ", ",\n"),
        VALID_PAYLOAD.replace('"tower_id"', '"tower\\u005fid"'),
        '{"latency_ms": "overridden", "packet_loss": [1, {"a": 2}], '
        + VALID_PAYLOAD[1:],
        payload_with_extra_members('"unread": "a key like any other"'),
        payload_with_extra_members('"diag": {"a": 1, "a": "}"}') + " ",
        payload_with_extra_members(f'"latency_ms": 1.{"0" * 1001}'),
        payload_with_extra_members(f'"deep": {"[" * 1500}{"]" * 1500}'),
        payload_with_extra_members('"deep": ' + '{"a": ' * 1500 + "1" + "}" * 1500),
        payload_with_extra_members(f'"{"k" * 60_000}": 1'),
        payload_with_overrides(tower_id="", technology="6G"),
        payload_with_overrides(
            download_mb=0, upload_mb=-0.0, latency_ms=999_999_999_999_999.9
        ),
        payload_with_overrides(packet_loss=100, signal_strength_dbm=-30),
        payload_with_overrides(packet_loss=0, signal_strength_dbm=-150),
        payload_with_overrides(timestamp="2024-02-29"),
        payload_with_overrides(timestamp="0001-01-02 23:59:59.123456789012-18:00"),
    ],
    "bad_encoding": [
        b"\xffA",
        VALID_PAYLOAD.encode() + b"\xe1\xba",
        b'"\xed\xa0\x80"',
        b'"\xc0\xaf"',
    ],
    "malformed": [
        *(
            "",
            " ",
            "null",
            "42",
            '"text"',
            "{",
            "}",
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            "\ufeff" + VALID_PAYLOAD,
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                " ack",
                "x",
                "]",
                "}",
                ",",
                ', "x"]',
                VALID_PAYLOAD,
                "\x00",
                "\f",
            )
        ),
        VALID_PAYLOAD.replace('"', "'"),
        payload_with_extra_members(""),
        payload_with_extra_members('"note": "raw\ttab"'),
        payload_with_extra_members('"note": "\\x"'),
        payload_with_extra_members('"other": NaN'),
        payload_with_extra_members('"other": 01'),
        *(
            payload_with_extra_members('"diag": {}') + suffix
            for suffix in ("x", "}", "{}", ', "x": 1}', '"', "\f")
        ),
        *(
            payload_with_extra_members(f'"diag": {inner}')
            for inner in ('{"a" 1}', "[1 2]", "[1,]", '{"a": "\\u12"}')
        ),
        payload_with_extra_members('"latency_ms": "last one counts"'),
        *(
            payload_with_overrides(download_mb=value)
            for value in ("1.5", "NaN", "", True, [1], {})
        ),
        *(
            payload_with_overrides(download_mb=value)
            for value in (math.nan, math.inf, -math.inf)
        ),
    ],
    "missing_field": [
        "{}",
        *(payload_with_overrides(**{field: None}) for field in make_event()),
        VALID_PAYLOAD.replace("tower_id", "Tower_ID"),
        payload_with_extra_members('"province": null'),
        payload_with_overrides(province=None, download_mb=-1),
    ],
    "non_finite": [
        payload_with_extra_members(f'"upload_mb": {literal}')
        for literal in ("1e999", "-1E400", "9" * 4000)
    ],
    "negative_value": [
        *(
            payload_with_overrides(**{name: -0.01})
            for name in ("download_mb", "upload_mb", "latency_ms")
        ),
        payload_with_overrides(packet_loss=-0.01, signal_strength_dbm=0),
    ],
    "out_of_range": [
        payload_with_overrides(packet_loss=100.01),
        payload_with_overrides(signal_strength_dbm=-150.01),
        payload_with_overrides(signal_strength_dbm=-29.99),
        payload_with_overrides(download_mb=1e15, timestamp="never"),
    ],
    "bad_timestamp": [
        payload_with_overrides(timestamp=text)
        for text in (
            *(
                "",
                "2025",
                "18:00:00",
                "2025-3-3",
                "0000-01-01",
                "2025-02-29",
                "1900-02-29",
                2025,
            ),
            *(
                "2025-13-01",
                "2025-03-03Z",
                " 2025-03-03",
                "2025-03-03\n",
                "\uff12025-03-03",
            ),
            *(
                f"2025-03-03T{time}"
                for time in ("", "24:00:00", "23:59:60", "18:00Z", "18:00:00.")
            ),
            *(
                f"2025-03-03T18:00:00{zone}"
                for zone in ("z", "+18:01", "+07", "+0700", "+07:60")
            ),
            "2025-03-03t18:00:00",
        )
    ],
}
CASES = [
    (payload, reason)
    for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
    for payload in payloads
]


def deliveries(spark, *payloads):
    encoded = (text.encode() if isinstance(text, str) else text for text in payloads)
    messages = (
        delivery(payload=raw) | {"delivery_id": n} for n, raw in enumerate(encoded)
    )
    return make_messages_df(spark, *messages).repartition(2)


@pytest.fixture(scope="module")
def cases(spark):
    return deliveries(spark, *(payload for payload, _ in CASES))


def test_assigns_first_matching_reject_reason(cases):
    validated_rows = rows(with_reject_reason(cases).orderBy("delivery_id"))
    assert [
        (CASES[row["delivery_id"]][0], row["reject_reason"]) for row in validated_rows
    ] == CASES


def test_keeps_exactly_the_valid_payloads(cases):
    valid_ids = sorted(row["delivery_id"] for row in rows(parse_and_enrich(cases)))
    assert valid_ids == [
        index for index, (_, reason) in enumerate(CASES) if reason is None
    ]


def test_unparsed_messages_have_null_fields(cases):
    unparsed = rows(parse(decode(cases)).filter("status != 'parsed'"))
    assert {row[field] for row in unparsed for field in EVENT} == {None}


def test_payloads_round_trip_through_decode_and_restore(cases):
    restored_df = restore_payloads(decode(cases).drop("payload"))
    assert rows(restored_df.orderBy("delivery_id")) == rows(
        cases.orderBy("delivery_id")
    )


def test_non_string_values_in_string_fields_become_json_text(spark):
    payload = payload_with_overrides(
        event_id=7, subscriber_id=True, tower_id=[1, "a"], province=' "N\u00f6rth"\n'
    )
    (row,) = rows(parse(decode(deliveries(spark, payload))))
    assert [row[field] for field in list(EVENT)[:4]] == [
        "7",
        "true",
        '[1,"a"]',
        ' "N\u00f6rth"\n',
    ]


def test_extra_fields_do_not_collide_with_derived_features(spark):
    extra = '"hour": 1, "hour": "late", "": null, "diag": {"bands": [1.5, null], "ok": false}'
    payloads = deliveries(
        spark,
        payload_with_extra_members(extra),
        payload_with_overrides(province="a, b"),
        VALID_PAYLOAD,
    )
    first, *others = rows(
        with_extra_fields(parse_and_enrich(payloads)).orderBy("delivery_id")
    )
    assert first["hour"] == 0
    assert json.loads(first["extra_fields"]) == json.loads(f"{{{extra}}}")
    assert [row["extra_fields"] for row in others] == [None, None]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "12345678901234567890.123",
        "12345678901234567890.124",
        "1e999",
        "1.50",
        "-0",
        "1E2",
    ]
    literals = [*numbers, "9" * 40, "[1e999]", '{"a\\"":[1.0,"x y"]}']
    payloads = deliveries(
        spark, *(payload_with_extra_members(f'"event_id": {text}') for text in literals)
    )
    assert [
        row["event_id"]
        for row in rows(parse_and_enrich(payloads).orderBy("delivery_id"))
    ] == literals


def test_extra_fields_are_preserved_verbatim(spark):
    members = ['"a": 1e999', f'"b" : {"7" * 40}', '"c,\\"}": [0.10, {"d": "],"}]']
    payload = payload_with_extra_members(
        ", ".join([*members, '"tower\\u005fid": "T2"'])
    )
    (row,) = rows(with_extra_fields(parse_and_enrich(deliveries(spark, payload))))
    assert (row["tower_id"], row["extra_fields"]) == (
        "T2",
        "{" + ",".join(members) + "}",
    )


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        with_extra_fields(parse_and_enrich(deliveries(session, VALID_PAYLOAD))).count()
        == 1
    )
    assert session.conf.getAll == original_conf
