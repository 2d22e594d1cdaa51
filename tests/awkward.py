"""A small data set, made up for the tests, that is as awkward as the tables' rules allow.

One tower, one subscriber and one event id each hold a third of the rows. Times lie on a coarse grid
and measures come from short lists, so that exact ties and limits are hit all the time. Some
messages are corrupted on purpose.
"""

import json
import math
import random
from datetime import date, timedelta, timezone

from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    delivery,
    make_event,
    make_event_row,
    make_ticket,
)

TOWERS = [
    "T1",
    "t1",
    "T1 ",
    "",
    "T\u00f6",
    "To\u0308",
    "\U0001f4e1",
    "\uffee",
    *"ABCDEFGH",
]
SUBSCRIBERS = ["S1", "", "s1", *(f"S{n}" for n in range(2, 14))]
LIVE_START = 21 * DAY - HOUR

_MEASURE_VALUES = {
    "download_mb": [0, 2.675, 99.99, 100, 100, 300, 300, 412.125, 1 / 3],
    "upload_mb": [0, 1, 8, 70, 0.015],
    "latency_ms": [0, 10.005, 15, 15, 20, 40, 49.995, 50, 120.5],
    "packet_loss": [0, 0.25, 0.5, 0.5, 1, 1.995, 2, 7],
    "signal_strength_dbm": [-150, -90.01, -90, -75.01, -75, -61, -30],
}
_INVALID_OVERRIDES = [
    *({field: None} for field in make_event()),
    *(
        {field: value}
        for field in _MEASURE_VALUES
        for value in (math.nan, math.inf, -math.inf, 1e15, -1)
    ),
    {"timestamp": ""},
    {"timestamp": "2025-02-30T00:00:00Z"},
    {"timestamp": "2025-03-01T00:00:00+18:01", "packet_loss": 100.01},
]
_EDGE_CASE_TIMESTAMPS = [
    "1969-12-31T23:59:59.5Z",
    "1970-01-01",
    "1500-02-28 10:00:00",
    "2099-01-01T00:00:00Z",
]
_PAYLOAD_MUTATIONS = [
    lambda text: text[:40],
    lambda text: text + "]",
    lambda text: f"[{text}]",
    lambda text: f" {text}\r\n",
    lambda text: text.replace('"', "'"),
    lambda text: text.replace(", ", ",\n"),
    lambda text: '{"latency_ms": "first", ' + text[1:],
    lambda text: text[:-1] + ', "latency_ms": true}',
    lambda text: text[:-1] + ', "tower_id": 7}',
    lambda text: text[:-1]
    + ', "hour": null, "diag": {"a": [1, "}"], "a": 2.5}, "Tower_ID": "x"}',
    lambda text: "",
    lambda text: "{}",
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    history = [_random_event_row(rng) for _ in range(2500)]
    deliveries = [_random_delivery(rng) for _ in range(1500)]
    redeliveries = [
        row
        | {
            "delivery_id": -n,
            "receive_ts": row["receive_ts"] + timedelta(seconds=delay),
        }
        for n, row in enumerate(
            row
            for row in deliveries
            if row["receive_ts"] < timestamp_at(LIVE_START + 300)
        )
        for delay in [rng.choice([0, HOUR, HOUR + 1])]
    ]
    models = ["Alpha", "alpha", "Beta", None]
    return {
        "network_events": history + rng.sample(history, 100) + history[:1] * 200,
        "bus_messages": deliveries + redeliveries,
        "archive_lines": [
            {
                "file_name": f"file {n % 3}",
                "line_no": n + 1,
                "line_text": _random_payload_text(rng, n * 7),
            }
            for n in range(300)
        ],
        "towers": [
            {
                "tower_id": tower_id,
                "province": rng.choice(["North", "North", None]),
                "technology": "5G",
            }
            for tower_id in [*TOWERS[:-2], "never sends"]
        ],
        "subscribers": [
            {
                "subscriber_id": subscriber_id,
                "handset_model": rng.choice(models),
                "closed_on": date(2025, 3, 9) if subscriber_id in ("", "S5") else None,
            }
            for subscriber_id in [*SUBSCRIBERS[:-2], "never calls"]
        ],
        "tower_incidents": [_random_ticket(rng) for _ in range(150)],
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_fields(rng: random.Random, seconds: int) -> dict:
    event_time = timestamp_at(
        seconds - rng.choice([0] * 12 + [-61, -60, 60, 600, HOUR, HOUR + 1, 3 * DAY])
    )
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 420, -210, 1080])))
    fields = {
        "event_id": f"event {_skewed_choice(rng, range(3000))}",
        "subscriber_id": _skewed_choice(rng, SUBSCRIBERS),
        "tower_id": _skewed_choice(rng, TOWERS),
        "province": rng.choice(["North", "North", "North", "north", ""]),
        "technology": rng.choice(
            ["4G"] * 30 + ["5g"] + ["5G"] * 40 * (seconds > 9 * DAY)
        ),
        "timestamp": event_time.astimezone(tz).isoformat(),
        **{name: float(rng.choice(values)) for name, values in _MEASURE_VALUES.items()},
    }
    overrides = [
        {},
        rng.choice(_INVALID_OVERRIDES),
        {"timestamp": rng.choice(_EDGE_CASE_TIMESTAMPS)},
    ]
    overrides.append({rng.choice(["download_mb", "latency_ms"]): 999_999_999_999_999.9})
    return fields | rng.choices(overrides, [900, 80, 18, 2])[0]


def _random_event_row(rng: random.Random) -> dict:
    seconds = (
        rng.choice([*range(12), *range(15, 21)]) * DAY + rng.choice([0, 16, 20]) * HOUR
    )
    seconds += rng.randrange(24) * 600
    return make_event_row(seconds, **_random_fields(rng, seconds))


def _random_payload_text(rng: random.Random, seconds: int) -> str:
    text = json.dumps(_random_fields(rng, seconds), ensure_ascii=rng.random() < 0.5)
    text = text.replace("-Infinity", "-1e999")
    return rng.choice(_PAYLOAD_MUTATIONS)(text) if rng.random() < 0.1 else text


def _random_delivery(rng: random.Random) -> dict:
    seconds = LIVE_START + rng.randrange(180) * 30
    received = seconds + rng.choice([0] * 10 + [-30, 30, 150, 180, 600, 1800])
    payload = _random_payload_text(rng, seconds).encode() + (
        b"\xff" if rng.random() < 0.01 else b""
    )
    return delivery(seconds, payload=payload, received=max(received, LIVE_START))


def _random_ticket(rng: random.Random) -> dict:
    is_live = rng.random() < 0.1
    opened = (
        LIVE_START + rng.randrange(18) * 300
        if is_live
        else rng.randrange(21 * 72) * 1200
    )
    duration = rng.choice([None, -HOUR, 0, 600, 5 * HOUR, 5 * HOUR, 3 * DAY])
    tower_id = _skewed_choice(rng, [*TOWERS, None, "never sends"])
    closed = None if duration is None else opened + duration
    return make_ticket(
        tower_id, opened, closed, rng.choice(["power", "backhaul", "Power", None])
    )
