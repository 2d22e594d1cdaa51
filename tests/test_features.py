"""Boundary tests for quality categories, ratios, time features, rounding and exact sums."""

import math
import random
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from mastwatch.config import THRESHOLDS, WindowConfig
from mastwatch.functions import named_columns
from mastwatch.functions.numeric import exact_sum, round_half_even
from mastwatch.operators.events import enrich
from mastwatch.operators.kpi import tower_kpi
from mastwatch.schemas import DOUBLE, NETWORK_EVENTS
from tests.builders import HOUR, timestamp_at, make_enriched_df, make_df, make_event_row
from tests.checks import rows

CASES = {
    "signal_level": [
        ({"signal_strength_dbm": -75}, "Excellent"),
        ({"signal_strength_dbm": -75.01}, "Good"),
        ({"signal_strength_dbm": -90}, "Good"),
        ({"signal_strength_dbm": -90.01}, "Poor"),
    ],
    "latency_category": [
        ({"latency_ms": 19.99}, "Low"),
        ({"latency_ms": 20}, "Medium"),
        ({"latency_ms": 49.99}, "Medium"),
        ({"latency_ms": 50}, "High"),
    ],
    "packet_loss_category": [
        ({"packet_loss": 0.49}, "Low"),
        ({"packet_loss": 0.5}, "Medium"),
        ({"packet_loss": 1.99}, "Medium"),
        ({"packet_loss": 2}, "High"),
    ],
    "network_quality": [
        ({"download_mb": 300, "latency_ms": 15, "packet_loss": 0.5}, "Excellent"),
        ({"download_mb": 299.99}, "Good"),
        ({"latency_ms": 15.01}, "Good"),
        ({"packet_loss": 0.51}, "Good"),
        ({"download_mb": 100, "latency_ms": 40, "packet_loss": 1}, "Good"),
        ({"download_mb": 99.99}, "Poor"),
        ({"latency_ms": 40.01}, "Poor"),
        ({"packet_loss": 1.01}, "Poor"),
    ],
    "throughput_ratio": [
        ({"download_mb": 2.675, "upload_mb": 1}, 2.67),
        ({"download_mb": 1, "upload_mb": 8}, 0.12),
        ({"download_mb": 3, "upload_mb": 8}, 0.38),
        ({"download_mb": 0}, 0),
        ({"upload_mb": 0}, None),
        ({"upload_mb": -0.0}, None),
        ({"upload_mb": 5e-324}, math.inf),
    ],
    "upload_ratio": [
        ({"download_mb": 20_000, "upload_mb": 1}, 0.0001),
        ({"download_mb": 300, "upload_mb": 70}, 0.2333),
        ({"download_mb": 0}, None),
    ],
    "total_throughput": [({"download_mb": 0.1, "upload_mb": 0.2}, 0.1 + 0.2)],
    "hour": [
        ({"timestamp": "2025-03-04T01:30:00+07:00"}, 1),
        ({"timestamp": "2025-03-04"}, 0),
    ],
    "day_of_week": [
        ({"timestamp": "2025-03-04T01:30:00+07:00"}, "Tuesday"),
        ({"timestamp": "1582-10-10"}, "Sunday"),
    ],
    "is_peak_hour": [
        ({"timestamp": "2025-03-04T17:59:59.999999999"}, False),
        ({"timestamp": "2025-03-04T18:00:00-03:00"}, True),
        ({"timestamp": "2025-03-04 22:59:59Z"}, True),
        ({"timestamp": "2025-03-04T23:00:00Z"}, False),
    ],
    "timestamp": [
        ({"timestamp": "2025-03-04T01:30:00+07:00"}, timestamp_at(18.5 * HOUR)),
        ({"timestamp": "2025-03-03T00:00:00-00:30"}, timestamp_at(0.5 * HOUR)),
        ({"timestamp": "2025-03-03"}, timestamp_at(0)),
        (
            {"timestamp": "2025-03-09 02:30:00.1234569"},
            datetime(2025, 3, 9, 2, 30, 0, 123456, UTC),
        ),
    ],
}


@pytest.mark.parametrize("feature", CASES)
def test_feature_boundary_values(spark, feature):
    events = make_enriched_df(
        spark, [make_event_row(**overrides) for overrides, _ in CASES[feature]]
    )
    actual = [row[feature] for row in rows(events.orderBy("message_id"))]
    assert actual == [expected for _, expected in CASES[feature]]


def test_thresholds_are_configurable(spark):
    thresholds = replace(THRESHOLDS, low_latency_ms=10, first_peak_hour=0)
    (row,) = rows(
        enrich(
            make_df(spark, [make_event_row(latency_ms=15)], NETWORK_EVENTS), thresholds
        )
    )
    assert (row["latency_category"], row["is_peak_hour"]) == ("Medium", True)


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_matches_python_at_and_near_ties(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(10 ** rng.randrange(1, 17)) + 0.5) / 10**places
        for _ in range(20_000)
    ]
    near_ties = [math.nextafter(tie, rng.choice([0, math.inf])) for tie in ties]
    random_values = [
        rng.random() * 10.0 ** rng.randrange(-8, 20) for _ in range(20_000)
    ]
    values = [
        *ties,
        *near_ties,
        *random_values,
        *(-tie for tie in ties),
        0.0,
        5e-324,
        1.7e308,
        math.inf,
    ]
    df = make_df(spark, [{"x": x} for x in values], {"x": DOUBLE})
    rounded = rows(df.selectExpr("x", f"{round_half_even('x', places)} AS rounded"))
    assert [row for row in rounded if row["rounded"] != round(row["x"], places)] == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_beyond_long_range(spark, partitions):
    rng = random.Random(0)
    values = [rng.uniform(-150, 900) for _ in range(5000)] + [1.999e15 + 0.25] * 10_000
    df = make_df(spark, [{"x": x} for x in values], {"x": DOUBLE}).repartition(
        partitions
    )
    assert df.selectExpr(exact_sum("x")).first()[0] == sum(
        Decimal(f"{x:.6f}") for x in values
    )


def test_sums_round_near_ties_by_exact_binary_value(spark):
    rng = random.Random(0)
    values = [
        0.1450005,
        *((rng.randrange(-(10**7), 10**7) + 0.5) / 1e6 for _ in range(5000)),
    ]
    df = make_df(spark, [{"x": x} for x in set(values)], {"x": DOUBLE})
    sums = dict(df.groupBy("x").agg(*named_columns(total=exact_sum("x"))).collect())
    assert sums == {x: Decimal(f"{x:.6f}") for x in values}
    (kpi,) = rows(
        tower_kpi(make_enriched_df(spark, [make_event_row(latency_ms=0.1450005)]))
    )
    assert kpi["avg_latency_ms"] == 0.15


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        (WindowConfig(), [(timestamp_at(0), 2), (timestamp_at(60), 1)]),
        (WindowConfig(seconds=120), [(timestamp_at(0), 3)]),
        (
            WindowConfig(clock="timestamp"),
            [(timestamp_at(-HOUR), 1), (timestamp_at(0), 1), (timestamp_at(60), 1)],
        ),
    ],
)
def test_windows_use_configured_time_column_and_are_end_exclusive(
    spark, windows, expected
):
    events = [
        make_event_row(0),
        make_event_row(59.999999, timestamp=timestamp_at(-HOUR).isoformat()),
        make_event_row(60),
    ]
    kpis = rows(tower_kpi(make_enriched_df(spark, events), windows))
    assert sorted((row["window_start"], row["event_count"]) for row in kpis) == expected
