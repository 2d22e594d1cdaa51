"""Test reports on small inputs against hand-computed results: ties, thresholds and boundaries."""

from datetime import date

import pytest

from mastwatch.plans.catalogue import JOBS
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    delivery,
    make_event_row,
    make_ticket,
    write_tables,
)
from tests.checks import rows

POOR_QUALITY_FIELDS = {"latency_ms": 41.0}
GOOD_QUALITY_FIELDS = {"latency_ms": 40.0}


@pytest.fixture
def report(spark, tmp_path):
    def run(job: str, columns: str, events=(), **tables) -> list[tuple]:
        data_dir = write_tables(tmp_path, network_events=list(events), **tables)
        result_df = JOBS[job](spark, data_dir).select(*columns.split())
        return sorted(tuple(row.values()) for row in rows(result_df))

    return run


def test_scorecard_rounds_means_half_to_even_and_counts_duplicates(report):
    events = [make_event_row(**POOR_QUALITY_FIELDS)] * 2 + [
        make_event_row(**GOOD_QUALITY_FIELDS),
        make_event_row(latency_ms=0.5),
        make_event_row(latency_ms=-1),
    ]
    events += [
        make_event_row(tower_id="t1", latency_ms=0.375),
        make_event_row(tower_id="", latency_ms=2.675),
    ]
    assert report(
        "tower_scorecard", "tower_id event_count avg_latency_ms poor_share", events
    ) == [
        ("", 1, 2.67, 0),
        ("T1", 4, 30.62, 0.5),
        ("t1", 1, 0.38, 0),
    ]


def test_abnormal_towers_require_high_latency_and_nonzero_mad(report):
    latencies = {"4G": [1, 19, 20, 21, 22, 23, 32, 60], "5G": [10, 10, 900]}
    events = [
        make_event_row(tower_id=f"T{n}", technology=technology, latency_ms=ms)
        for technology, tower_latencies in latencies.items()
        for n, ms in enumerate(tower_latencies)
    ]
    columns = "technology tower_id median_latency_ms mad_ms score is_abnormal"
    actual = report("abnormal_towers", columns, events)
    assert {row[2:4] for row in actual} == {(21.5, 2), (10, 0)}
    assert [row[:2] for row in actual if row[-1]] == [("4G", "T6"), ("4G", "T7")]
    assert [actual[n][4] for n in (0, 6, 10)] == pytest.approx(
        [-6.913625, 3.541125, None]
    )


def test_quality_shares_are_computed_per_case_sensitive_province(report):
    events = [
        make_event_row(),
        make_event_row(**GOOD_QUALITY_FIELDS),
        make_event_row(**GOOD_QUALITY_FIELDS),
        make_event_row(**POOR_QUALITY_FIELDS),
        make_event_row(province="north"),
    ]
    assert report(
        "quality_mix", "province network_quality event_count share", events
    ) == [
        ("North", "Excellent", 1, 0.25),
        ("North", "Good", 2, 0.5),
        ("North", "Poor", 1, 0.25),
        ("north", "Excellent", 1, 1),
    ]


def test_trend_periods_are_utc_and_weeks_start_on_monday(report):
    sunday_event = make_event_row(
        timestamp="2025-03-03T06:59:59+07:00", **POOR_QUALITY_FIELDS
    )
    events = [sunday_event, make_event_row(0), make_event_row(HOUR, latency_ms=20)]
    assert report(
        "performance_trend", "grain period_start event_count avg_latency_ms", events
    ) == [
        ("day", timestamp_at(-DAY), 1, 41),
        ("day", timestamp_at(0), 2, 17.5),
        ("hour", timestamp_at(-HOUR), 1, 41),
        ("hour", timestamp_at(0), 1, 15),
        ("hour", timestamp_at(HOUR), 1, 20),
        ("week", timestamp_at(-7 * DAY), 1, 41),
        ("week", timestamp_at(0), 2, 17.5),
    ]


def test_peak_hours_use_event_local_time(report):
    latency_by_time = {
        "17:59:59Z": 10,
        "18:00:00+07:00": 41,
        "22:59:59Z": 20,
        "23:00:00+03:00": 11,
    }
    events = [
        make_event_row(timestamp=f"2025-03-03T{time}", latency_ms=ms)
        for time, ms in latency_by_time.items()
    ]
    actual = report(
        "peak_comparison", "is_peak_hour event_count avg_latency_ms poor_share", events
    )
    assert actual == [(False, 2, 10.5, 0), (True, 2, 30.5, 0.5)]


def test_busy_hour_picks_earliest_tie_and_does_not_cross_midnight(report):
    traffic = {HOUR: 5, 2 * HOUR - 1: 5, 2 * HOUR: 4, 9 * HOUR: 10, 2 * DAY - 1: 3}
    events = [
        make_event_row(seconds, download_mb=mb, upload_mb=0)
        for seconds, mb in traffic.items()
    ]
    columns = "busy_start busy_count busy_traffic_mb day_traffic_mb"
    actual = report("tower_busy_hour", columns, events)
    assert actual == [
        (timestamp_at(HOUR), 2, 10, 24),
        (timestamp_at(DAY + 23 * HOUR), 1, 3, 3),
    ]


def test_latency_shift_picks_earliest_tie_and_requires_ten_events_per_side(report):
    events = [
        make_event_row(day * DAY, latency_ms=ms) for day, ms in enumerate([10, 20, 30])
    ] * 10
    events += [
        make_event_row(n // 10 * DAY, tower_id="few", latency_ms=n) for n in range(19)
    ]
    columns = "tower_id shift_date before_count after_count before_latency_ms after_latency_ms"
    actual = report("tower_latency_shift", columns, events)
    assert actual == [("T1", date(2025, 3, 4), 10, 20, 10, 25)]


def test_lateness_watermark_uses_only_strictly_earlier_valid_arrivals(report):
    deliveries = [
        delivery(120, received=200),
        delivery(59, received=200),
        delivery(0, received=201),
    ]
    deliveries += [delivery(1, received=202), delivery(60, received=202)]
    deliveries.append(delivery(HOUR, received=0, latency_ms=-1))
    columns = "delay_s late_count late_share affected_kpi_rows"
    actual = report("lateness_tradeoff", columns, bus_messages=deliveries)
    assert actual[:4] == [
        (0, 3, 0.6, 2),
        (10, 2, 0.4, 1),
        (30, 2, 0.4, 1),
        (60, 2, 0.4, 1),
    ]
    assert actual[4:] == [(delay, 0, 0, 0) for delay in (120, 300, 900, 3600)]


def test_lag_percentiles_are_not_interpolated(report):
    deliveries = [delivery(299 - lag, received=299) for lag in range(1, 21)]
    deliveries.append(delivery(0.5, received=300))
    columns = "period_start delivery_count p50_lag_s p95_lag_s p99_lag_s max_lag_s"
    assert report("delivery_lag", columns, bus_messages=deliveries) == [
        (timestamp_at(0), 20, 10, 19, 20, 20),
        (timestamp_at(300), 1, 299.5, 299.5, 299.5, 299.5),
    ]


def test_ticket_covers_episode_only_if_intervals_overlap(report):
    events = [
        make_event_row(s, tower_id=tower, latency_ms=50)
        for tower in "ABCD"
        for s in (0, HOUR)
    ]
    tickets = [make_ticket("A", -HOUR, 1), make_ticket("B", -HOUR, 0)]
    tickets += [make_ticket("C", 2 * HOUR - 1, None), make_ticket("D", 2 * HOUR, None)]
    actual = report(
        "episode_ticket_coverage", "tower_id coverage", events, tower_incidents=tickets
    )
    assert actual == [
        ("A", "already_open"),
        ("B", "missed"),
        ("C", "ticketed"),
        ("D", "missed"),
    ]
