"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

from mastwatch.reports import estimates
from tests.builders import make_enriched_df, make_event_row
from tests.checks import (
    assert_same_rows,
    group_records,
    rows,
    parametrize_jobs,
    run_reference_sql,
)


def assert_estimates_close(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )
    close_count = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )
    assert close_count >= 0.95 * len(pairs)


def subscribers(events: list[dict]) -> int:
    return len({event["subscriber_id"] for event in events})


def make_subscriber_events(spark, num_rows: int, subscriber_expr: str, partitions: int):
    return spark.range(0, num_rows, 1, partitions).selectExpr(
        "string(id % 7) AS tower_id",
        f"string({subscriber_expr}) AS subscriber_id",
        "timestamp_seconds(0) AS timestamp",
    )


@parametrize_jobs("approx_tower_subscribers")
def test_subscribers_per_tower_and_week(result, data_dir):
    events = run_reference_sql("history", data_dir)
    for event in events:
        event["week"] = event["event_date"] - timedelta(event["event_date"].weekday())
    weekly_groups = group_records(events, "tower_id", "week")
    assert (
        group_records(result, "tower_id", "week_start").keys() == weekly_groups.keys()
    )
    pairs = [(row, weekly_groups[row["tower_id"], row["week_start"]]) for row in result]
    assert all(row["event_count"] == len(group) for row, group in pairs)
    assert_estimates_close(
        [(row["subscriber_estimate"], subscribers(group)) for row, group in pairs]
    )


def test_large_distinct_counts_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    events = make_subscriber_events(spark, 350_000, "id", partitions=1)
    duplicated_df = events.union(
        make_subscriber_events(spark, 200_000, "id", partitions=3)
    ).repartition(11)
    baseline, with_duplicates = (
        {
            row.tower_id: row.subscriber_estimate
            for row in estimates.tower_subscribers(df).collect()
        }
        for df in (events, duplicated_df)
    )
    assert baseline == with_duplicates
    assert_estimates_close([(estimate, 50_000) for estimate in baseline.values()])


@parametrize_jobs("approx_tower_percentiles")
def test_percentiles_are_observed_values_within_rank_error(result, data_dir):
    events_by_tower = group_records(run_reference_sql("history", data_dir), "tower_id")
    assert len(result) == len(events_by_tower)
    for row in result:
        events = events_by_tower[row["tower_id"],]
        event_count = len(events)
        assert row["event_count"] == event_count
        for name, measure, quantile in [
            ("latency_p50_ms", "latency_ms", 0.5),
            ("latency_p95_ms", "latency_ms", 0.95),
            ("latency_p99_ms", "latency_ms", 0.99),
            ("download_p05_mb", "download_mb", 0.05),
        ]:
            values = sorted(event[measure] for event in events)
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * event_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * event_count <= max_rank + tolerance
            )


@parametrize_jobs("approx_rolling_reach")
def test_rolling_reach_counts_distinct_subscribers_per_week(result, data_dir):
    daily_groups = group_records(
        [e for e in run_reference_sql("history", data_dir) if e["poor"]],
        "province",
        "event_date",
    )
    assert len(result) == len(daily_groups)
    daily_pairs, weekly_pairs = [], []
    for row in result:
        week = [
            daily_groups.get((row["province"], row["event_date"] - timedelta(n)), [])
            for n in range(7)
        ]
        assert row["poor_count"] == len(week[0])
        daily_pairs.append((row["day_estimate"], subscribers(week[0])))
        weekly_pairs.append(
            (row["week_estimate"], subscribers([e for day in week for e in day]))
        )
    assert_estimates_close(daily_pairs)
    assert_estimates_close(weekly_pairs)


@parametrize_jobs("approx_heavy_subscribers")
def test_heavy_subscribers(result, data_dir):
    counts = Counter(
        event["subscriber_id"] for event in run_reference_sql("history", data_dir)
    )
    total = counts.total()
    heavy_hitters = {row["subscriber_id"] for row in result}
    assert heavy_hitters >= {
        subscriber_id
        for subscriber_id, count in counts.items()
        if count >= 0.002 * total
    }
    for row in result:
        assert row["total_count"] == total
        assert counts[row["subscriber_id"]] >= 0.001 * total
        assert (
            abs(row["event_estimate"] - counts[row["subscriber_id"]]) <= 0.001 * total
        )


def test_heavy_subscribers_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    subscriber_expr = """CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2
                         WHEN id % 3 = 0 THEN -3 ELSE id END"""
    heavy_hitters = rows(
        estimates.heavy_subscribers(
            make_subscriber_events(spark, 600_000, subscriber_expr, partitions=5)
        )
    )
    counts = {row["subscriber_id"]: row["event_estimate"] for row in heavy_hitters}
    assert counts.keys() == {"-1", "-3"}
    assert abs(counts["-1"] - 1200) <= 600


@parametrize_jobs("stratified_event_sample")
def test_sample_covers_every_stratum_uniformly(result, data_dir):
    messages = {
        event["message_id"]: event for event in run_reference_sql("history", data_dir)
    }
    strata = group_records(list(messages.values()), "tower_id", "network_quality")
    samples = group_records(result, "tower_id", "network_quality")
    assert samples.keys() == strata.keys()
    positions = []
    for key, sample in samples.items():
        ids = sorted(event["message_id"] for event in strata[key])
        sample.sort(key=lambda row: row["message_id"])
        assert [row["slot"] for row in sample] == list(range(1, min(20, len(ids)) + 1))
        assert len({row["message_id"] for row in sample}) == len(sample)
        for row in sample:
            source = messages[row["message_id"]]
            assert all(
                row[name] == source[name] for name in ("publish_ts", "latency_ms")
            )
            assert (row["stratum_size"], row["weight"]) == (
                len(ids),
                len(ids) / len(sample),
            )
            positions.append((ids.index(row["message_id"]) + 0.5) / len(ids))
    assert abs(sum(positions) - len(positions) / 2) <= 1.5 * math.sqrt(len(positions))


def test_sample_does_not_depend_on_row_order(spark):
    events = [make_event_row(n) for n in range(200)]
    forward_df = estimates.stratified_sample(make_enriched_df(spark, events))
    reversed_df = estimates.stratified_sample(
        make_enriched_df(spark, events[::-1] * 2).repartition(3)
    )
    assert_same_rows(rows(forward_df), rows(reversed_df))


@parametrize_jobs("stream_approx_active_subscribers")
def test_active_subscribers_per_closed_window(result, data_dir):
    events = run_reference_sql("live", data_dir)
    max_publish_ts = max((event["publish_ts"] for event in events), default=None)
    for event in events:
        event["start"] = event["window_start"] - timedelta(
            minutes=event["window_start"].minute % 5
        )
    closed_window_events = [
        event
        for event in events
        if event["start"] + timedelta(minutes=7) <= max_publish_ts
    ]
    windows = group_records(closed_window_events, "province", "start")
    assert len(result) == len(windows)
    active_pairs, affected_pairs = [], []
    for row in result:
        window = windows[row["province"], row["window_start"]]
        assert row["event_count"] == len(window)
        active_pairs.append((row["active_estimate"], subscribers(window)))
        affected_pairs.append(
            (row["hurt_estimate"], subscribers([e for e in window if e["poor"]]))
        )
    assert_estimates_close(active_pairs)
    assert_estimates_close(affected_pairs)
    assert all(estimate == 0 for estimate, exact in affected_pairs if exact == 0)
