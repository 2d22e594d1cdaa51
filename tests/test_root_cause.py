"""Test that root cause analysis detects injected faults without false positives."""

import random

import pytest

from mastwatch.reports.root_cause import DIMENSIONS, find_root_causes
from mastwatch.schemas import SUBSCRIBERS
from tests.builders import DAY, make_enriched_df, make_df, make_event_row
from tests.checks import rows, parametrize_jobs

HANDSET_BY_SUBSCRIBER = {f"S{n}": f"Model {n % 4}" for n in range(40)}


def collect_root_causes(spark, is_faulty, is_new=lambda event: False) -> list[dict]:
    rng = random.Random(0)
    events = []
    for _ in range(12_000):
        seconds = rng.randrange(21 * DAY)
        tower = rng.randrange(20)
        event = make_event_row(
            seconds,
            tower_id=f"T{tower}",
            province=f"P{tower // 5}",
            technology=("4G", "5G")[tower % 2],
            subscriber_id=rng.choice([*HANDSET_BY_SUBSCRIBER, "unregistered"]),
        )
        is_poor = rng.random() < (
            0.8 if seconds >= 14 * DAY and is_faulty(event) else 0.2
        )
        if seconds >= 14 * DAY or not is_new(event):
            events.append(event | {"latency_ms": 90.0 if is_poor else 10.0})
    subscribers = [
        {"subscriber_id": subscriber_id, "handset_model": model}
        for subscriber_id, model in HANDSET_BY_SUBSCRIBER.items()
    ]
    causes_df = find_root_causes(
        make_enriched_df(spark, events), make_df(spark, subscribers, SUBSCRIBERS)
    )
    return [
        {name: cause[name] for name in DIMENSIONS if cause[name] is not None}
        for cause in rows(causes_df.orderBy("cause_rank"))
    ]


def test_two_injected_faults_are_reported_at_correct_granularity(spark):
    def is_faulty(event):
        segment = HANDSET_BY_SUBSCRIBER.get(event["subscriber_id"]), event["technology"]
        return segment == ("Model 2", "5G") or event["tower_id"] == "T6"

    expected = [{"technology": "5G", "handset_model": "Model 2"}, {"tower_id": "T6"}]
    assert collect_root_causes(spark, is_faulty) == expected


@pytest.mark.parametrize("segment", [{"handset_model": "Model 3"}, {"tower_id": "T7"}])
def test_segment_without_baseline_is_reported_only_if_degraded(spark, segment):
    def is_new(event):
        handset = {"handset_model": HANDSET_BY_SUBSCRIBER.get(event["subscriber_id"])}
        return segment.items() <= (event | handset).items()

    assert collect_root_causes(spark, is_faulty=is_new, is_new=is_new) == [segment]
    assert (
        collect_root_causes(spark, is_faulty=lambda event: False, is_new=is_new) == []
    )


def test_network_wide_degradation_is_not_attributed_to_a_segment(spark):
    assert collect_root_causes(spark, lambda event: True) == [{}]


def test_stable_network_has_no_root_causes(spark):
    assert collect_root_causes(spark, lambda event: False) == []


@parametrize_jobs("degradation_root_cause", "followup_root_cause")
def test_reports_at_most_five_causes_each_with_increased_poor_share(result):
    assert sorted(row["cause_rank"] for row in result) == list(
        range(1, len(result) + 1)
    )
    assert len(result) <= 5
    for row in result:
        share_increase = row["recent_poor_share"] - row["baseline_poor_share"]
        assert share_increase > 0
        assert row["excess_poor"] == pytest.approx(share_increase * row["recent_count"])
