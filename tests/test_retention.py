"""Test that retention rolls expired events up into exact summaries, even if a run is interrupted."""

import pytest

from mastwatch.maintenance.retention import Retention
from mastwatch.sinks.lake import Lake
from tests.builders import DAY, make_enriched_df, make_event_row
from tests.checks import rows

METRIC_COLUMNS = (
    "kept_count",
    "expired_count",
    "summary_days",
    "avg_latency_ms",
    "poor_share",
)


def _get_metrics(retention: Retention) -> tuple:
    (row,) = rows(retention.scorecard())
    return tuple(row[name] for name in METRIC_COLUMNS)


@pytest.fixture
def retention(spark, tmp_path):
    retention_job = Retention(Lake(spark, str(tmp_path)))
    latencies = {0: 0.004, 1: 0.004, 2 * DAY - 1: 0.004, 2 * DAY: 90, 8 * DAY: 0.017}
    retention_job.events.append(
        make_enriched_df(
            spark, [make_event_row(s, latency_ms=ms) for s, ms in latencies.items()]
        )
    )
    return retention_job


def test_expire_leaves_last_seven_days_untouched_and_is_idempotent(retention):
    retained_folders = retention.events.folders(["2025-03-05", "2025-03-11"])
    retention.expire()
    versions = retention.events.version(), retention.summaries.version()
    retention.expire()
    assert (retention.events.version(), retention.summaries.version()) == versions
    assert retention.events.folders() == retained_folders
    assert _get_metrics(retention) == (2, 3, 2, 18.01, 0.2)


@pytest.mark.parametrize("cut_off_at", ["summaries", "events"])
def test_events_are_counted_exactly_once_after_failed_commit(
    retention, monkeypatch, cut_off_at
):
    with monkeypatch.context() as patch:
        patch.setattr(getattr(retention, cut_off_at), "commit", None)
        with pytest.raises(TypeError):
            retention.expire()
    assert sum(_get_metrics(retention)[:2]) == 5
    retention.expire()
    assert _get_metrics(retention) == (2, 3, 2, 18.01, 0.2)


def test_late_event_is_merged_into_existing_daily_summary(spark, retention):
    retention.expire()
    retention.events.append(make_enriched_df(spark, [make_event_row(5)]))
    retention.expire()
    assert _get_metrics(retention)[:3] == (2, 4, 2)
