"""Subscriber reports: experience, handset quality, sessions and traffic concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.functions.aggregates import POOR_COUNT, rollup_sum_exprs
from mastwatch.functions.numeric import ceil_div
from mastwatch.operators.events import deduplicate_messages
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import running_totals
from mastwatch.session import checkpoint_df


def experience(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return each registered subscriber's usage, quality of service and main tower.

    Grouping sets aggregate by (subscriber, tower) and by (subscriber, date) in a single pass.
    """
    tower_keys = ["subscriber_id", "tower_id"]
    date_keys = ["subscriber_id", "event_date"]
    tower_filter = "FILTER (WHERE tower_id IS NOT NULL)"
    usage = (
        events.select("*", *named_columns(event_date=clocks.utc_date("timestamp")))
        .groupingSets(
            [tower_keys, date_keys], "subscriber_id", "tower_id", "event_date"
        )
        .agg(
            *named_columns(
                events="count(*)",
                traffic="sum(total_throughput)",
                latency="sum(latency_ms)",
                poor=POOR_COUNT,
            )
        )
        .groupBy("subscriber_id")
        .agg(
            *named_columns(
                event_count=f"sum(events) {tower_filter}",
                active_days="count(event_date)",
                tower_count="count(tower_id)",
                total_mb=f"sum(traffic) {tower_filter}",
                mean_latency_ms=f"sum(latency) {tower_filter} / sum(events) {tower_filter}",
                poor_share=f"sum(poor) {tower_filter} / sum(events) {tower_filter}",
                main_tower_id=f"min_by(tower_id, struct(-events, tower_id)) {tower_filter}",
            )
        )
    )
    return (
        subscribers.select("subscriber_id")
        .join(usage, "subscriber_id", "left")
        .fillna(0, ["event_count", "active_days", "tower_count", "total_mb"])
    )


def handset_quality(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compare each handset model's Poor event count with the count expected on its towers."""
    site_keys = ["tower_id", "technology"]
    usage = checkpoint_df(
        events.groupBy("subscriber_id", *site_keys).agg(
            *named_columns(
                events="count(*)", signal="sum(signal_strength_dbm)", poor=POOR_COUNT
            )
        )
    )
    poor_rates = usage.groupBy(*site_keys).agg(
        *named_columns(poor_rate="sum(poor) / sum(events)")
    )
    return (
        LookupTable(poor_rates, site_keys)
        .attach(usage)
        .groupBy("subscriber_id")
        .agg(
            *named_columns(
                **rollup_sum_exprs("events", "signal", "poor"),
                expected="sum(events * poor_rate)",
            )
        )
        .join(subscribers, "subscriber_id", "left")
        .groupBy("handset_model")
        .agg(
            *named_columns(
                event_count="sum(events)",
                subscriber_count="count(*)",
                mean_signal_dbm="sum(signal) / sum(events)",
                poor_count="sum(poor)",
                expected_poor_count="sum(expected)",
            )
        )
    )


def sessions(events: DataFrame, gap_seconds: int = 30 * clocks.MINUTE) -> DataFrame:
    """Sessionize each subscriber's events, splitting on gaps longer than ``gap_seconds``.

    Events in the same ``gap_seconds`` time bucket always share a session, so they are
    pre-aggregated per bucket. The window then sorts a subscriber's buckets instead of raw events.
    """
    columns = (
        "subscriber_id",
        "tower_id",
        "timestamp",
        "total_throughput",
        "network_quality",
    )
    period = named_columns(period=clocks.period_number("timestamp", gap_seconds))
    period_stats = checkpoint_df(
        deduplicate_messages(events, *columns)
        .groupBy("subscriber_id", *period, "tower_id")
        .agg(
            *named_columns(
                first="min(struct(timestamp, message_id))",
                last="max(struct(timestamp, message_id))",
                event_count="count(*)",
                total_mb="sum(total_throughput)",
                poor_count=POOR_COUNT,
            )
        )
    )
    subscriber_window = "OVER (PARTITION BY subscriber_id ORDER BY period)"
    is_same_session = f"first_ts <= {clocks.add_seconds(f'lag(last_ts) {subscriber_window}', gap_seconds)}"
    session_starts = (
        period_stats.groupBy("subscriber_id", "period")
        .agg(
            *named_columns(
                first_ts="min(first.timestamp)", last_ts="max(last.timestamp)"
            )
        )
        .select("*", *named_columns(opened_ts=f"if({is_same_session}, NULL, first_ts)"))
        .select(
            "subscriber_id",
            "period",
            *named_columns(session_start=f"max(opened_ts) {subscriber_window}"),
        )
    )
    return (
        period_stats.join(session_starts, ["subscriber_id", "period"])
        .groupBy("subscriber_id", "session_start")
        .agg(
            *named_columns(
                last_event_ts="max(last.timestamp)",
                event_count="sum(event_count)",
                tower_count="count(DISTINCT tower_id)",
                first_tower_id="min_by(tower_id, first)",
                last_tower_id="max_by(tower_id, last)",
                **rollup_sum_exprs("total_mb", "poor_count"),
            )
        )
    )


def traffic_concentration(events: DataFrame) -> DataFrame:
    """Return traffic and its cumulative share per subscriber percentile, heaviest users first.

    Ranking is distributed; only the final result (at most 100 rows) goes to a single partition.
    """
    traffic = events.groupBy("subscriber_id").agg(
        *named_columns(traffic="sum(total_throughput)", one="1")
    )
    # Checkpoint: a float sum recomputed after a task failure could differ in its last bit and
    # move the row to another range bucket.
    ranked = running_totals(
        checkpoint_df(traffic), [], [F.desc("traffic"), "subscriber_id"], ["one"]
    )
    window_prefix = "ORDER BY top_percent ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_share = f"""try_divide(
        sum(traffic_mb) OVER ({window_prefix} CURRENT ROW),
        sum(traffic_mb) OVER ({window_prefix} UNBOUNDED FOLLOWING))"""
    return (
        ranked.groupBy(
            *named_columns(top_percent=ceil_div("100 * one_through", "one_total"))
        )
        .agg(*named_columns(subscriber_count="count(*)", traffic_mb="sum(traffic)"))
        .select("*", *named_columns(cumulative_share=cumulative_share))
    )
