"""Reports that correlate telemetry with the operations team's trouble tickets."""

from pyspark.sql import DataFrame

from mastwatch.functions import named_columns
from mastwatch.functions.clocks import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    add_seconds,
)
from mastwatch.functions.features import IS_POOR
from mastwatch.operators.intervals import interval_totals


def ticket_intervals(tickets: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Return two intervals per ticket: its open period (``during``) and the preceding baseline."""
    baseline_start = add_seconds("opened_ts", -baseline_days * DAY)
    intervals_expr = (
        f"stack(2, true, opened_ts, closed_ts, false, {baseline_start}, opened_ts)"
    )
    return tickets.selectExpr(
        "incident_id", "tower_id", f"{intervals_expr} AS (during, start, end)"
    )


def incident_impact(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Report each ticket's event count, subscribers with Poor service, and latency versus baseline."""
    interval_stats = interval_totals(
        events,
        ticket_intervals(tickets),
        "tower_id",
        sums={"events": "1", "latency": "latency_ms"},
        distinct=f"if({IS_POOR}, subscriber_id, NULL)",
    )
    return interval_stats.groupBy("incident_id", "tower_id").agg(
        *named_columns(
            event_count="bigint(max(events) FILTER (WHERE during))",
            hurt_subscribers="max(distinct_count) FILTER (WHERE during)",
            mean_latency_ms="max(try_divide(latency, events)) FILTER (WHERE during)",
            baseline_latency_ms="max(try_divide(latency, events)) FILTER (WHERE NOT during)",
        )
    )


def ticket_coverage(episodes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Report ticket coverage and time to first ticket for each degradation episode.

    ``coverage`` is ``already_open`` if an earlier ticket was still open when the episode began,
    ``ticketed`` if one was opened during it, and otherwise ``missed``. Episodes start on the hour
    and don't overlap, so tickets are aggregated by hour and unioned with them into one timeline.
    """
    hourly_tickets = (
        tickets.filter("tower_id IS NOT NULL")
        .groupBy("tower_id", *named_columns(at=period_start("opened_ts", HOUR)))
        .agg(
            *named_columns(
                opened="count(*)",
                opened_ts="min(opened_ts)",
                closed_ts="max(closed_ts)",
                never_closed="any(closed_ts IS NULL)",
            )
        )
    )
    running_window = "OVER (PARTITION BY tower_id ORDER BY at, opened NULLS FIRST)"
    has_open_ticket = (
        f"any(never_closed) {running_window} OR max(closed_ts) {running_window} > at"
    )
    ticket_delay_expr = "unix_micros(min(opened_ts)) - unix_micros(episode_start)"
    return (
        episodes.selectExpr(
            "tower_id", "episode_start AS at", "episode_start", "episode_end"
        )
        .unionByName(hourly_tickets, allowMissingColumns=True)
        .select(
            "tower_id",
            "at",
            "opened",
            "opened_ts",
            *named_columns(
                is_covered=f"opened IS NULL AND ({has_open_ticket})",
                episode_start=f"max(episode_start) {running_window}",
                episode_end=f"max(episode_end) {running_window}",
            ),
        )
        .filter("at < episode_end")
        .groupBy("tower_id", "episode_start", "episode_end")
        .agg(
            *named_columns(
                ticket_count="coalesce(sum(opened), 0)",
                minutes_to_ticket=f"({ticket_delay_expr}) / {MINUTE * MICROS_PER_SECOND}",
                coverage="""CASE
                    WHEN any(is_covered) THEN 'already_open'
                    WHEN sum(opened) > 0 THEN 'ticketed'
                    ELSE 'missed' END""",
            )
        )
    )
