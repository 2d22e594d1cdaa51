"""Per-tower time series reports.

Events are pre-aggregated to one row per tower and minute, hour or day. Window partition size is
therefore bounded by the time range, regardless of a tower's event volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.functions.aggregates import HEALTH_MEASURES, IS_DEGRADED, POOR_COUNT
from mastwatch.functions.features import IS_POOR
from mastwatch.functions.numeric import exact_sum
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.kpi import aggregate_kpis
from mastwatch.operators.ordering import top_n
from mastwatch.session import checkpoint_df

_EVENT_DATE = clocks.utc_date("timestamp")
_QUARTER_HOUR = 15 * clocks.MINUTE
_QUARTER_HOURS_PER_DAY = clocks.DAY // _QUARTER_HOUR
_MINUTES_PER_DAY = clocks.DAY // clocks.MINUTE


def rolling_week(events: DataFrame) -> DataFrame:
    """Compare the trailing seven calendar days with the prior seven, per tower and active date."""
    metric_exprs = {}
    for prefix, start_offset, end_offset in (("week", 6, 0), ("prior", 13, 7)):
        window = f"""OVER (PARTITION BY tower_id ORDER BY event_date
            RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"""
        count = f"sum(event_count) {window}"
        metric_exprs[f"{prefix}_count"] = f"coalesce({count}, 0)"
        metric_exprs[f"{prefix}_latency_ms"] = f"sum(latency) {window} / {count}"
        metric_exprs[f"{prefix}_poor_share"] = f"sum(poor_count) {window} / {count}"
    return (
        events.groupBy("tower_id", *named_columns(event_date=_EVENT_DATE))
        .agg(
            *named_columns(
                event_count="count(*)", latency="sum(latency_ms)", poor_count=POOR_COUNT
            )
        )
        .select("tower_id", "event_date", *named_columns(**metric_exprs))
    )


def busy_hour(events: DataFrame) -> DataFrame:
    """Return each tower's highest-traffic 60-minute window per UTC date, in 15-minute steps.

    The earliest peak window either starts at midnight or ends with a quarter hour that has events,
    since it could otherwise start earlier. Only those candidate windows are compared.
    """
    quarter_index = f"pmod({clocks.period_number('timestamp', _QUARTER_HOUR)}, {_QUARTER_HOURS_PER_DAY})"
    day_window = "PARTITION BY tower_id, event_date"
    hour_window = (
        f"{day_window} ORDER BY last_quarter RANGE BETWEEN 3 PRECEDING AND CURRENT ROW"
    )
    quarter_totals = events.groupBy(
        "tower_id", *named_columns(event_date=_EVENT_DATE, last_quarter=quarter_index)
    ).agg(*named_columns(event_count="count(*)", traffic=exact_sum("total_throughput")))

    def hour_sum_sql(column: str) -> str:
        first_hour_sum = f"sum(if(last_quarter <= 3, {column}, 0)) OVER ({day_window})"
        return f"if(opens_day, {first_hour_sum}, sum({column}) OVER ({hour_window}))"

    candidate_hours = (
        quarter_totals.select(
            "*", *named_columns(day_traffic=f"sum(traffic) OVER ({day_window})")
        )
        .select("*", *named_columns(opens_day="last_quarter <= 3 OR day_traffic = 0"))
        .select(
            "*",
            *named_columns(
                first_quarter="if(opens_day, 0, last_quarter - 3)",
                busy_count=hour_sum_sql("event_count"),
                busy_traffic=hour_sum_sql("traffic"),
            ),
        )
    )
    start_ts = f"timestamp_seconds(unix_date(event_date) * {clocks.DAY}L + first_quarter * {_QUARTER_HOUR})"
    busiest_first = [F.desc("busy_traffic"), "first_quarter"]
    return top_n(
        candidate_hours, ["tower_id", "event_date"], busiest_first, 1
    ).selectExpr(
        "tower_id",
        "event_date",
        f"{start_ts} AS busy_start",
        "busy_count",
        "double(busy_traffic) AS busy_traffic_mb",
        "double(day_traffic) AS day_traffic_mb",
    )


def degradation_episodes(events: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find runs of consecutive degraded hours per tower.

    Hours without events neither end a run nor count towards its length.
    """
    hour_start = named_columns(hour_start=clocks.period_start("timestamp", clocks.HOUR))
    tower_window = "OVER (PARTITION BY tower_id ORDER BY hour_start)"
    return (
        aggregate_kpis(events, "tower_id", *hour_start, measures=HEALTH_MEASURES)
        .select(
            "*",
            *named_columns(
                good_hours_before=f"count_if(NOT {IS_DEGRADED}) {tower_window}",
                is_latest=f"lead(hour_start) {tower_window} IS NULL",
            ),
        )
        .filter(IS_DEGRADED)
        .groupBy("tower_id", "good_hours_before")
        .agg(
            *named_columns(
                episode_start="min(hour_start)",
                episode_end=clocks.add_seconds("max(hour_start)", clocks.HOUR),
                bad_hours="count(*)",
                event_count="sum(event_count)",
                worst_latency_ms="max(avg_latency_ms)",
                is_ongoing="max(is_latest)",
            )
        )
        .filter(f"bad_hours >= {min_hours}")
        .drop("good_hours_before")
    )


def minute_grid(events: DataFrame, towers: DataFrame) -> DataFrame:
    """Build a gap-filled series per registered tower and publish minute, forward-filling latency.

    Each active minute is exploded over the gap that follows it, in one-day chunks. A sentinel row
    just before the grid starts covers the gap before a tower's first event.
    """
    minute = named_columns(minute=clocks.period_number("publish_ts", clocks.MINUTE))
    active_minutes = checkpoint_df(
        aggregate_kpis(events, "tower_id", *minute, measures=["latency_ms"])
    )
    first_minute, last_minute = active_minutes.selectExpr(
        "coalesce(min(minute), 1)", "coalesce(max(minute), 0)"
    ).first()
    sentinel_rows = towers.selectExpr("tower_id", f"{first_minute - 1}L AS minute")
    fill_end = f"lead(minute, 1, {last_minute + 1}L) OVER (PARTITION BY tower_id ORDER BY minute) - 1"
    return (
        active_minutes.join(towers, "tower_id", "left_semi")
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            "*",
            *named_columns(since=f"greatest(minute, {first_minute})", until=fill_end),
        )
        .filter("since <= until")
        .selectExpr("*", f"explode(sequence(since, until, {_MINUTES_PER_DAY})) AS leg")
        .selectExpr(
            "*",
            f"explode(sequence(leg, least(leg + {_MINUTES_PER_DAY - 1}, until))) slot",
        )
        .select(
            "tower_id",
            *named_columns(
                window_start=f"timestamp_seconds(slot * {clocks.MINUTE})",
                event_count="if(slot = minute, event_count, 0)",
                last_latency_ms="avg_latency_ms",
                silent_minutes="if(avg_latency_ms IS NULL, NULL, slot - minute)",
            ),
        )
    )


def latency_shift(events: DataFrame, min_events_per_side: int = 10) -> DataFrame:
    """Find each tower's change point: the date that best splits its latency into two levels.

    Splits are ranked by explained variance. It is computed from exact sums so that equivalent
    splits tie exactly, and ties resolve to the earliest date.
    """
    tower_window = "PARTITION BY tower_id ORDER BY event_date"
    before_window = (
        f"OVER ({tower_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    after_window = f"OVER ({tower_window} DESC ROWS UNBOUNDED PRECEDING)"
    scaled_mean_diff = "double(before_exact * after_count - after_exact * before_count)"
    denominator = "double(before_count) * after_count * (before_count + after_count)"
    splits = (
        events.groupBy("tower_id", *named_columns(event_date=_EVENT_DATE))
        .agg(
            *named_columns(
                count="count(*)",
                latency="sum(latency_ms)",
                exact=exact_sum("latency_ms"),
            )
        )
        .selectExpr(
            "tower_id",
            "event_date AS shift_date",
            *[
                f"sum({column}) {window} AS {side}_{column}"
                for side, window in (("before", before_window), ("after", after_window))
                for column in ("count", "latency", "exact")
            ],
        )
        .filter(
            f"before_count >= {min_events_per_side} AND after_count >= {min_events_per_side}"
        )
        .select(
            "*",
            *named_columns(strength=f"pow({scaled_mean_diff}, 2) / ({denominator})"),
        )
    )
    return top_n(
        splits, ["tower_id"], [F.desc("strength"), "shift_date"], 1
    ).selectExpr(
        "tower_id",
        "shift_date",
        "before_count",
        "after_count",
        "before_latency / before_count AS before_latency_ms",
        "after_latency / after_count AS after_latency_ms",
    )


def technology_history(events: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of each tower's most frequent daily technology."""
    tower_window = "OVER (PARTITION BY tower_id ORDER BY publish_date)"
    return (
        events.groupBy(
            "tower_id",
            *named_columns(publish_date=clocks.utc_date("publish_ts")),
            "technology",
        )
        .count()
        .groupBy("tower_id", "publish_date")
        .agg(*named_columns(technology="min(struct(-count, technology)).technology"))
        .select(
            "*",
            *named_columns(
                changed=f"technology IS DISTINCT FROM lag(technology) {tower_window}"
            ),
        )
        .select("*", *named_columns(version_no=f"count_if(changed) {tower_window}"))
        .groupBy("tower_id", "version_no", "technology")
        .agg(*named_columns(valid_from="min(publish_date)", active_days="count(*)"))
        .selectExpr(
            "* EXCEPT (active_days)",
            "lead(valid_from) OVER (PARTITION BY tower_id ORDER BY version_no) AS valid_to",
            "active_days",
        )
    )


def upgrade_impact(events: DataFrame, days: int = 7) -> DataFrame:
    """Compare each tower's 4G metrics before its first 5G event with its 5G metrics afterwards."""
    upgrades = (
        events.groupBy("tower_id")
        .agg(
            *named_columns(
                first_4g_ts="min(if(technology = '4G', publish_ts, NULL))",
                upgraded_ts="min(if(technology = '5G', publish_ts, NULL))",
            )
        )
        .filter("first_4g_ts < upgraded_ts")
        .drop("first_4g_ts")
    )
    start_ts = clocks.add_seconds("upgraded_ts", -days * clocks.DAY)
    end_ts = clocks.add_seconds("upgraded_ts", days * clocks.DAY)
    period_filters = {
        "before": f"technology = '4G' AND publish_ts >= {start_ts} AND publish_ts < upgraded_ts",
        "after": f"technology = '5G' AND publish_ts >= upgraded_ts AND publish_ts < {end_ts}",
    }
    metric_exprs = {
        "count": "count(*)",
        "download_mb": "avg(download_mb)",
        "latency_ms": "avg(latency_ms)",
        "poor_share": f"avg(int({IS_POOR}))",
    }
    pivot_exprs = {
        f"{period}_{metric}": f"{aggregate} FILTER (WHERE {period})"
        for metric, aggregate in metric_exprs.items()
        for period in period_filters
    }
    return (
        LookupTable(upgrades, ["tower_id"])
        .attach(events)
        .select("*", *named_columns(**period_filters))
        .groupBy("tower_id", "upgraded_ts")
        .agg(*named_columns(**pivot_exprs))
    )
