"""Real-time network monitors built on Spark's native streaming aggregations and joins.

The streaming transforms target append mode: each row is emitted once, when it is final.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.config import MINUTE_WINDOWS, WindowConfig
from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import (
    HEALTH_MEASURES,
    IS_DEGRADED,
    KPI_SUM_COLUMNS,
    POOR_COUNT,
    distinct_estimate,
    kpi_sum_exprs,
)
from mastwatch.functions.clocks import DAY, MINUTE, period_number, add_seconds
from mastwatch.functions.features import IS_POOR
from mastwatch.functions.validity import REJECT_REASONS
from mastwatch.operators.events import with_reject_reason
from mastwatch.operators.kpi import (
    aggregate_kpis,
    aggregate_by_window,
    tower_kpi,
    with_averages,
    with_watermark,
)
from mastwatch.operators.ordering import top_n
from mastwatch.streaming.runner import Runner

FIVE_MINUTES = WindowConfig(seconds=5 * MINUTE)

WORST_TOWERS_SCHEMA = {
    "period_start": schemas.TIMESTAMP,
    "place": schemas.LONG,
    "tower_id": schemas.STRING,
    "bad_minutes": schemas.LONG,
    "worst_latency_ms": schemas.DOUBLE,
}

# The watermark starts at 1970 and would drop older rows, so shift event time forward for windowing.
_EPOCH_OFFSET = 800_000 * DAY
# Watermarks have only millisecond precision, so sessionization scales each microsecond up to a
# millisecond. Scaling supports timestamps up to the year 2255.
_TIME_SCALE_FACTOR = 1000
_MAX_SCALED_MICROS = 9 * 10**15


def sliding_tower_kpi(
    events: DataFrame,
    window_config: WindowConfig = FIVE_MINUTES,
    slide_seconds: int = MINUTE,
) -> DataFrame:
    """Compute per-tower KPIs over sliding windows that start every ``slide_seconds``."""
    window = F.window(
        window_config.clock,
        f"{window_config.seconds} seconds",
        f"{slide_seconds} seconds",
    )
    return with_averages(
        with_watermark(events, window_config)
        .groupBy(window, "tower_id")
        .agg(*named_columns(**kpi_sum_exprs()))
        .selectExpr(
            "tower_id",
            *KPI_SUM_COLUMNS,
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )


def split_future_events(
    events: DataFrame, tolerance_seconds: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Split events into (valid, future-dated), comparing event time with publish time."""
    is_future = f"timestamp > {add_seconds('publish_ts', tolerance_seconds)}"
    return events.filter(f"NOT {is_future}"), events.filter(is_future)


def event_time_kpi(events: DataFrame) -> DataFrame:
    """Compute tower KPIs over one-minute event-time windows.

    Filter out future-dated events first (:func:`split_future_events`); a single one would advance
    the watermark past every open window.
    """
    shifted_df = events.withColumn(
        "timestamp", F.expr(add_seconds("timestamp", _EPOCH_OFFSET))
    )
    restored_bounds = {
        bound: F.expr(add_seconds(bound, -_EPOCH_OFFSET)) for bound in schemas.WINDOW
    }
    return tower_kpi(shifted_df, WindowConfig(clock="timestamp")).withColumns(
        restored_bounds
    )


def start_event_time_kpi(
    events: DataFrame, output_dir: str, runner: Runner
) -> list[StreamingQuery]:
    """Append :func:`event_time_kpi` to ``kpi`` and future-dated events to ``future_events``.

    Both outputs are subdirectories of ``output_dir``.
    """
    valid_df, future_df = split_future_events(events)
    quarantined_df = future_df.select(*schemas.DELIVERED_EVENTS)
    outputs = {"future_events": quarantined_df, "kpi": event_time_kpi(valid_df)}
    return [
        runner.append_files(df, name, f"{output_dir}/{name}")
        for name, df in outputs.items()
    ]


def reject_rate(messages: DataFrame) -> DataFrame:
    """Count accepted and rejected raw messages per minute, broken down by reject reason."""
    agg_exprs = {
        "delivery_count": "count(*)",
        "valid_count": "count_if(reject_reason IS NULL)",
        **{
            reason: f"count_if(reject_reason = '{reason}')" for reason in REJECT_REASONS
        },
        "reject_share": "count(reject_reason) / count(*)",
    }
    return aggregate_by_window(with_reject_reason(messages), [], agg_exprs).select(
        "window_start", *agg_exprs
    )


def active_subscribers(
    events: DataFrame, window_config: WindowConfig = FIVE_MINUTES
) -> DataFrame:
    """Estimate distinct subscribers per province and window, overall and with a Poor event."""
    agg_exprs = {
        "event_count": "count(*)",
        "active_estimate": distinct_estimate("subscriber_id"),
        "hurt_estimate": distinct_estimate(f"if({IS_POOR}, subscriber_id, NULL)"),
    }
    estimates = aggregate_by_window(events, ["province"], agg_exprs, window_config)
    return estimates.select("province", "window_start", *agg_exprs)


def latency_baselines(history: DataFrame, min_events: int = 30) -> DataFrame:
    """Compute the historical latency mean and standard deviation per tower and technology."""
    return (
        history.groupBy("tower_id", "technology")
        .agg(
            *named_columns(
                baseline_latency_ms="avg(latency_ms)",
                deviation_ms="stddev_samp(latency_ms)",
                is_usable=f"count(*) >= {min_events} AND min(latency_ms) < max(latency_ms)",
            )
        )
        .filter("is_usable")
        .drop("is_usable")
    )


def baseline_anomalies(
    events: DataFrame,
    baselines: DataFrame,
    window_config: WindowConfig = FIVE_MINUTES,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Flag windows whose mean latency is over ``z_threshold`` standard errors above the baseline."""
    keys = ["tower_id", "technology"]
    agg_exprs = {"event_count": "count(*)", "mean_latency_ms": "avg(latency_ms)"}
    upper_bound = (
        f"baseline_latency_ms + {z_threshold} * deviation_ms / sqrt(event_count)"
    )
    return (
        aggregate_by_window(events, keys, agg_exprs, window_config)
        .join(baselines, keys, "left")
        .select(
            *keys,
            "window_start",
            *agg_exprs,
            "baseline_latency_ms",
            *named_columns(
                limit_ms=upper_bound,
                is_abnormal=f"coalesce(mean_latency_ms > {upper_bound}, false)",
            ),
        )
    )


def bad_minutes(events: DataFrame, period_seconds: int = 15 * MINUTE) -> DataFrame:
    """Count degraded minutes per tower and period. Each period is emitted in a single batch."""
    minute_window = F.window("publish_ts", "1 minute")
    return (
        aggregate_kpis(
            with_watermark(events), minute_window, "tower_id", measures=HEALTH_MEASURES
        )
        .filter(IS_DEGRADED)
        .groupBy(F.window("window", f"{period_seconds} seconds"), "tower_id")
        .agg(
            *named_columns(
                bad_minutes="count(*)", worst_latency_ms="max(avg_latency_ms)"
            )
        )
        .selectExpr(
            "window.start AS period_start",
            "tower_id",
            "bad_minutes",
            "worst_latency_ms",
        )
    )


def worst_towers(closed_periods: DataFrame, places: int = 10) -> DataFrame:
    """Rank the worst towers of each period in a batch of :func:`bad_minutes` output."""
    sort_order = [F.desc("bad_minutes"), F.desc("worst_latency_ms"), "tower_id"]
    return top_n(closed_periods, ["period_start"], sort_order, places).select(
        *WORST_TOWERS_SCHEMA
    )


def subscriber_sessions(events: DataFrame, gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Sessionize each subscriber's events by publish time.

    A gap of exactly ``gap_seconds`` extends the current session.
    """
    scaled_ts = f"timestamp_millis(least(greatest(unix_micros(publish_ts), 0), {_MAX_SCALED_MICROS}))"
    watermark_config = WindowConfig(
        delay_seconds=MINUTE_WINDOWS.delay_seconds * _TIME_SCALE_FACTOR
    )
    scaled_gap = f"{gap_seconds * _TIME_SCALE_FACTOR} seconds"
    return (
        with_watermark(
            events.withColumn("publish_ts", F.expr(scaled_ts)), watermark_config
        )
        .groupBy("subscriber_id", F.session_window("publish_ts", scaled_gap))
        .agg(
            *named_columns(
                event_count="count(*)",
                poor_count=POOR_COUNT,
                total_mb="sum(total_throughput)",
                worst_latency_ms="max(latency_ms)",
            )
        )
        .selectExpr(
            "subscriber_id",
            "timestamp_micros(unix_millis(session_window.start)) AS session_start",
            "timestamp_micros(unix_millis(session_window.end)) AS session_end",
            "* EXCEPT (subscriber_id, session_window)",
        )
    )


def incident_evidence(
    events: DataFrame,
    tickets: DataFrame,
    tolerance_seconds: int = 10 * MINUTE,
    ticket_delay: str = "1 hour",
    salts: int = 16,
) -> DataFrame:
    """Stream-stream join each ticket to its tower's events within ``tolerance_seconds`` of opening.

    Events stay in state for tickets up to ``ticket_delay`` behind the latest one. The join key
    includes a time bucket and a salt as well as the tower, to spread a hot tower's state across
    tasks; the much smaller ticket stream is replicated to match. ``salts`` must not change across
    restarts.
    """
    period_seconds = 2 * tolerance_seconds
    first_period = period_number(
        add_seconds("opened_ts", -tolerance_seconds), period_seconds
    )
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    salted_events = with_watermark(events).selectExpr(
        "delivery_id",
        "tower_id",
        "subscriber_id",
        "publish_ts",
        "latency_ms",
        "network_quality",
        f"{period_number('publish_ts', period_seconds)} AS period",
        f"pmod(hash(delivery_id), {salts}) AS salt",
    )
    replicated_tickets = (
        tickets.withWatermark("opened_ts", ticket_delay)
        .selectExpr("incident_id", "opened_ts", "tower_id AS ticket_tower_id")
        .selectExpr(
            "*", f"explode(array({first_period}, {first_period} + 1)) AS ticket_period"
        )
        .selectExpr("*", f"explode(sequence(0, {salts - 1})) AS ticket_salt")
    )
    join_condition = f"""tower_id = ticket_tower_id AND period = ticket_period AND salt = ticket_salt
        AND publish_ts >= opened_ts - {tolerance} AND publish_ts <= opened_ts + {tolerance}"""
    return salted_events.join(replicated_tickets, F.expr(join_condition)).selectExpr(
        "incident_id",
        *salted_events.drop("period", "salt").columns,
        "publish_ts < opened_ts AS is_before",
    )
