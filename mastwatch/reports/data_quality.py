"""Telemetry data quality reports: invalid records, duplicates, clock skew, late data and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.config import MINUTE_WINDOWS
from mastwatch.functions import clocks, json_text, named_columns
from mastwatch.functions.validity import (
    REJECT_CONDITIONS,
    FIELD_RULES,
    FIRST_REJECT_REASON,
)
from mastwatch.operators.events import get_rejected_messages
from mastwatch.operators.ingest import decode
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import (
    median,
    order_statistics,
    percentile,
    running_totals,
)
from mastwatch.schemas import EVENT, MEASURES, PAYLOAD_KEYS
from mastwatch.session import checkpoint_df, materialize_as_parquet

DELAYS_SECONDS = (0, 10, 30, 60, 120, 300, 900, 3600)


def reject_reasons(messages: DataFrame) -> DataFrame:
    """Count rejected raw messages by reason, with the first and last publish time."""
    return (
        get_rejected_messages(messages)
        .groupBy("reject_reason")
        .agg(
            *named_columns(
                delivery_count="count(*)",
                first_publish_ts="min(publish_ts)",
                last_publish_ts="max(publish_ts)",
            )
        )
    )


def field_fault_profile(unvalidated_events: DataFrame) -> DataFrame:
    """Profile null, empty and invalid values in unvalidated events, per publish date and field."""
    profile_exprs = []
    for field in EVENT:
        rule = FIELD_RULES.get(field, "true")
        valid_value_expr = (
            f"if({rule}, {field}, NULL)" if field in MEASURES else "double(NULL)"
        )
        is_empty = "false" if field in MEASURES else f"{field} = ''"
        profile_exprs.append(f"""struct(
                '{field}' AS field,
                count(*) AS row_count,
                count_if({field} IS NULL) AS null_count,
                count_if({is_empty}) AS empty_count,
                count_if({field} IS NOT NULL AND NOT {rule}) AS invalid_count,
                min({valid_value_expr}) AS min_accepted,
                max({valid_value_expr}) AS max_accepted)""")
    return (
        unvalidated_events.groupBy(
            *named_columns(publish_date=clocks.utc_date("publish_ts"))
        )
        .agg(*named_columns(profiles=f"array({', '.join(profile_exprs)})"))
        .selectExpr("publish_date", "inline(profiles)")
    )


def faulty_senders(unvalidated_events: DataFrame, min_rows: int = 30) -> DataFrame:
    """Count rejected events per tower and flag towers with over twice the overall reject rate."""
    reason_rank_exprs = ", ".join(
        f"struct(-{reason} AS rank, '{reason}' AS name)" for reason in REJECT_CONDITIONS
    )
    tower_stats = checkpoint_df(
        unvalidated_events.select("tower_id", *named_columns(fault=FIRST_REJECT_REASON))
        .groupBy("tower_id")
        .agg(
            *named_columns(row_count="count(*)", rejected_count="count(fault)"),
            *named_columns(
                **{
                    reason: f"count_if(fault = '{reason}')"
                    for reason in REJECT_CONDITIONS
                }
            ),
        )
        .selectExpr(
            "tower_id",
            "row_count",
            "rejected_count",
            "rejected_count / row_count AS reject_share",
            f"if(rejected_count > 0, least({reason_rank_exprs}).name, NULL) AS top_reason",
        )
    )
    overall_reject_share = tower_stats.selectExpr(
        "sum(rejected_count) / sum(row_count)"
    ).scalar()
    is_suspect = (F.col("row_count") >= min_rows) & (
        F.col("reject_share") > 2 * overall_reject_share
    )
    return tower_stats.withColumn("is_suspect", is_suspect)


def duplicate_audit(events: DataFrame) -> DataFrame:
    """Find duplicate event IDs and classify them as redeliveries, retries or conflicts.

    A first pass over 64-bit hashes of the IDs selects a small set of candidate rows. These are
    aggregated by message, then by version, then by event ID. Each step uses map-side partial
    aggregation, so a heavily skewed ID does not become a bottleneck.
    """
    events = events.withColumn("digest", F.xxhash64("event_id"))
    duplicate_hashes = (
        events.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = LookupTable(duplicate_hashes, ["digest"]).attach(events, "left_semi")
    rollup_exprs = {
        "row_count": "sum(row_count)",
        "first_publish_ts": "min(first_publish_ts)",
        "last_publish_ts": "max(last_publish_ts)",
    }
    message_stats = candidates.groupBy("message_id", *EVENT).agg(
        *named_columns(
            row_count="count(*)",
            first_publish_ts="min(publish_ts)",
            last_publish_ts="max(publish_ts)",
        )
    )
    version_stats = message_stats.groupBy(*EVENT).agg(
        *named_columns(**rollup_exprs, message_count="count(*)")
    )
    event_id_stats = version_stats.groupBy("event_id").agg(
        *named_columns(
            **rollup_exprs, message_count="sum(message_count)", version_count="count(*)"
        )
    )
    return event_id_stats.filter("row_count > 1").selectExpr(
        "event_id",
        "row_count",
        "message_count",
        "version_count",
        """CASE WHEN version_count > 1 THEN 'conflict'
                WHEN message_count > 1 THEN 'retry'
                ELSE 'redelivery' END AS kind""",
        "first_publish_ts",
        "last_publish_ts",
    )


def clock_skew(
    events: DataFrame, tolerance_s: int = 60, stale_s: int = 3600
) -> DataFrame:
    """Compute each tower's exact median event-to-publish lag and count future-dated and stale events."""
    agg_exprs = {
        "event_count": "sum(copies)",
        "median_lag_s": f"{median()} / {clocks.MICROS_PER_SECOND}",
        "future_count": f"sum(if(value < {-tolerance_s * clocks.MICROS_PER_SECOND}, copies, 0))",
        "stale_count": f"sum(if(value > {stale_s * clocks.MICROS_PER_SECOND}, copies, 0))",
    }
    lag_expr = "unix_micros(publish_ts) - unix_micros(timestamp)"
    tower_stats = order_statistics(events, ["tower_id"], lag_expr, agg_exprs)
    return tower_stats.select(
        "*", *named_columns(is_skewed=f"abs(median_lag_s) > {tolerance_s}")
    )


def delivery_lag(
    messages: DataFrame, period_seconds: int = 5 * clocks.MINUTE
) -> DataFrame:
    """Measure stream freshness as exact percentiles of publish-to-receive lag per arrival period."""
    lag_expr = f"(unix_micros(receive_ts) - unix_micros(publish_ts)) / {clocks.MICROS_PER_SECOND}"
    percentile_exprs = {
        f"p{percent}_lag_s": percentile(percent) for percent in (50, 95, 99)
    }
    agg_exprs = {
        "delivery_count": "sum(copies)",
        **percentile_exprs,
        "max_lag_s": "max(value)",
    }
    period_cols = named_columns(
        period_start=clocks.period_start("receive_ts", period_seconds)
    )
    return order_statistics(
        messages.select("*", *period_cols), ["period_start"], lag_expr, agg_exprs
    )


def lateness_tradeoff(
    events: DataFrame, delays: Sequence[int] = DELAYS_SECONDS
) -> DataFrame:
    """Count late events and affected KPI rows per watermark delay, using the actual arrival order.

    A window closes on receipt of the first event published at least ``delay`` after the window's
    end; any of its events received after that are late. Close times are therefore computed per
    window, which avoids sorting the events.
    """
    window_no = clocks.period_number("publish_ts", MINUTE_WINDOWS.seconds)
    arrivals = materialize_as_parquet(
        events.select(
            "tower_id", "publish_ts", "receive_ts", *named_columns(window_no=window_no)
        )
    )
    late_counts = (
        LookupTable(_window_close_times(arrivals, delays), ["window_no"])
        .attach(arrivals)
        .selectExpr("window_no", "tower_id", "receive_ts", "inline(closings)")
        .filter("receive_ts > closed_ts")
        .groupBy("delay_s")
        .agg(
            *named_columns(
                late_count="count(*)",
                affected_kpi_rows="count(DISTINCT window_no, tower_id)",
            )
        )
    )
    return (
        events.sparkSession.range(1)
        .select(F.explode(F.lit(list(delays)).cast("array<bigint>")).alias("delay_s"))
        .join(late_counts, "delay_s", "left")
        .fillna(0)
        .withColumn(
            "late_share",
            F.try_divide("late_count", arrivals.agg(F.count("*")).scalar()),
        )
        .select("delay_s", "late_count", "late_share", "affected_kpi_rows")
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """List the top-level keys and JSON types in raw messages, and whether each matches the schema."""
    reversed_keys_expr = "reverse(members.key)"
    is_last_occurrence = (
        "(member, n) -> array_position(keys, member.key) = size(keys) - n"
    )
    deduped_members_expr = json_text.bind_variable(
        "keys", reversed_keys_expr, f"filter(members, {is_last_occurrence})"
    )
    is_expected = f"""json_key IN {PAYLOAD_KEYS}
        AND json_type = if(json_key IN {MEASURES}, 'number', 'string')"""
    return (
        decode(messages)
        .select(
            "publish_ts", *named_columns(members=json_text.parse_members("message"))
        )
        .selectExpr("publish_ts", f"inline({deduped_members_expr})")
        .groupBy(*named_columns(json_key="key", json_type=json_text.json_type("value")))
        .agg(
            *named_columns(
                delivery_count="count(*)",
                first_publish_ts="min(publish_ts)",
                last_publish_ts="max(publish_ts)",
            )
        )
        .select("*", *named_columns(is_expected=is_expected))
    )


def register_audit(events: DataFrame, towers: DataFrame) -> DataFrame:
    """Reconcile the registry with each tower's latest event to find unregistered, silent or mismatched towers."""
    reported_towers = (
        events.groupBy("tower_id", "province", "technology")
        .agg(
            *named_columns(
                sent="count(*)",
                last=f"max({clocks.timestamp_sort_key('publish_ts', 'message_id')})",
            )
        )
        .groupBy("tower_id")
        .agg(
            *named_columns(
                sent="sum(sent)", latest="max(struct(last, province, technology))"
            )
        )
    )
    registered_towers = towers.withColumn("is_registered", F.lit(True))
    return reported_towers.join(registered_towers, "tower_id", "full").select(
        "tower_id",
        *named_columns(
            event_count="coalesce(sent, 0)",
            registered_province="province",
            registered_technology="technology",
            reported_province="latest.province",
            reported_technology="latest.technology",
            status="""CASE
                WHEN is_registered IS NULL THEN 'unregistered'
                WHEN sent IS NULL THEN 'silent'
                WHEN province = latest.province AND technology = latest.technology THEN 'ok'
                ELSE 'mismatch' END""",
        ),
    )


def measure_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of live data from history, per technology and measure."""
    group_keys = ["technology", "measure"]
    value_counts = (
        history.selectExpr("technology", *MEASURES, "false AS is_live")
        .union(live.selectExpr("technology", *MEASURES, "true"))
        .unpivot(["technology", "is_live"], list(MEASURES), "measure", "value")
        .groupBy(*group_keys, "value")
        .agg(*named_columns(history="count_if(NOT is_live)", live="count_if(is_live)"))
    )
    return (
        running_totals(value_counts, group_keys, ["value"], ["history", "live"])
        .filter("history_total > 0 AND live_total > 0")
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                history_count="sum(history)",
                live_count="sum(live)",
                max_gap="max(abs(history_through / history_total - live_through / live_total))",
            )
        )
    )


def _window_close_times(arrivals: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Build each window's ``closings`` array: the receive time at which it closes, if any, per delay.

    The close time is a reverse running minimum over publish seconds. It is computed within each day
    and then across one row per day, so no task processes more than one day of seconds.
    """
    first_arrivals = arrivals.groupBy(
        "window_no", *named_columns(second="unix_seconds(publish_ts)")
    ).agg(*named_columns(received="min(receive_ts)"))
    deadlines = (
        first_arrivals.select("window_no")
        .distinct()
        .withColumn("delay_s", F.explode(F.lit(list(delays))))
        .select(
            "*",
            *named_columns(
                second=f"(window_no + 1) * {MINUTE_WINDOWS.seconds} + delay_s"
            ),
        )
    )
    day_cols = named_columns(day=f"second div {clocks.DAY}")
    later_days_window = (
        "OVER (ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    rest_of_day_window = "OVER (PARTITION BY day ORDER BY second DESC)"
    timeline = first_arrivals.unionByName(deadlines, allowMissingColumns=True).select(
        "*", *day_cols
    )
    daily_first_arrivals = timeline.groupBy("day").agg(
        *named_columns(received="min(received)")
    )
    return (
        timeline.join(
            daily_first_arrivals.selectExpr(
                "day", f"min(received) {later_days_window} AS later"
            ),
            "day",
        )
        .select(
            "*",
            *named_columns(
                closed_ts=f"least(later, min(received) {rest_of_day_window})"
            ),
        )
        .filter("delay_s IS NOT NULL")
        .groupBy("window_no")
        .agg(*named_columns(closings="collect_list(struct(delay_s, closed_ts))"))
    )
