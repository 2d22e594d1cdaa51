"""Approximate reports built from bounded-size sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import distinct_estimate, distinct_sketch
from mastwatch.functions.clocks import start_of_week, utc_date
from mastwatch.functions.features import IS_POOR
from mastwatch.operators.events import deduplicate_messages
from mastwatch.operators.ordering import top_n
from mastwatch.session import checkpoint_df

_SKETCH_GROUPS = 100


def tower_subscribers(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct subscribers per tower and week."""
    return events.groupBy(
        "tower_id", *named_columns(week_start=start_of_week(utc_date("timestamp")))
    ).agg(
        *named_columns(
            event_count="count(*)",
            subscriber_estimate=distinct_estimate("subscriber_id"),
        )
    )


def tower_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each tower's p50, p95 and p99 latency and p5 download, with rank error up to 1/accuracy."""
    latency_percentiles_expr = (
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {accuracy})"
    )
    return events.groupBy("tower_id").agg(
        *named_columns(
            event_count="count(*)",
            latency_p50_ms=f"{latency_percentiles_expr}[0]",
            latency_p95_ms=f"{latency_percentiles_expr}[1]",
            latency_p99_ms=f"{latency_percentiles_expr}[2]",
            download_p05_mb=f"percentile_approx(download_mb, 0.05, {accuracy})",
        )
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Count Poor events and build a sketch of the affected subscribers, per province and date."""
    return (
        events.filter(IS_POOR)
        .groupBy("province", *named_columns(event_date=utc_date("timestamp")))
        .agg(
            *named_columns(
                poor_count="count(*)", sketch=distinct_sketch("subscriber_id")
            )
        )
    )


def rolling_reach(daily_sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling weekly affected subscribers using only :func:`daily_reach_sketches`."""
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .withColumn("event_date", F.date_add("event_date", "age"))
        .groupBy("province", "event_date")
        .agg(
            *named_columns(
                poor_count="max(poor_count) FILTER (WHERE age = 0)",
                day_estimate="max(theta_sketch_estimate(sketch)) FILTER (WHERE age = 0)",
                week_estimate="theta_sketch_estimate(theta_union_agg(sketch))",
            )
        )
        .filter("poor_count IS NOT NULL")
    )


def heavy_subscribers(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every subscriber with at least ``share`` of events, and none below half that.

    Builds a frequent-items sketch per group of input partitions, then sums the top-k counts across
    groups. The combined error from the sketches and top-k truncation is less than a quarter of
    ``share``, so a threshold halfway between the two bounds is safe.
    """
    top_k = round(10 / share)
    max_items_tracked = round(40 / share)
    partial_top_k = checkpoint_df(
        events.groupBy(
            *named_columns(part=f"spark_partition_id() % {_SKETCH_GROUPS}")
        ).agg(
            *named_columns(
                events="count(*)",
                leaders=f"approx_top_k(subscriber_id, {top_k}, {max_items_tracked})",
            )
        )
    )
    return (
        partial_top_k.selectExpr("inline(leaders)")
        .groupBy(*named_columns(subscriber_id="item"))
        .agg(*named_columns(event_estimate="sum(count)"))
        .withColumn("total_count", partial_top_k.agg(F.sum("events")).scalar())
        .filter(f"event_estimate >= {0.75 * share} * total_count")
    )


def stratified_sample(
    events: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample uniformly per tower and quality grade, with weights that sum to each stratum's size.

    Selects the messages with the smallest hashes, so the sample is independent of input order.
    """
    stratum_keys = ["tower_id", "network_quality"]
    messages = deduplicate_messages(events, *stratum_keys, "publish_ts", "latency_ms")
    stratum_sizes = messages.groupBy(*stratum_keys).agg(
        *named_columns(stratum_size="count(*)")
    )
    sample = top_n(
        messages,
        stratum_keys,
        [F.xxhash64(F.lit(seed), "message_id"), "message_id"],
        sample_size,
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(stratum_keys)} ORDER BY message_id)"
    return sample.join(stratum_sizes, stratum_keys).selectExpr(
        *stratum_keys,
        f"bigint({row_number_expr}) AS slot",
        "stratum_size",
        f"stratum_size / least(stratum_size, {sample_size}) AS weight",
        "message_id",
        "publish_ts",
        "latency_ms",
    )
