"""Network-wide performance reports by time, location, technology and signal strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.functions.aggregates import (
    KPI_SUM_COLUMNS,
    POOR_COUNT,
    POOR_SHARE,
    kpi_sum_exprs,
    rollup_sum_exprs,
)
from mastwatch.functions.numeric import floor_div
from mastwatch.operators.kpi import aggregate_kpis, with_averages
from mastwatch.operators.ordering import order_statistics, percentile
from mastwatch.schemas import TIME_SLOT

_CUBE_FILTERS = ("province", "technology", "is_peak_hour")
_MERGED_KPI = rollup_sum_exprs(*KPI_SUM_COLUMNS) | {
    "poor_share": "sum(poor_count) / sum(event_count)"
}


def quality_mix(events: DataFrame) -> DataFrame:
    """Compute the share of Excellent, Good and Poor events per province and technology."""
    share_expr = (
        "event_count / sum(event_count) OVER (PARTITION BY province, technology)"
    )
    return (
        events.groupBy("province", "technology", "network_quality")
        .agg(*named_columns(event_count="count(*)"))
        .select("*", *named_columns(share=share_expr))
    )


def performance_trend(events: DataFrame) -> DataFrame:
    """Aggregate KPIs per UTC hour of event time, and roll the hourly sums up to days and weeks."""
    date_expr = clocks.utc_date("hour_start")
    periods_expr = f"""stack(3,
        'hour', hour_start,
        'day', {clocks.start_of_day(date_expr)},
        'week', {clocks.start_of_day(clocks.start_of_week(date_expr))}) AS (grain, period_start)"""
    return with_averages(
        events.groupBy(
            *named_columns(hour_start=clocks.period_start("timestamp", clocks.HOUR))
        )
        .agg(*named_columns(**kpi_sum_exprs(), poor_count=POOR_COUNT))
        .selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*named_columns(**_MERGED_KPI))
    )


def peak_comparison(events: DataFrame) -> DataFrame:
    """Aggregate KPIs for peak and off-peak hours."""
    return aggregate_kpis(events, "is_peak_hour", poor_share=POOR_SHARE)


def weekday_hour_profile(events: DataFrame) -> DataFrame:
    """Build the weekly heat map: KPIs and exact distinct subscriber and tower counts per time slot."""
    slot_kpis = aggregate_kpis(events, *TIME_SLOT, poor_share=POOR_SHARE)
    unpivot_ids_expr = (
        "stack(2, true, subscriber_id, false, tower_id) AS (is_subscriber, id)"
    )
    distinct_counts = (
        events.selectExpr(*TIME_SLOT, unpivot_ids_expr)
        .distinct()
        .groupBy(*TIME_SLOT)
        .agg(
            *named_columns(
                subscriber_count="count_if(is_subscriber)",
                tower_count="count_if(NOT is_subscriber)",
            )
        )
    )
    output_cols = [
        *slot_kpis.columns[:-1],
        "subscriber_count",
        "tower_count",
        "poor_share",
    ]
    return slot_kpis.join(distinct_counts, list(TIME_SLOT)).select(*output_cols)


def kpi_cube(events: DataFrame) -> DataFrame:
    """Build a cube of KPIs and exact subscriber counts by date, province, technology and peak flag.

    A null dimension marks a subtotal over all of its values. Events are pre-aggregated to the finest
    grain before being expanded into the 16 grouping sets.
    """
    kpis = with_averages(
        events.groupBy(
            *named_columns(event_date=clocks.utc_date("timestamp")), *_CUBE_FILTERS
        )
        .agg(*named_columns(**kpi_sum_exprs(), poor_count=POOR_COUNT))
        .cube("event_date", *_CUBE_FILTERS)
        .agg(*named_columns(**_MERGED_KPI))
    )
    join_condition = " AND ".join(
        f"kpis.{dim} <=> reach.{dim}" for dim in ("event_date", *_CUBE_FILTERS)
    )
    return (
        kpis.alias("kpis")
        .join(_subscriber_cube(events).alias("reach"), F.expr(join_condition))
        .selectExpr("kpis.* EXCEPT (poor_share)", "subscriber_count", "poor_share")
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact median and tail latency per province and technology, without interpolation."""
    percentile_exprs = {
        f"p{percent}_ms": percentile(percent) for percent in (50, 95, 99)
    }
    agg_exprs = {
        "event_count": "sum(copies)",
        **percentile_exprs,
        "max_ms": "max(value)",
    }
    return order_statistics(events, ["province", "technology"], "latency_ms", agg_exprs)


def signal_response_curve(events: DataFrame, band_db: int = 5) -> DataFrame:
    """Average service metrics per technology and signal band, with the share of events in or above the band."""
    band_expr = f"{floor_div('floor(signal_strength_dbm)', band_db)} * {band_db}"
    coverage_share_expr = """sum(event_count) OVER (PARTITION BY technology ORDER BY band_dbm DESC)
        / sum(event_count) OVER (PARTITION BY technology)"""
    return (
        events.groupBy("technology", *named_columns(band_dbm=band_expr))
        .agg(
            *named_columns(
                event_count="count(*)",
                mean_download_mb="avg(download_mb)",
                mean_latency_ms="avg(latency_ms)",
                mean_packet_loss="avg(packet_loss)",
                poor_share=POOR_SHARE,
            )
        )
        .select("*", *named_columns(coverage_share=coverage_share_expr))
    )


def _subscriber_cube(events: DataFrame) -> DataFrame:
    """Compute the exact distinct subscriber count for every cell of the cube.

    Each subscriber's active dates are packed into one bitmap per 64 days. The few resulting rows are
    repartitioned by subscriber, then expanded into grouping sets and merged without another shuffle.
    """
    epoch_day_expr = clocks.period_number("timestamp", clocks.DAY)
    dimensions = ["first_day", *_CUBE_FILTERS]
    grouping_exprs = [
        f"if(getbit(subset, {bit}) = 1, {dim}, NULL) AS {dim}"
        for bit, dim in enumerate(dimensions)
    ]
    return (
        events.groupBy(
            "subscriber_id",
            *named_columns(first_day=f"{epoch_day_expr} & -64"),
            *_CUBE_FILTERS,
        )
        .agg(*named_columns(days=f"bit_or(shiftleft(1L, int({epoch_day_expr} & 63)))"))
        .repartition("subscriber_id")
        .selectExpr("*", f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS subset")
        .selectExpr("subscriber_id", "days", *grouping_exprs)
        .groupBy("subscriber_id", *dimensions)
        .agg(*named_columns(days="if(first_day IS NULL, 1L, bit_or(days))"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(days, bit) = 1")
        .groupBy(
            *named_columns(event_date="date_from_unix_date(int(first_day + bit))"),
            *_CUBE_FILTERS,
        )
        .agg(*named_columns(subscriber_count="count(*)"))
    )
