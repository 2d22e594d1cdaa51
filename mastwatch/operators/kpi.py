"""Event counts and measure averages per group and per window.

Each KPI is a single aggregation with a map-side combine, so even a heavily skewed tower or time
slot shuffles only one row per task and window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastwatch.config import MINUTE_WINDOWS, WindowConfig
from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import (
    EXACT_SUMS,
    KPI_SUM_COLUMNS,
    kpi_sum_exprs,
    rollup_sum_exprs,
)
from mastwatch.functions.clocks import period_start, add_seconds
from mastwatch.functions.numeric import round_half_even
from mastwatch.schemas import KPI_MEASURES, TIME_KEYS, TOWER_KEYS, WINDOW


def with_averages(sums: DataFrame) -> DataFrame:
    """Replace each ``sum_<measure>`` with a two-decimal ``avg_<measure>``, keeping column order."""
    avg_names = {f"sum_{measure}": f"avg_{measure}" for measure in KPI_MEASURES}
    avg_exprs = [
        f"double({name}) / event_count AS {name}" if name in avg_names else name
        for name in sums.columns
    ]
    rounded_exprs = [
        (
            f"{round_half_even(name, 2)} AS {avg_names[name]}"
            if name in avg_names
            else name
        )
        for name in sums.columns
    ]
    return sums.selectExpr(*avg_exprs).selectExpr(*rounded_exprs)


def aggregate_kpis(
    events: DataFrame,
    *keys: str | Column,
    measures: Sequence[str] = KPI_MEASURES,
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``event_count``, rounded averages and any extra aggregates per group."""
    return with_averages(
        events.groupBy(*keys).agg(
            *named_columns(**kpi_sum_exprs(measures), **extra_aggs)
        )
    )


def with_watermark(
    events: DataFrame, window_config: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Set the late-data watermark on a stream. Batch DataFrames are returned unchanged."""
    if not events.isStreaming:
        return events
    return events.withWatermark(
        window_config.clock, f"{window_config.delay_seconds} seconds"
    )


def window_close_time(window_config: WindowConfig = MINUTE_WINDOWS) -> str:
    """Return SQL for the time an event's window closes: the window end plus the watermark delay."""
    start = period_start(window_config.clock, window_config.seconds)
    return add_seconds(start, window_config.seconds + window_config.delay_seconds)


def aggregate_by_window(
    events: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, str],
    window_config: WindowConfig = MINUTE_WINDOWS,
) -> DataFrame:
    """Aggregate events by tumbling window and keys, returning the keys, aggregates and window bounds.

    On a stream in append mode each row is emitted once, when its window closes.
    """
    return (
        with_watermark(events, window_config)
        .groupBy(
            F.window(window_config.clock, f"{window_config.seconds} seconds"), *keys
        )
        .agg(*named_columns(**aggregates))
        .selectExpr(
            *keys,
            *aggregates,
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )


def window_sums(
    events: DataFrame, keys: Sequence[str], window_config: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Compute the event count and exact sums per window and group."""
    return aggregate_by_window(events, keys, kpi_sum_exprs(), window_config)


def roll_up(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`window_sums` output to KPIs for a subset of its keys, without rereading events.

    Exact sums are kept alongside the averages so that stored rows can be updated incrementally.
    """
    columns = [*keys, *KPI_SUM_COLUMNS, *WINDOW]
    if sums.columns != columns:
        sums = sums.groupBy(*keys, *WINDOW).agg(
            *named_columns(**rollup_sum_exprs(*KPI_SUM_COLUMNS))
        )
    exact_sums = named_columns(exact=f"struct({', '.join(EXACT_SUMS)})")
    return (
        with_averages(sums.select(*columns, *exact_sums))
        .select("*", "exact.*")
        .drop("exact")
    )


def kpi_merge_aggregates() -> dict[str, str]:
    """Return the aggregate expressions that merge multiple :func:`roll_up` rows into one."""
    avg_template = "double(sum(sum_{})) / sum(event_count)"
    avg_exprs = {
        f"avg_{name}": round_half_even(avg_template.format(name), 2)
        for name in KPI_MEASURES
    }
    return rollup_sum_exprs(*KPI_SUM_COLUMNS) | avg_exprs


def tower_kpi(
    events: DataFrame, window_config: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Compute the event count and six measure averages per tower and window."""
    return with_averages(window_sums(events, TOWER_KEYS, window_config))


def time_kpi(
    events: DataFrame, window_config: WindowConfig = MINUTE_WINDOWS
) -> DataFrame:
    """Compute the network-wide event count and six measure averages per window and time slot."""
    return with_averages(window_sums(events, TIME_KEYS, window_config))
