"""Tower comparison reports: scorecards, outliers and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import POOR_SHARE
from mastwatch.functions.clocks import start_of_week, utc_date
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.kpi import aggregate_kpis
from mastwatch.operators.ordering import running_totals, top_n
from mastwatch.session import checkpoint_df

# Makes a median absolute deviation comparable to the standard deviation of normal data.
_MAD_SCALE = 0.6745

TOWER_LOAD_SQL = """
    WITH served AS (
        SELECT tower_id, count(*) AS event_count, count(DISTINCT subscriber_id) AS subscriber_count
        FROM gold_events
        GROUP BY tower_id
    ), network AS (
        SELECT window_start, sum(event_count) AS network_count
        FROM gold_time_kpi
        GROUP BY window_start
    ), minutes AS (
        SELECT tower_id,
               count(*) AS active_minutes,
               max(avg_latency_ms) AS worst_minute_latency_ms,
               max(event_count / network_count) AS top_load_share
        FROM gold_tower_kpi JOIN network USING (window_start)
        GROUP BY tower_id
    )
    SELECT * FROM served JOIN minutes USING (tower_id)
"""


def scorecard(events: DataFrame) -> DataFrame:
    """Return each tower's KPIs and its share of Poor events."""
    return aggregate_kpis(events, "tower_id", poor_share=POOR_SHARE)


def tower_load(spark: SparkSession) -> DataFrame:
    """Query the Gold views for each tower's usage and its peak per-minute latency and load share."""
    return spark.sql(TOWER_LOAD_SQL)


def abnormal_towers(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag high-latency outliers among towers with the same technology.

    The score is a robust z-score, from the median and the median absolute deviation of the towers'
    mean latencies, so the outliers themselves don't skew the baseline.
    """
    tower_kpis = checkpoint_df(
        aggregate_kpis(events, "tower_id", "technology", measures=["latency_ms"])
    )
    with_median = _with_median(tower_kpis, "avg_latency_ms", "median_latency_ms")
    with_mad = _with_median(
        with_median, "abs(avg_latency_ms - median_latency_ms)", "mad_ms"
    )
    z_score = f"try_divide({_MAD_SCALE} * (avg_latency_ms - median_latency_ms), mad_ms)"
    return with_mad.select(
        *tower_kpis.columns,
        "median_latency_ms",
        "mad_ms",
        *named_columns(
            score=z_score, is_abnormal=f"coalesce({z_score} > {threshold}, false)"
        ),
    )


def peak_slowdown(events: DataFrame) -> DataFrame:
    """Rank towers by their latency increase during peak hours. Ties share a rank."""
    period_kpis = aggregate_kpis(
        events, "tower_id", "is_peak_hour", measures=["latency_ms", "download_mb"]
    )
    metric_columns = {
        "count": "event_count",
        "latency_ms": "avg_latency_ms",
        "download_mb": "avg_download_mb",
    }
    pivot_exprs = {
        f"{period}_{metric}": f"max(if({condition}, {column}, NULL))"
        for metric, column in metric_columns.items()
        for period, condition in (
            ("peak", "is_peak_hour"),
            ("offpeak", "NOT is_peak_hour"),
        )
    }
    added_latency = "rint((peak_latency_ms - offpeak_latency_ms) * 100) / 100"
    tower_kpis = checkpoint_df(
        period_kpis.groupBy("tower_id")
        .agg(*named_columns(**pivot_exprs))
        .filter("peak_count > 0 AND offpeak_count > 0")
        .select("*", *named_columns(added_latency_ms=added_latency))
    )
    tie_counts = tower_kpis.groupBy("added_latency_ms").agg(
        *named_columns(tied="count(*)")
    )
    ranks = running_totals(
        tie_counts, [], [F.desc("added_latency_ms")], ["tied"]
    ).selectExpr("added_latency_ms", "tied_through - tied + 1 AS slowdown_rank")
    ranked = LookupTable(ranks, ["added_latency_ms"]).attach(tower_kpis)
    return ranked.select(*tower_kpis.columns, "slowdown_rank")


def worst_by_province(
    events: DataFrame, places: int = 3, min_events: int = 10
) -> DataFrame:
    """Return the top ``places`` towers by share of Poor events for each province and week."""
    weekly_stats = (
        events.groupBy(
            *named_columns(week_start=start_of_week(utc_date("timestamp"))),
            "province",
            "tower_id",
        )
        .agg(*named_columns(event_count="count(*)", poor_share=POOR_SHARE))
        .filter(f"event_count >= {min_events}")
    )
    worst_first = [F.desc("poor_share"), F.desc("event_count"), "tower_id"]
    return top_n(weekly_stats, ["week_start", "province"], worst_first, places).select(
        "week_start", "province", "place", "tower_id", "event_count", "poor_share"
    )


def _with_median(towers: DataFrame, value_expr: str, output_column: str) -> DataFrame:
    """Add the per-technology median of ``value_expr`` as ``output_column``.

    Spark's median stores a count per distinct value. That is cheap here, because means rounded to
    two decimals have low cardinality.
    """
    medians = towers.groupBy("technology").agg(
        *named_columns(**{output_column: f"median({value_expr})"})
    )
    return towers.join(medians, "technology")
