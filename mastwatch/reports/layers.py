"""Row counts and reconciliation reports for the lake layers, run once the streaming job has caught up."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.config import MINUTE_WINDOWS, WindowConfig
from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import rollup_sum_exprs
from mastwatch.functions.clocks import period_start
from mastwatch.operators.events import filter_valid
from mastwatch.operators.ingest import parse
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.kpi import window_close_time
from mastwatch.operators.ordering import running_totals
from mastwatch.session import checkpoint_df, materialize_as_parquet
from mastwatch.sinks.lake import KPI_LAYERS, LAYERS, Lake

GOLD_TOTALS_SQL = """
    SELECT 'gold_events' AS layer, count(*) AS row_count, count(*) AS event_count,
           count(DISTINCT tower_id) AS tower_count
    FROM gold_events
    UNION ALL
    SELECT 'gold_tower_kpi', count(*), coalesce(sum(event_count), 0), count(DISTINCT tower_id)
    FROM gold_tower_kpi
    UNION ALL
    SELECT 'gold_time_kpi', count(*), coalesce(sum(event_count), 0), NULL
    FROM gold_time_kpi
"""


def layer_totals(lake: Lake, *keys: str, count_towers: bool = False) -> DataFrame:
    """Count stored rows and the events they represent, grouped by layer and ``keys``."""
    layer_dfs = []
    for layer in LAYERS:
        event_count_expr = (
            "coalesce(sum(event_count), 0)" if layer in KPI_LAYERS else "count(*)"
        )
        count_exprs = {"row_count": "count(*)", "event_count": event_count_expr}
        if count_towers:
            has_tower_id = "tower_id" in lake[layer].columns
            count_exprs["tower_count"] = (
                "count(DISTINCT tower_id)" if has_tower_id else "bigint(NULL)"
            )
        layer_counts = (
            lake[layer].scan().groupBy(*keys).agg(*named_columns(**count_exprs))
        )
        layer_dfs.append(layer_counts.selectExpr(f"'{layer}' AS layer", "*"))
    return reduce(DataFrame.union, layer_dfs)


def delivery_batches(lake: Lake, windows: WindowConfig = MINUTE_WINDOWS) -> DataFrame:
    """Return each Bronze delivery's micro-batch number and the event count of its tower KPI row.

    Batch numbers start at 1. Bronze preserves batch boundaries only until it is compacted.
    """
    bronze = lake["bronze"].scan(with_batch=True)
    batches = running_totals(
        bronze.selectExpr("batch", "1 AS n").distinct(), [], ["batch"], ["n"]
    )
    batch_lookup = LookupTable(
        batches.selectExpr("batch", "n_through AS batch_no"), ["batch"]
    )

    join_keys = ["tower_id", "window_start"]
    window_start = period_start("publish_ts", windows.seconds)
    events = filter_valid(parse(bronze)).select(
        "delivery_id", "tower_id", *named_columns(window_start=window_start)
    )
    kpis = LookupTable(
        lake["gold_tower_kpi"]
        .read()
        .select(*join_keys, *named_columns(kpi_count="event_count")),
        join_keys,
    )
    deliveries = batch_lookup.attach(bronze).join(
        kpis.attach(materialize_as_parquet(events)), "delivery_id", "left"
    )
    return deliveries.select("delivery_id", "publish_ts", "batch_no", "kpi_count")


def reconcile_deliveries(lake: Lake) -> DataFrame:
    """Report, per publish date, whether each Bronze delivery is in Silver or quarantine exactly once.

    Deliveries are matched by ID, so a missing delivery and a duplicate don't cancel out.
    """
    layers = ("bronze", "silver", "quarantine")
    count_exprs = {f"{layer}_count": f"count_if(layer = '{layer}')" for layer in layers}
    layer_dfs = [
        lake[layer]
        .scan()
        .selectExpr("publish_date", "delivery_id", f"'{layer}' AS layer")
        for layer in layers
    ]
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("publish_date", "delivery_id")
        .agg(*named_columns(**count_exprs))
        .select(
            "*",
            *named_columns(surplus="silver_count + quarantine_count - bronze_count"),
        )
        .groupBy("publish_date")
        .agg(
            *named_columns(
                **rollup_sum_exprs(*count_exprs),
                missing_count="sum(greatest(-surplus, 0))",
                surplus_count="sum(greatest(surplus, 0))",
            )
        )
    )


def late_events(lake: Lake) -> DataFrame:
    """Read the events dropped from the KPIs, stored by a streaming job with the ``late_events`` layer."""
    return lake["late_events"].read()


def late_data_report(lake: Lake, windows: WindowConfig = MINUTE_WINDOWS) -> DataFrame:
    """Count stored events, :func:`late_events` and events included in the KPIs, per window.

    ``kpi_count`` is null until the window closes; then ``kpi_count + late_count`` must equal ``stored_count``.
    """
    window_cols = named_columns(
        window_start=period_start(windows.clock, windows.seconds)
    )
    stored_counts = checkpoint_df(
        lake["gold_events"]
        .read()
        .groupBy(*window_cols, *named_columns(closes_at=window_close_time(windows)))
        .agg(*named_columns(stored_count="count(*)", newest=f"max({windows.clock})"))
    )
    late_counts = (
        late_events(lake)
        .groupBy(*window_cols)
        .agg(*named_columns(late_count="count(*)"))
    )
    kpis = lake["gold_tower_kpi"].read()
    kpi_counts = kpis.groupBy("window_start").agg(
        *named_columns(kpi_count="sum(event_count)")
    )
    is_closed = F.col("closes_at") <= stored_counts.agg(F.max("newest")).scalar()
    return (
        stored_counts.join(late_counts, "window_start", "left")
        .join(kpi_counts, "window_start", "left")
        .withColumn("kpi_count", F.coalesce("kpi_count", F.when(is_closed, 0)))
        .fillna({"late_count": 0})
        .select("window_start", "stored_count", "late_count", "kpi_count")
    )
