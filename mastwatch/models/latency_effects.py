"""Decompose latency into tower effects and subscriber effects."""

from pyspark.sql import DataFrame

from mastwatch.functions import named_columns
from mastwatch.operators.graph import VECTOR_COLUMNS, Links, solve_fixed_point
from mastwatch.operators.joins import LookupTable
from mastwatch.session import checkpoint_df


def estimate_adjusted_latency(
    events: DataFrame, penalty: float = 10, tolerance: float = 1e-10
) -> DataFrame:
    """Estimate each tower's latency for an average subscriber using two-way ridge regression.

    The model is ``latency = mean + tower effect + subscriber effect``. Eliminating the subscriber
    effects leaves one equation per tower; each iteration propagates values from towers to
    subscribers and back. Scaling every effect by ``sqrt(events + penalty)`` makes that operator
    symmetric, so it converges in few iterations. Events are scanned once and aggregated per
    tower-subscriber pair.
    """
    pair_totals = checkpoint_df(
        events.groupBy("tower_id", "subscriber_id").agg(
            *named_columns(events="count(*)", latency="sum(latency_ms)")
        )
    )
    global_mean = pair_totals.selectExpr(
        "coalesce(sum(latency) / sum(events), 0)"
    ).first()[0]
    scale = f"sqrt(sum(events) + {penalty})"
    scaled_residual = f"sum(latency - events * {global_mean:.17e}) / {scale}"
    towers = LookupTable(
        pair_totals.groupBy("tower_id").agg(
            *named_columns(
                event_count="sum(events)",
                mean_latency_ms="sum(latency) / sum(events)",
                tower_scale=scale,
                tower_pull=scaled_residual,
            )
        ),
        ["tower_id"],
    )
    subscribers = LookupTable(
        pair_totals.groupBy("subscriber_id").agg(
            *named_columns(subscriber_scale=scale, subscriber_pull=scaled_residual)
        ),
        ["subscriber_id"],
    )
    edges = subscribers.attach(towers.attach(pair_totals)).selectExpr(
        "tower_id", "subscriber_id", "events / tower_scale / subscriber_scale"
    )
    tower_rhs = towers.rows.select("tower_id", "tower_pull").toDF(*VECTOR_COLUMNS)
    subscriber_rhs = subscribers.rows.select("subscriber_id", "subscriber_pull").toDF(
        *VECTOR_COLUMNS
    )

    with (
        Links(edges.toDF("source", "target", "weight"), tower_rhs) as to_subscribers,
        Links(
            edges.toDF("target", "source", "weight"), subscriber_rhs, tower_rhs
        ) as to_towers,
    ):
        reduced_rhs = (
            tower_rhs.union(to_towers.push(subscriber_rhs).selectExpr("node", "-value"))
            .groupBy("node")
            .agg(*named_columns(value="sum(value)"))
        )
        effects = solve_fixed_point(
            reduced_rhs,
            lambda vector: to_towers.push(to_subscribers.push(vector)),
            tolerance,
        )
    return towers.rows.join(
        effects.withColumnRenamed("node", "tower_id"), "tower_id"
    ).selectExpr(
        "tower_id",
        "event_count",
        "mean_latency_ms",
        f"{global_mean:.17e} + value / tower_scale AS adjusted_latency_ms",
    )
