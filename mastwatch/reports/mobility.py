"""Subscriber handovers between towers, and analysis of the resulting handover graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.functions.aggregates import HEALTH_MEASURES, IS_DEGRADED
from mastwatch.operators.events import deduplicate_messages
from mastwatch.operators.graph import Links, connected_components, solve_fixed_point
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.kpi import aggregate_kpis
from mastwatch.operators.ordering import with_lead_values
from mastwatch.session import checkpoint_df


def handovers(
    events: DataFrame, max_gap_seconds: int = 10 * clocks.MINUTE
) -> DataFrame:
    """Return each pair of a subscriber's consecutive events on different towers within ``max_gap_seconds``."""
    readings = deduplicate_messages(
        events, "subscriber_id", "timestamp", "tower_id", "signal_strength_dbm"
    ).selectExpr(
        "subscriber_id",
        "message_id",
        "struct(timestamp, tower_id, signal_strength_dbm) AS here",
    )
    readings_with_leads = with_lead_values(
        readings,
        ["subscriber_id"],
        ["here.timestamp", "message_id"],
        "here",
        ["there", "beyond"],
    )

    def is_handover(from_col: str, to_col: str) -> str:
        deadline = clocks.add_seconds(f"{from_col}.timestamp", max_gap_seconds)
        return f"{to_col}.tower_id != {from_col}.tower_id AND {to_col}.timestamp <= {deadline}"

    return readings_with_leads.filter(is_handover("here", "there")).select(
        "subscriber_id",
        *named_columns(
            from_tower_id="here.tower_id",
            to_tower_id="there.tower_id",
            signal_before_dbm="here.signal_strength_dbm",
            signal_after_dbm="there.signal_strength_dbm",
            bounces=f"beyond.tower_id <=> here.tower_id AND {is_handover('there', 'beyond')}",
        ),
    )


def handover_matrix(events: DataFrame) -> DataFrame:
    """Count handovers, distinct subscribers and ping-pong handovers per ordered pair of towers."""
    return (
        handovers(events)
        .groupBy("from_tower_id", "to_tower_id")
        .agg(
            *named_columns(
                handover_count="count(*)",
                subscriber_count="count(DISTINCT subscriber_id)",
                bounce_count="count_if(bounces)",
                mean_signal_before_dbm="avg(signal_before_dbm)",
                mean_signal_after_dbm="avg(signal_after_dbm)",
            )
        )
    )


def neighbours(events: DataFrame) -> DataFrame:
    """Build a symmetric edge list of neighbouring towers, summing handovers in both directions."""
    symmetric_edges_expr = (
        "stack(2, from_tower_id, to_tower_id, to_tower_id, from_tower_id)"
    )
    return (
        handovers(events)
        .selectExpr(f"{symmetric_edges_expr} AS (tower_id, neighbour_id)")
        .groupBy("tower_id", "neighbour_id")
        .agg(*named_columns(handovers="count(*)"))
    )


def tower_importance(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each tower's PageRank in the handover graph, within a relative ``tolerance``.

    Dangling nodes redistribute rank uniformly, just as teleportation does, so it is enough to solve
    ``scores = 1 + damping * inflow(scores)`` and normalize the scores to sum to 1.
    """
    transitions = handovers(events).selectExpr(
        "from_tower_id AS source", "to_tower_id AS target"
    )
    edges = checkpoint_df(
        transitions.groupBy("source", "target").agg(
            *named_columns(handovers="count(*)")
        )
    )
    towers = checkpoint_df(
        events.selectExpr("tower_id AS node", "0L AS handovers")
        .union(edges.select("target", "handovers"))
        .groupBy("node")
        .agg(*named_columns(incoming_handovers="sum(handovers)"))
    )
    outgoing_totals = LookupTable(
        edges.groupBy("source").agg(*named_columns(leaving="sum(handovers)")),
        ["source"],
    )
    weighted_edges = outgoing_totals.attach(edges).selectExpr(
        "*", f"{damping}D * handovers / leaving AS weight"
    )
    initial_scores = towers.selectExpr("node", "1D AS value")
    with Links(weighted_edges, initial_scores) as links:
        scores = solve_fixed_point(
            initial_scores, links.push, tolerance / 2, sure_rate=damping
        )
    return towers.join(scores, "node").select(
        F.col("node").alias("tower_id"),
        "incoming_handovers",
        (F.col("value") / scores.agg(F.sum("value")).scalar()).alias("importance"),
    )


def degraded_clusters(events: DataFrame) -> DataFrame:
    """Find the connected components of neighbouring degraded towers for each date.

    A large cluster suggests an area-wide fault; a single-tower cluster suggests a fault in that tower.
    """
    date_cols = named_columns(event_date=clocks.utc_date("timestamp"))
    degraded_towers = LookupTable(
        aggregate_kpis(events, *date_cols, "tower_id", measures=HEALTH_MEASURES)
        .filter(IS_DEGRADED)
        .groupBy("tower_id")
        .agg(*named_columns(dates="collect_list(event_date)")),
        ["tower_id"],
    )
    candidate_edges = degraded_towers.attach(
        neighbours(events).filter("tower_id < neighbour_id")
    ).selectExpr(
        "neighbour_id AS tower_id", "tower_id AS other_id", "dates AS other_dates"
    )
    edges = (
        degraded_towers.attach(candidate_edges)
        .selectExpr("*", "explode(array_intersect(dates, other_dates)) AS event_date")
        .selectExpr(
            "struct(event_date, tower_id) AS node",
            "struct(event_date, other_id AS tower_id) AS other",
        )
    )
    nodes = degraded_towers.rows.selectExpr(
        "explode(dates) AS event_date", "tower_id"
    ).selectExpr("*", "struct(event_date, tower_id) AS node")
    members = checkpoint_df(connected_components(nodes, edges))
    clusters = members.groupBy("component").agg(
        *named_columns(cluster_id="min(tower_id)", cluster_size="count(*)")
    )
    return (
        LookupTable(clusters, ["component"])
        .attach(members)
        .select("event_date", "tower_id", "cluster_id", "cluster_size")
    )
