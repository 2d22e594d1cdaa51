"""Partition towers into connected operating zones with balanced load and few cross-zone handovers.

Clustering is agglomerative: every tower starts in its own zone, and in each pass zones merge into
the neighbour with which they share the most handovers relative to load. Only adjacent zones are
merged, so each zone stays connected.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import top_n
from mastwatch.reports.mobility import neighbours
from mastwatch.session import checkpoint_df, materialize_as_parquet

_MAX_LOAD_FACTOR = 1.25
_MIN_LOAD_FACTOR = 0.5
_MAX_MERGES_PER_PASS = 1000


def handover_zones(events: DataFrame, zone_count: int | None = None) -> DataFrame:
    """Return each tower's zone, the zone's size and load, and its internal and border handovers.

    ``zone_count`` is a target and defaults to the square root of the tower count. There are fewer
    zones if a single tower exceeds the target zone load, and more if some towers have no handovers.
    """
    towers = materialize_as_parquet(
        events.groupBy("tower_id").agg(
            *named_columns(event_count="count(*)", zone="tower_id")
        )
    )
    links = materialize_as_parquet(neighbours(events))
    tower_count, total_load, max_tower_load = towers.selectExpr(
        "count(*)", "coalesce(sum(event_count), 0)", "coalesce(max(event_count), 0)"
    ).first()
    target_load = max(
        total_load / (zone_count or max(1, math.isqrt(tower_count))), max_tower_load
    )

    # First merge zones up to the load limit, then merge any undersized zones into a neighbour.
    max_load = _MAX_LOAD_FACTOR * target_load
    towers = _merge_zones(towers, links, f"load + other_load <= {max_load}", max_load)
    towers = _merge_zones(
        towers, links, f"load < {_MIN_LOAD_FACTOR * target_load}", total_load
    )
    return _with_zone_stats(towers, links)


def _merge_zones(
    towers: DataFrame, links: DataFrame, merge_condition: str, max_load: float
) -> DataFrame:
    """Merge zones until no adjacent pair satisfies ``merge_condition``."""
    for seed in count():
        proposals = checkpoint_df(
            _propose_merges(
                _aggregate_zone_edges(towers, links).filter(merge_condition), seed
            )
        )
        if proposals.isEmpty():
            break
        with_targets = LookupTable(
            _select_merges(proposals, max_load), ["zone"]
        ).attach(towers, "left")
        towers = materialize_as_parquet(
            with_targets.withColumn("zone", F.coalesce("host", "zone")).drop("host")
        )
    return towers


def _join_link_endpoints(tower_attrs: DataFrame, links: DataFrame) -> DataFrame:
    """Join ``tower_attrs`` to both ends of each link, nesting the neighbour's under ``other``."""
    lookup = LookupTable(tower_attrs, ["tower_id"])
    reversed_links = lookup.attach(links).selectExpr(
        "neighbour_id AS tower_id",
        "handovers",
        f"struct({', '.join(tower_attrs.columns)}) AS other",
    )
    return lookup.attach(reversed_links)


def _aggregate_zone_edges(towers: DataFrame, links: DataFrame) -> DataFrame:
    zone_loads = towers.groupBy("zone").agg(*named_columns(load="sum(event_count)"))
    return (
        _join_link_endpoints(
            towers.join(zone_loads, "zone").select("tower_id", "zone", "load"), links
        )
        .filter("zone != other.zone")
        .groupBy(
            "zone", "load", *named_columns(host="other.zone", other_load="other.load")
        )
        .agg(*named_columns(handovers="sum(handovers)"))
    )


def _propose_merges(zone_edges: DataFrame, seed: int) -> DataFrame:
    """Return each zone's highest-affinity neighbour. Symmetric jitter breaks up long chains."""
    jitter = f"1 + 0.02 * xxhash64({seed}, least(zone, host), greatest(zone, host)) / {2**63}D"
    affinity = f"handovers / (double(load) * other_load) * ({jitter})"
    return (
        zone_edges.groupBy("zone", "load")
        .agg(
            *named_columns(
                best=f"max(struct({affinity} AS affinity, host, other_load))"
            )
        )
        .select("zone", "load", "best.*")
    )


def _select_merges(proposals: DataFrame, max_load: float) -> DataFrame:
    """Select the merges for one pass, each from a source ``zone`` into a target ``host``.

    No zone is both a source and a target, and no merge exceeds ``max_load``. In a mutual proposal,
    the zone with the greater ID is the source. Any other zone is a source only if no proposal
    targets it. Zones that a target can't accept yet are retried in the next pass.
    """
    reversed_proposals = proposals.selectExpr("host AS zone", "zone AS host")
    mutual_proposals = proposals.filter("zone > host").join(
        reversed_proposals, ["zone", "host"], "left_semi"
    )
    leaf_proposals = proposals.join(
        reversed_proposals.select("zone").distinct(), "zone", "left_anti"
    )
    excluded_targets = mutual_proposals.selectExpr("zone AS host")
    candidates = mutual_proposals.unionByName(leaf_proposals).join(
        excluded_targets, "host", "left_anti"
    )
    return (
        top_n(candidates, ["host"], [F.desc("affinity"), "zone"], _MAX_MERGES_PER_PASS)
        .selectExpr(
            "*",
            "other_load + sum(load) OVER (PARTITION BY host ORDER BY place) AS filled",
        )
        .filter(f"filled <= {max_load}")
        .select("zone", "host")
    )


def _with_zone_stats(towers: DataFrame, links: DataFrame) -> DataFrame:
    zone_stats = towers.groupBy("zone").agg(
        *named_columns(
            zone_id="min(tower_id)",
            zone_towers="count(*)",
            zone_events="sum(event_count)",
        )
    )
    handover_counts = (
        _join_link_endpoints(towers.select("tower_id", "zone"), links)
        .groupBy("tower_id")
        .agg(
            *named_columns(
                internal_handovers="sum(if(zone = other.zone, handovers, 0))",
                border_handovers="sum(if(zone = other.zone, 0, handovers))",
            )
        )
    )
    enriched_towers = LookupTable(zone_stats, ["zone"]).attach(towers).drop("zone")
    return enriched_towers.join(handover_counts, "tower_id", "left").fillna(0)
