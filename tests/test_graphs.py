"""Tests for graph algorithms against dense linear algebra and graph traversal references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mastwatch.operators.graph import Links, connected_components, solve_fixed_point
from mastwatch.reports.zones import handover_zones
from tests.builders import make_enriched_df, make_event_row
from tests.checks import group_records, rows, parametrize_jobs, run_reference_sql


def find_reachable_nodes(start, neighbours: dict, allowed: set) -> set:
    visited, frontier = {start}, [start]
    while frontier:
        unvisited = (neighbours[frontier.pop()] & allowed) - visited
        visited |= unvisited
        frontier += unvisited
    return visited


@parametrize_jobs("tower_importance")
def test_importance_matches_pagerank(result, data_dir):
    towers = sorted(
        {event["tower_id"] for event in run_reference_sql("valid_events", data_dir)}
    )
    result = sorted(result, key=lambda row: row["tower_id"])
    assert [row["tower_id"] for row in result] == towers
    if not towers:
        return
    num_towers = len(towers)
    weights = np.zeros((num_towers, num_towers))
    for edge in run_reference_sql("handover_matrix", data_dir):
        endpoints = towers.index(edge["from_tower_id"]), towers.index(
            edge["to_tower_id"]
        )
        weights[endpoints] = edge["handover_count"]
    assert [row["incoming_handovers"] for row in result] == weights.sum(axis=0).tolist()
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / num_towers
    )
    pagerank = np.linalg.matrix_power(transition_matrix, 512)[0]
    assert [row["importance"] for row in result] == pytest.approx(pagerank, rel=1e-8)


def test_fixed_point_on_directed_chain(spark):
    num_nodes = 25
    ones = spark.range(num_nodes).selectExpr("id AS node", "1D AS value")
    chain = spark.range(num_nodes - 1).selectExpr(
        "id AS source", "id + 1 AS target", "0.5D AS weight"
    )
    with Links(chain, ones) as links:
        solution = dict(
            solve_fixed_point(ones, links.push, 1e-9, sure_rate=0.5).collect()
        )
    assert solution == pytest.approx(
        {node: 2 - 0.5**node for node in range(num_nodes)}, rel=1e-8
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    node_ids = list(range(400))
    random.Random(0).shuffle(node_ids)
    chain = node_ids[:200]
    star = node_ids[200:399]
    isolated = node_ids[399:]
    pairs = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    nodes = spark.range(400).toDF("node")
    edges = spark.createDataFrame(pairs, "node long, other long")
    assignments = rows(connected_components(nodes, edges))
    components = [
        sorted(row["node"] for row in group)
        for group in group_records(assignments, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, (chain, star, isolated)))


@parametrize_jobs("handover_zones", on=("sample", "large", "awkward", "empty"))
def test_zones_are_connected_and_balanced_with_mostly_internal_handovers(
    result, data_dir, data_set
):
    loads = Counter(
        event["tower_id"] for event in run_reference_sql("valid_events", data_dir)
    )
    assert sorted((row["tower_id"], row["event_count"]) for row in result) == sorted(
        loads.items()
    )
    zone_by_tower = {row["tower_id"]: row["zone_id"] for row in result}
    neighbours = defaultdict(set)
    handovers = Counter()
    for edge in run_reference_sql("handover_matrix", data_dir):
        src = edge["from_tower_id"]
        dst = edge["to_tower_id"]
        neighbours[src].add(dst)
        neighbours[dst].add(src)
        handovers[
            "inside" if zone_by_tower[src] == zone_by_tower[dst] else "across"
        ] += edge["handover_count"]
    assert sum(row["internal_handovers"] for row in result) == 2 * handovers["inside"]
    assert sum(row["border_handovers"] for row in result) == 2 * handovers["across"]

    zone_loads = []
    for (zone,), members in group_records(result, "zone_id").items():
        towers = {row["tower_id"] for row in members}
        zone_load = sum(loads[tower] for tower in towers)
        assert find_reachable_nodes(zone, neighbours, towers) == towers
        assert {(r["zone_towers"], r["zone_events"]) for r in members} == {
            (len(towers), zone_load)
        }
        zone_loads += [zone_load] * bool(neighbours[zone])
    if data_set in ("sample", "large"):
        assert len(zone_loads) >= 4
        assert max(zone_loads) <= 1.5 * np.mean(zone_loads)
        assert min(zone_loads) >= 0.5 * np.mean(zone_loads)
        assert handovers["across"] <= 0.4 * handovers.total()


def test_zones_match_sparsely_linked_districts(spark):
    districts = [[f"{prefix}{n}" for n in range(4)] for prefix in "ABC"]
    routes = [*(district * 10 for district in districts), ["A0", "B0", "C0"]]
    events = [
        make_event_row(60 * step, subscriber_id=f"S{route_index}", tower_id=tower)
        for route_index, route in enumerate(routes)
        for step, tower in enumerate(route)
    ]
    zones = group_records(
        rows(handover_zones(make_enriched_df(spark, events), zone_count=3)), "zone_id"
    )
    assert (
        sorted(sorted(row["tower_id"] for row in zone) for zone in zones.values())
        == districts
    )
