"""Iterative graph algorithms that keep the graph in DataFrames throughout."""

from collections.abc import Callable
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.operators.joins import LookupTable, KeySalter, fits_broadcast
from mastwatch.session import checkpoint_df, materialize_as_parquet

VECTOR_COLUMNS = ("node", "value")

_STEPS_PER_CYCLE = 10
_TERM_COLUMNS = [f"term{n}" for n in range(_STEPS_PER_CYCLE + 1)]
_MAX_CYCLES = 500
_PASSES_BY_ID = 3


class Links:
    """A sparse matrix of ``source``, ``target`` and ``weight``, cached for repeated multiplication.

    Vectors have ``node`` and ``value`` columns and may only contain nodes from ``input_nodes`` or
    ``passthrough_nodes``. If they are small enough, they are broadcast and the links are
    partitioned by target; this avoids a shuffle, and skew is bounded because no target has more
    links than such a vector has rows. Otherwise the links are partitioned by source, with hot keys
    salted, and only the vectors are shuffled for the join.

    A vector's extra columns are preserved for ``passthrough_nodes`` (default: ``input_nodes``).
    """

    def __init__(
        self,
        links: DataFrame,
        input_nodes: DataFrame,
        passthrough_nodes: DataFrame | None = None,
    ):
        passthrough_nodes = (
            input_nodes if passthrough_nodes is None else passthrough_nodes
        )
        self_loops = passthrough_nodes.selectExpr(
            "node", "node AS target", "0D", "true"
        )
        links = links.selectExpr("source", "target", "weight", "false AS carries")
        links = checkpoint_df(links.union(self_loops))
        nodes = input_nodes.select("node").union(passthrough_nodes.select("node"))
        self._salting = None
        if fits_broadcast(nodes.withColumns(dict.fromkeys(_TERM_COLUMNS, F.lit(0.0)))):
            links = links.repartition("target")
        else:
            self._salting = KeySalter(links, ["source"])
            join_keys = self._salting.keys
            links = (
                self._salting.split(links)
                .repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
            )
        self._links = links.persist()
        self._links.write.format("noop").mode("overwrite").save()

    def __enter__(self) -> "Links":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def push(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by ``vector``, summing the weighted source values for each target."""
        source_values = vector.withColumnRenamed("node", "source")
        if self._salting is None:
            joined = self._links.join(F.broadcast(source_values), "source")
        else:
            joined = self._salting.join(self._links, source_values)
        passthrough_aggs = {
            name: f"sum(if(carries, {name}, 0))"
            for name in vector.drop(*VECTOR_COLUMNS).columns
        }
        return joined.groupBy(*named_columns(node="target")).agg(
            *named_columns(value="sum(weight * value)", **passthrough_aggs)
        )


def solve_fixed_point(
    constants: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    sure_rate: float = 1.0,
) -> DataFrame:
    """Solve ``x = constants + step(x)``, where ``step`` is a linear contraction.

    ``step`` must pass extra columns through, as :class:`Links` does. They store the results of
    earlier steps, so each cycle needs only one checkpoint.

    Stops when no residual exceeds ``tolerance`` times the largest absolute constant. Each cycle
    applies ``step`` several times and takes the linear combination that minimizes the residual
    (restarted GMRES), collecting only the inner products to the driver. ``sure_rate`` is the
    guaranteed contraction factor per step; if a cycle converges more slowly than that, the solver
    falls back to plain fixed-point iteration for the rest of the run.
    """
    state = checkpoint_df(constants).selectExpr(
        "node", "0D AS value", "value AS residual"
    )
    residual = _max_residual(state)
    threshold, use_gmres = tolerance * residual, True
    for _ in range(_MAX_CYCLES):
        if residual <= threshold:
            return state.select(*VECTOR_COLUMNS)
        krylov_vectors = materialize_as_parquet(_propagate_residuals(state, step))
        weights, residual_ratio = _solve_step_weights(_inner_products(krylov_vectors))
        use_gmres = use_gmres and residual_ratio <= sure_rate**_STEPS_PER_CYCLE
        if not use_gmres:
            weights = np.ones(_STEPS_PER_CYCLE)
        residual_weights = -np.diff([1, *weights, 0])
        state = krylov_vectors.selectExpr(
            "node",
            f"so_far + {_weighted_sum(weights, _TERM_COLUMNS[:-1])} AS value",
            f"{_weighted_sum(residual_weights, _TERM_COLUMNS)} AS residual",
        )
        residual = _max_residual(state)
    raise ArithmeticError(
        f"no convergence within {_MAX_CYCLES * _STEPS_PER_CYCLE} steps"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges (``node``, ``other``).

    Each iteration contracts every node into the lowest-ranked member of its neighbourhood. The
    first iterations rank by ID, which resolves stars and dense subgraphs immediately. Later ones
    rank by a reseeded hash, which removes a constant fraction of the nodes, so even a long chain
    takes only O(log n) iterations.
    """
    members = nodes.withColumnRenamed("node", "member").withColumn(
        "node", F.col("member")
    )
    edges = edges.select("node", "other").union(edges.select("other", "node"))
    for iteration in count():
        edges = materialize_as_parquet(edges.filter("node != other").distinct())
        if edges.isEmpty():
            break
        rank_template = (
            "0" if iteration < _PASSES_BY_ID else f"xxhash64({iteration}, {{}})"
        )
        ranked_endpoints = [
            f"struct({rank_template.format(endpoint)} AS rank, {endpoint} AS id)"
            for endpoint in edges.columns
        ]
        leader_expr = f"min(least({', '.join(ranked_endpoints)})).id"
        leaders = LookupTable(
            edges.groupBy("node").agg(*named_columns(leader=leader_expr)), ["node"]
        )
        partly_relabelled = leaders.attach(edges).selectExpr(
            "other AS node", "leader AS other"
        )
        edges = leaders.attach(partly_relabelled).selectExpr("leader AS node", "other")
        members = leaders.attach(
            checkpoint_df(members) if iteration else members, "left"
        )
        members = members.withColumn("node", F.coalesce("leader", "node")).drop(
            "leader"
        )
    return members.withColumnRenamed("node", "component").withColumnRenamed(
        "member", "node"
    )


def _max_residual(state: DataFrame) -> float:
    return state.selectExpr("coalesce(max(abs(residual)), 0)").first()[0]


def _propagate_residuals(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node's current estimate (``so_far``) and its residual after 0, 1, 2, ... steps."""
    vector = state.selectExpr("node", "residual AS value", "value AS so_far")
    for column in _TERM_COLUMNS[:-1]:
        vector = step(vector.withColumn(column, F.col("value")))
    return vector.withColumnRenamed("value", _TERM_COLUMNS[-1])


def _inner_products(krylov_vectors: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the Krylov vectors.

    Uses a separate pass because an ``Observation`` makes later MLlib jobs in the session fail.
    """
    column_pairs = combinations_with_replacement(_TERM_COLUMNS, 2)
    upper = np.zeros((len(_TERM_COLUMNS), len(_TERM_COLUMNS)))
    upper[np.triu_indices(len(_TERM_COLUMNS))] = krylov_vectors.selectExpr(
        *[f"sum({left} * {right})" for left, right in column_pairs]
    ).first()
    return upper + np.triu(upper, 1).T


def _solve_step_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step weights that minimize the residual, and the new-to-old residual norm ratio."""
    diff_matrix = -np.diff(np.eye(len(gram)))
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    rhs = diff_matrix.T @ gram[0]
    scale = np.sqrt(np.diag(normal_matrix).clip(min=1e-30 * gram[0, 0]))
    scaled_weights = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-13
    )[0]
    weights = scaled_weights / scale
    return weights, np.sqrt(max(0, 1 - weights @ rhs / gram[0, 0]))


def _weighted_sum(weights: np.ndarray, columns: list[str]) -> str:
    return " + ".join(
        f"{w:.17e} * {column}" for w, column in zip(weights, columns, strict=True)
    )
