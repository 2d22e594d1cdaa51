"""Root cause analysis: attribute a rise in poor service to a few traffic segments."""

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import rollup_sum_exprs
from mastwatch.functions.features import IS_POOR
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.periods import split_holdout
from mastwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING
from mastwatch.session import from_records, checkpoint_df, materialize_as_parquet

DIMENSIONS = ("province", "technology", "tower_id", "handset_model", "hour")
UNKNOWN_HANDSET = "(unknown)"

_COUNT_COLUMNS = ("baseline_count", "baseline_poor", "recent_count", "recent_poor")
_PARENT_COLUMNS = ("parent_count", "parent_poor")
_EXCESS_POOR_SQL = "recent_poor - recent_count * try_divide(usual_poor, usual_count)"
_NEW_SEGMENT_GROWTH_FACTOR = 10
_SIGNIFICANCE_LEVEL = 0.05
_MIN_POOR_EVENTS = 5
_CAUSE_SCHEMA = {
    "cause_rank": LONG,
    **{name: LONG if name == "hour" else STRING for name in DIMENSIONS},
    **dict.fromkeys((*_COUNT_COLUMNS, "usual_count", "usual_poor"), LONG),
    "is_new": BOOLEAN,
    "evidence": DOUBLE,
}


def find_root_causes(
    events: DataFrame, subscribers: DataFrame, recent_days: int = 7
) -> DataFrame:
    """Run :func:`find_degraded_segments` on the latest publish dates against all earlier ones."""
    return find_degraded_segments(*split_holdout(events, days=recent_days), subscribers)


def find_degraded_segments(
    baseline: DataFrame,
    recent: DataFrame,
    subscribers: DataFrame,
    max_causes: int = 5,
    max_dimensions: int = 3,
) -> DataFrame:
    """Return the segments whose share of Poor events rose most significantly from the baseline.

    A segment constrains up to ``max_dimensions`` dimensions; null is a wildcard. The search is
    greedy: each iteration selects the segment with the strongest evidence and excludes its events,
    so no event is attributed twice. The significance threshold is corrected for multiple
    comparisons, so a stable network returns no rows. A uniform, network-wide increase returns a
    row whose dimensions are all null.

    A segment flagged ``is_new`` has little or no history, such as a new handset or tower. It
    inherits ``baseline_poor_share`` from its worst parent segment. ``excess_poor`` is the number of
    recent Poor events above what the baseline share predicts, and ``added_poor_share`` is their
    contribution to the recent network-wide share.
    """
    base_counts = materialize_as_parquet(
        _count_by_dimensions(baseline, recent, subscribers)
    )
    segments = checkpoint_df(
        _with_parent_baselines(
            checkpoint_df(
                _filter_candidates(_aggregate_segments(base_counts, max_dimensions))
            )
        )
    )
    evidence_threshold = 2 * math.log(max(1, segments.count()) / _SIGNIFICANCE_LEVEL)
    network_totals = base_counts.agg(
        *named_columns(**rollup_sum_exprs(*_COUNT_COLUMNS))
    )

    causes = []
    while len(causes) < max_causes and (
        top_segment := _find_top_segment(segments, evidence_threshold)
    ):
        causes.append({"cause_rank": len(causes) + 1, **top_segment.asDict()})
        negated_counts = base_counts.filter(_segment_predicate(top_segment)).selectExpr(
            *DIMENSIONS, *_negate_columns(_COUNT_COLUMNS)
        )
        base_counts = base_counts.filter(~_segment_predicate(top_segment))
        combined = segments.unionByName(
            _aggregate_segments(negated_counts, max_dimensions),
            allowMissingColumns=True,
        )
        remaining = combined.groupBy(*DIMENSIONS).agg(
            *named_columns(**rollup_sum_exprs(*_COUNT_COLUMNS, *_PARENT_COLUMNS))
        )
        segments = checkpoint_df(_filter_candidates(remaining))

    poor_share_delta = "try_divide(recent_poor, recent_count) - try_divide(baseline_poor, baseline_count)"
    return from_records(recent.sparkSession, causes, _CAUSE_SCHEMA).select(
        "cause_rank",
        *DIMENSIONS,
        "is_new",
        "baseline_count",
        "recent_count",
        *named_columns(
            baseline_poor_share="usual_poor / usual_count",
            recent_poor_share="recent_poor / recent_count",
            excess_poor=_EXCESS_POOR_SQL,
        ),
        (
            F.expr(_EXCESS_POOR_SQL) / network_totals.select("recent_count").scalar()
        ).alias("added_poor_share"),
        network_totals.selectExpr(poor_share_delta).scalar().alias("network_rise"),
        "evidence",
    )


def _count_by_dimensions(
    baseline: DataFrame, recent: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Count total and Poor events in each period, grouped by all dimensions."""
    events = baseline.withColumn("is_recent", F.lit(False))
    return (
        LookupTable(
            subscribers.select("subscriber_id", "handset_model"), ["subscriber_id"]
        )
        .attach(events.unionByName(recent.withColumn("is_recent", F.lit(True))), "left")
        .fillna({"handset_model": UNKNOWN_HANDSET})
        .select(*DIMENSIONS, "is_recent", *named_columns(is_poor=IS_POOR))
        .groupBy(*DIMENSIONS)
        .agg(
            *named_columns(
                baseline_count="count_if(NOT is_recent)",
                baseline_poor="count_if(NOT is_recent AND is_poor)",
                recent_count="count_if(is_recent)",
                recent_poor="count_if(is_recent AND is_poor)",
            )
        )
    )


def _aggregate_segments(base_counts: DataFrame, max_dimensions: int) -> DataFrame:
    """Roll up the counts for every segment.

    A tower determines its province, so tower segments omit it and add at most one other dimension.
    """
    non_tower_dims = [name for name in DIMENSIONS if name != "tower_id"]
    non_tower_grouping_sets = [
        list(dims)
        for n in range(max_dimensions + 1)
        for dims in combinations(non_tower_dims, n)
    ]
    detail_dims = [
        name for name in non_tower_dims if name != "province" and max_dimensions > 1
    ]
    tower_grouping_sets = [["tower_id"], *(["tower_id", name] for name in detail_dims)]
    sum_exprs = named_columns(**rollup_sum_exprs(*_COUNT_COLUMNS))
    across_towers = (
        base_counts.groupBy(*non_tower_dims)
        .agg(*sum_exprs)
        .groupingSets(non_tower_grouping_sets, *non_tower_dims)
        .agg(*sum_exprs)
    )
    per_tower = base_counts.groupingSets(
        tower_grouping_sets, "tower_id", *detail_dims
    ).agg(*sum_exprs)
    combined = per_tower.unionByName(across_towers, allowMissingColumns=True)
    return combined.select(*DIMENSIONS, *_COUNT_COLUMNS)


def _filter_candidates(segments: DataFrame) -> DataFrame:
    return segments.filter(f"recent_poor >= {_MIN_POOR_EVENTS}")


def _with_parent_baselines(segments: DataFrame) -> DataFrame:
    """Join each new segment to the baseline counts of its worst parent that is not itself new.

    A segment is new if its share of traffic has grown more than tenfold. Its parents are the
    segments with one fewer constrained dimension, plus the whole network.
    """

    def segment_key_sql(*wildcard_dims: str) -> str:
        fields = (
            f"if({name in wildcard_dims}, NULL, {name}) AS {name}"
            for name in DIMENSIONS
        )
        return f"struct({', '.join(fields)})"

    network_growth = segments.selectExpr(
        "try_divide(max(recent_count), max(baseline_count))"
    )
    expected_count = F.col("baseline_count") * network_growth.scalar()
    is_new = F.col("recent_count") > _NEW_SEGMENT_GROWTH_FACTOR * expected_count
    parent_keys = f"explode(array({', '.join([*map(segment_key_sql, DIMENSIONS), segment_key_sql(*DIMENSIONS)])}))"
    baseline_stats = (
        "struct(baseline_poor / baseline_count, baseline_count, baseline_poor)"
    )
    worst_parent_exprs = {
        f"parent_{name}": f"max(history).baseline_{name}" for name in ("count", "poor")
    }
    parent_baselines = (
        segments.filter(is_new)
        .select(*named_columns(segment=segment_key_sql(), parent=parent_keys))
        .join(
            segments.filter(~is_new).select(
                *named_columns(parent=segment_key_sql(), history=baseline_stats)
            ),
            "parent",
        )
        .groupBy("segment")
        .agg(*named_columns(**worst_parent_exprs))
    )
    return segments.join(
        parent_baselines, F.expr(f"segment = {segment_key_sql()}"), "left"
    ).drop("segment")


def _find_top_segment(segments: DataFrame, evidence_threshold: float) -> Row | None:
    """Return the top degraded segment by log-likelihood ratio, with a penalty per dimension."""

    def log_likelihood_sql(poor: str, total: str) -> str:
        outcome_counts = (f"({poor})", f"({total} - ({poor}))")
        return " + ".join(
            f"coalesce({n} * ln(try_divide({n}, {total})), 0)" for n in outcome_counts
        )

    separate_loglik = f"{log_likelihood_sql('usual_poor', 'usual_count')} + {log_likelihood_sql('recent_poor', 'recent_count')}"
    pooled_loglik = log_likelihood_sql(
        "usual_poor + recent_poor", "usual_count + recent_count"
    )
    dimension_count = " + ".join(f"int({name} IS NOT NULL)" for name in DIMENSIONS)
    baseline_exprs = {
        f"usual_{n}": f"coalesce(parent_{n}, baseline_{n})" for n in ("count", "poor")
    }
    return (
        segments.select(
            "*", *named_columns(**baseline_exprs, is_new="parent_count IS NOT NULL")
        )
        .select(
            "*", *named_columns(evidence=f"2 * ({separate_loglik} - ({pooled_loglik}))")
        )
        .filter(f"{_EXCESS_POOR_SQL} > 0 AND evidence > {evidence_threshold}")
        .orderBy(
            F.expr(f"{evidence_threshold / 2} * ({dimension_count}) - evidence"),
            *DIMENSIONS,
        )
        .first()
    )


def _segment_predicate(segment: Row) -> Column:
    constrained_dims = [name for name in DIMENSIONS if segment[name] is not None]
    return reduce(
        and_, [F.col(name) == segment[name] for name in constrained_dims], F.lit(True)
    )


def _negate_columns(columns: tuple[str, ...]) -> list[str]:
    return [f"-{name} AS {name}" for name in columns]
