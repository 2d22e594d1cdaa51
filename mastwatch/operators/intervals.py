"""Aggregate events over time intervals without a range join.

A range join duplicates each event for every interval that covers it, which is quadratic for a tower
with many events and many tickets. Instead, this module computes prefix sums once per key and
derives each interval's totals from the values at its two boundaries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.functions.clocks import HOUR, MICROS_PER_SECOND
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import running_totals, top_n
from mastwatch.session import checkpoint_df

_OPEN_END_MICROS = f"{2**63 - 1}L"
_HOUR_START = f"at - pmod(at, {HOUR * MICROS_PER_SECOND})"
_DENSE_HOUR_THRESHOLD = 256
# Use decimal prefix sums so that one very large reading doesn't cost later differences precision.
_SUM_TYPE = "DECIMAL(38, 12)"


def interval_totals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    sums: Mapping[str, str],
    distinct: str | None = None,
) -> DataFrame:
    """Add to each interval the sums over events with the same key and ``start <= timestamp < end``.

    ``intervals`` must not contain duplicate rows. A null ``end`` means the interval is open-ended,
    and a null key matches no events. ``sums`` maps output column names to SQL expressions over
    ``events``. If ``distinct`` is given, the exact count of its distinct non-null values is added
    as ``distinct_count``.
    """
    start = "unix_micros(start)"
    end = f"greatest({start}, coalesce(unix_micros(end), {_OPEN_END_MICROS}))"
    bounded_intervals = intervals.select(
        "*", *named_columns(start_at=start, end_at=end)
    )
    boundaries = bounded_intervals.filter(f"{key} IS NOT NULL").selectExpr(
        key, "explode(array(start_at, end_at)) at"
    )

    bucket_sums = (
        _snap_to_boundaries(events, boundaries.distinct(), key)
        .groupBy(key, "at", *named_columns(member=distinct or "string(NULL)"))
        .agg(
            *named_columns(
                **{name: f"sum(double({sql}))" for name, sql in sums.items()}
            )
        )
    )
    bucket_sums = checkpoint_df(bucket_sums) if distinct else bucket_sums
    increments = (
        bucket_sums.drop("member")
        .unionByName(boundaries.withColumn("edge", F.lit(1)), allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(
            *named_columns(edge="coalesce(max(edge), 0)"),
            *named_columns(
                **{
                    name: f"CAST(coalesce(sum({name}), 0) AS {_SUM_TYPE})"
                    for name in sums
                }
            ),
        )
    )
    prefix_sums = checkpoint_df(
        running_totals(increments, [key], ["at"], ["edge", *sums])
    )

    exclusive_sums_sql = ", ".join(
        f"{name}_through - {name} AS {name}" for name in sums
    )
    boundary_sums = prefix_sums.filter("edge = 1").selectExpr(
        key, "at", f"struct(edge_through AS no, {exclusive_sums_sql})"
    )
    for side in ("start", "end"):
        join_keys = [key, f"{side}_at"]
        bounded_intervals = bounded_intervals.join(
            boundary_sums.toDF(*join_keys, f"{side}_mark"), join_keys, "left"
        )
    total_exprs = {
        name: f"coalesce(double(end_mark.{name} - start_mark.{name}), 0)"
        for name in sums
    }
    if distinct:
        bounded_intervals = bounded_intervals.selectExpr(
            "*", "start_mark.no AS start_no", "end_mark.no AS end_no"
        )
        counts = _distinct_counts(
            bucket_sums,
            prefix_sums,
            bounded_intervals.select(key, "start_no", "end_no"),
            key,
        )
        bounded_intervals = bounded_intervals.join(
            counts, [key, "start_no", "end_no"], "left"
        )
        total_exprs["distinct_count"] = "coalesce(distinct_count, 0)"
    return bounded_intervals.select(*intervals.columns, *named_columns(**total_exprs))


def _snap_to_boundaries(
    events: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    """Round event times down to the nearest boundary or hour to enable map-side aggregation.

    Rounding never crosses a boundary, so each event stays in the same intervals. Events whose key
    has no interval are dropped. Times are not rounded in hours with too many boundaries to search.
    """
    hour_keys = [key, "hour_at"]
    capped_boundaries = top_n(
        boundaries.select("*", *named_columns(hour_at=_HOUR_START)),
        hour_keys,
        ["at"],
        _DENSE_HOUR_THRESHOLD,
    )
    hourly_lookup = LookupTable(
        capped_boundaries.groupBy(*hour_keys).agg(
            *named_columns(edges="collect_list(at)")
        ),
        hour_keys,
    )
    matched_events = LookupTable(
        hourly_lookup.rows.select(key).distinct(), [key]
    ).attach(events, "left_semi")
    events_with_hour = matched_events.selectExpr(
        "*", "unix_micros(timestamp) AS at", f"{_HOUR_START} AS hour_at"
    )
    snapped_time_sql = f"""CASE WHEN array_size(edges) = {_DENSE_HOUR_THRESHOLD} THEN at
        ELSE coalesce(array_max(filter(edges, edge -> edge <= at)), hour_at) END"""
    return hourly_lookup.attach(events_with_hour, "left").withColumn(
        "at", F.expr(snapped_time_sql)
    )


def _distinct_counts(
    bucket_sums: DataFrame, prefix_sums: DataFrame, ranges: DataFrame, key: str
) -> DataFrame:
    """Count the distinct ``member`` values between two numbered boundaries of a key.

    Boundaries split the timeline into segments. A value is counted at its first occurrence in a
    range, i.e. the one whose previous occurrence precedes the range. The distinct count is thus the
    number of occurrences with ``previous < start_no`` and ``segment < end_no``, minus those with
    ``segment < start_no``. Both terms are prefix queries on a 2D Fenwick (binary indexed) tree,
    which needs only an aggregation and an equi-join.
    """
    segments = prefix_sums.selectExpr(
        key, "at", "edge_through AS segment", "edge_total"
    )
    occurrences = (
        LookupTable(
            segments.filter("segment > 0 AND segment < edge_total"), [key, "at"]
        )
        .attach(bucket_sums.filter("member IS NOT NULL"))
        .select(key, "member", "segment", "edge_total")
        .distinct()
    )
    previous_segment = F.lag("segment", 1, 0).over(
        Window.partitionBy(key, "member").orderBy("segment")
    )
    fenwick_tree = (
        occurrences.withColumn("previous", previous_segment)
        .groupBy(key, "previous", "segment", "edge_total")
        .agg(*named_columns(visits="count(*)"))
        .withColumn("x", F.expr(_fenwick_update_nodes("previous", "edge_total")))
        .withColumn("y", F.expr(_fenwick_update_nodes("segment", "edge_total")))
        .groupBy(key, "x", "y")
        .agg(*named_columns(visits="sum(visits)"))
    )
    return (
        ranges.filter("start_no < end_no")
        .distinct()
        .selectExpr("*", "stack(2, end_no, 1, start_no, -1) AS (bound, sign)")
        .withColumn("x", F.expr(_fenwick_prefix_nodes("start_no")))
        .withColumn("y", F.expr(_fenwick_prefix_nodes("bound")))
        .join(fenwick_tree, [key, "x", "y"])
        .groupBy(key, "start_no", "end_no")
        .agg(*named_columns(distinct_count="sum(sign * visits)"))
    )


def _fenwick_update_nodes(position: str, size: str) -> str:
    """Return SQL that generates one row per Fenwick tree node covering ``position``.

    For any higher bound, exactly one of these nodes is also in ``_fenwick_prefix_nodes``.
    """
    unset_bits = (
        f"filter(sequence(0, length(bin({size})) - 1), b -> getbit({position}, b) = 0)"
    )
    return f"explode(transform({unset_bits}, b -> shiftleft(shiftright({position}, b) + 1, b)))"


def _fenwick_prefix_nodes(bound: str) -> str:
    """Return SQL that generates one row per Fenwick tree node in the prefix below ``bound``."""
    set_bits = (
        f"filter(sequence(0, length(bin({bound})) - 1), b -> getbit({bound}, b) = 1)"
    )
    return f"explode(transform({set_bits}, b -> shiftleft(shiftright({bound}, b), b)))"
