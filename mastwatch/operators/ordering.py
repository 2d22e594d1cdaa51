"""Ranks, running totals and exact quantiles for groups that may be too large for one task.

A standard window function processes each group in a single task. This module first range-partitions
rows by sort order into ranges of similar size, so that a large group spans many partitions. Windows
then run within each range, and only one summary row per range and group is propagated between them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.functions.numeric import ceil_div
from mastwatch.session import checkpoint_df

SortOrder = Sequence[str | Column]

_RANGE_ID_COLUMN = "_slice"


def top_n(df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000 Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(f"place <= {n}")
    return top_rows.withColumn("place", F.expr("bigint(place)"))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<value>_through`` and the group total ``<value>_total``.

    ``order_by`` must be unique within each group, and keys and values must be non-null.
    """
    partitioned = _assign_range_ids(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*keys, _RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = (
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            *keys,
            _RANGE_ID_COLUMN,
            *[
                F.sum(column).over(preceding_ranges).alias(f"{column}_through")
                for column in value_cols
            ],
            *[
                F.sum(column).over(group_window).alias(f"{column}_total")
                for column in value_cols
            ],
        )
    )
    running_sums = {
        f"{column}_through": F.sum(column).over(running_window)
        + F.zeroifnull(f"{column}_through")
        for column in value_cols
    }
    partitioner = _make_range_partitioner(partitioned)
    return (
        partitioner(partitioned)
        .join(partitioner(range_offsets), [*keys, _RANGE_ID_COLUMN], "left")
        .withColumns(running_sums)
    )


def with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the leads of ``value_col`` within each group, at offsets 1, 2, ..., as ``output_cols``.

    Each range is padded with the first few rows of the following ranges. These overlap rows are
    dropped once the leads have been computed.
    """
    max_offset = len(output_cols)
    partitioned = _assign_range_ids(df, keys, order_by)
    overlap_rows = (
        top_n(partitioned, [_RANGE_ID_COLUMN], [*keys, *order_by], max_offset)
        .withColumn(
            _RANGE_ID_COLUMN,
            F.expr(
                f"explode(sequence({_RANGE_ID_COLUMN} - {max_offset}, {_RANGE_ID_COLUMN} - 1))"
            ),
        )
        .withColumnRenamed("place", "_borrowed")
    )
    lead_window = Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(*order_by)
    return (
        partitioned.unionByName(overlap_rows, allowMissingColumns=True)
        .transform(_make_range_partitioner(partitioned))
        .withColumns(
            {
                name: F.lead(value_col, offset).over(lead_window)
                for offset, name in enumerate(output_cols, 1)
            }
        )
        .filter("_borrowed IS NULL")
        .drop(_RANGE_ID_COLUMN, "_borrowed")
    )


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_expr: str, statistics: Mapping[str, str]
) -> DataFrame:
    """Compute exact order statistics per group, such as :func:`percentile`.

    The statistics are SQL aggregates over one row per distinct ``value``, with its frequency in
    ``copies``, its cumulative frequency in ``copies_through`` and the group size in ``copies_total``.
    """
    value_counts = df.groupBy(*keys, *named_columns(value=value_expr)).agg(
        *named_columns(copies="count(*)")
    )
    cumulative_counts = running_totals(value_counts, keys, ["value"], ["copies"])
    return cumulative_counts.groupBy(*keys).agg(*named_columns(**statistics))


def percentile(percent: int) -> str:
    """Return SQL for the nearest-rank percentile, for use with :func:`order_statistics`."""
    return _value_at(ceil_div(f"{percent} * copies_total", 100))


def median() -> str:
    """Return :func:`order_statistics` SQL for the middle value, or the mean of the middle two."""
    return f"({_value_at('(copies_total + 1) div 2')} + {_value_at('copies_total div 2 + 1')}) / 2"


def _value_at(position: str) -> str:
    return f"min(if(copies_through >= {position}, value, NULL))"


def _assign_range_ids(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition rows and add range IDs. Bounds are sampled, so a checkpoint keeps them stable."""
    return checkpoint_df(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _make_range_partitioner(partitioned: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions rows directly by range ID.

    Hash partitioning would put several ranges in the same partition.
    """
    num_partitions = max(1, partitioned.rdd.getNumPartitions())
    return lambda df: df.repartitionById(num_partitions, _RANGE_ID_COLUMN)
