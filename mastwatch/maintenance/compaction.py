"""Compacts the small files left by streaming appends. Safe to run alongside the streaming job."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.schemas import DATE, LONG
from mastwatch.session import run_concurrently, from_records
from mastwatch.sinks.table import Table, VerificationError, parse_partition_date

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: Table,
    dates: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite each date partition with more files than its size needs, without a shuffle or sort.

    The new files are read back and verified against the old ones before the commit.
    Returns ``files_before`` and ``files_after`` for each date.
    """
    date_col = table.partition.column
    folders = table.folders(dates)
    stats_before = _collect_partition_stats(table, folders)
    target_files = {
        day: math.ceil(row.bytes / target_bytes) for day, row in stats_before.items()
    }
    to_compact = {
        day: row for day, row in stats_before.items() if row.files > target_files[day]
    }

    def compact_partition(day: str) -> list[str]:
        df = table.scan([name for name in folders if parse_partition_date(name) == day])
        # Make the partition column a literal, or each task would sort its rows by it before writing.
        partition_df = df.withColumn(date_col, F.lit(day).try_cast(DATE))
        return table.stage(partition_df.coalesce(target_files[day]))

    staged = [
        name
        for names in run_concurrently(table.spark, compact_partition, to_compact)
        for name in names
    ]
    stats_after = _collect_partition_stats(table, staged)
    if _content_fingerprints(stats_after) != _content_fingerprints(to_compact):
        raise VerificationError(
            "the compacted files don't hold the same rows as the old ones"
        )
    table.commit(
        staged,
        retire=[name for name in folders if parse_partition_date(name) in to_compact],
    )

    report = [
        {
            date_col: row[date_col],
            "files_before": row.files,
            "files_after": stats_after.get(day, row).files,
        }
        for day, row in stats_before.items()
    ]
    schema = {date_col: DATE, "files_before": LONG, "files_after": LONG}
    return from_records(table.spark, report, schema)


def _collect_partition_stats(table: Table, folders: list[str]) -> dict[str, Row]:
    """Return each partition's file count, byte size, row count and order-independent checksum."""
    if not folders:
        return {}
    date_col = table.partition.column
    null_flags = ", ".join(f"{name} IS NULL" for name in table.columns)
    row_hash = f"xxhash64({', '.join(table.columns)}, {null_flags})"
    stats = (
        table.scan(folders)
        .groupBy(date_col, "_metadata.file_path", "_metadata.file_size")
        .agg(
            *named_columns(rows="count(*)", checksum=f"sum(shiftright({row_hash}, 32))")
        )
        .groupBy(date_col)
        .agg(
            *named_columns(
                files="count(*)",
                bytes="sum(file_size)",
                rows="sum(rows)",
                checksum="sum(CAST(checksum AS DECIMAL(19, 0)))",
            )
        )
    )
    return {str(row[date_col]): row for row in stats.collect()}


def _content_fingerprints(stats: dict[str, Row]) -> dict[str, tuple]:
    return {day: (row.rows, row.checksum) for day, row in stats.items()}
