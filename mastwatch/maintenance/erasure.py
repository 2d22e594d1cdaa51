"""Deletes the events of closed accounts from a stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mastwatch.functions import named_columns
from mastwatch.operators.joins import LookupTable
from mastwatch.session import checkpoint_df
from mastwatch.sinks.table import Table, VerificationError


@dataclass(frozen=True)
class ErasureResult:
    """Deletion counts per date, and orphan folders that may still contain closed-account rows.

    Orphans are left by earlier runs: retired or uncommitted folders in which such rows were found,
    and incomplete writes, which can't be scanned. Readers don't see them, but the erasure is
    complete only once they are deleted. An in-progress write looks the same, so take the list
    from a run with no concurrent writers to the table.
    """

    report: DataFrame
    folders_to_delete: list[str]


def erase_closed_accounts(table: Table, subscribers: DataFrame) -> ErasureResult:
    """Delete the rows of closed accounts, rewriting only the date partitions that contain them.

    The new files are verified before the commit: they must contain no closed-account rows and all
    other rows.
    """
    date_col = table.partition.column
    closed_accounts = subscribers.filter("closed_on IS NOT NULL").select(
        "subscriber_id", "closed_on"
    )
    closed_lookup = LookupTable(closed_accounts, ["subscriber_id"])

    def count_by_partition(folders: list[str]) -> DataFrame:
        return checkpoint_df(
            closed_lookup.attach(table.scan(folders), "left")
            .groupBy(date_col)
            .agg(
                *named_columns(
                    rows="count(*)",
                    to_keep="count_if(closed_on IS NULL)",
                    accounts="count(DISTINCT if(closed_on IS NULL, NULL, subscriber_id))",
                )
            )
        )

    counts_before = count_by_partition(table.folders())
    affected = counts_before.filter("accounts > 0")
    affected_folders = table.folders_for(affected)
    staged = table.stage(
        closed_lookup.attach(table.scan(affected_folders), "left_anti")
    )
    expected = affected.filter("to_keep > 0").selectExpr(
        date_col, "to_keep", "to_keep", "0L"
    )
    if set(count_by_partition(staged).collect()) != set(expected.collect()):
        raise VerificationError(
            "the rewritten dates don't hold exactly the rows to be kept"
        )
    table.commit(staged, affected_folders)

    counts_after = (
        table.scan().groupBy(date_col).agg(*named_columns(remaining="count(*)"))
    )
    report = counts_before.join(counts_after, date_col, "left").select(
        date_col,
        *named_columns(
            rows_before="rows",
            rows_deleted="rows - coalesce(remaining, 0)",
            rows_after="coalesce(remaining, 0)",
            subscribers_erased="accounts",
        ),
    )
    table.purge()
    return ErasureResult(
        report, _find_orphans_with_closed_accounts(closed_lookup, table)
    )


def _find_orphans_with_closed_accounts(
    closed_lookup: LookupTable, table: Table
) -> list[str]:
    complete, incomplete = table.strays()
    if complete:
        folder_expr = r"regexp_extract(_metadata.file_path, '.*/(write=.*)/', 1)"
        orphan_rows = table.scan(complete).select(
            "subscriber_id", *named_columns(folder=folder_expr)
        )
        matched_folders = (
            closed_lookup.attach(orphan_rows, "left_semi").select("folder").distinct()
        )
        complete = [row.folder for row in matched_folders.collect()]
    return [table.path_of(name) for name in sorted(complete + incomplete)]
