"""Helpers that fetch rows from Spark and DuckDB and compare them."""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from mastwatch.plans import sql
from tests.builders import TABLE_SCHEMAS

DATA_SETS = ("sample", "awkward", "empty")
# Matches the initial parse of every message in a query plan, not the fallback parse of unusual ones.
FIRST_PARSE_PATTERN = r"from_json\((?:(?!from_json).)*?\), message#\d+, "

# Rounded metrics and pass-through values must match exactly.
_EXACT_PREFIXES = (
    "avg_",
    "worst_",
    "throughput_",
    "upload_",
    "download_",
    "latency_",
    "p50",
    "p9",
)


def parametrize_jobs(*jobs: str, on: tuple[str, ...] = DATA_SETS):
    """Parametrize a test by job and dataset. The ``result`` fixture provides the job's rows."""
    return pytest.mark.parametrize(
        ("job", "data_set"), [(j, d) for d in on for j in jobs]
    )


def rows(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return as_rows(df.toArrow())


def column(df, name: str) -> list:
    """Return the sorted values of one column."""
    return sorted(row[name] for row in rows(df.select(name)))


def as_rows(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to a list of dicts, treating naive timestamps as UTC."""
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return as_rows(conn.sql(sql.statement(name)).to_arrow_table())


@contextmanager
def finished_stages(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )


def group_records(records: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group records by the given keys."""
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return dict(groups)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating summation-order error in unrounded floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = [
            name
            for name in actual_row
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches}: got {actual_row}, expected {expected_row}"


def _values_match(name: str, actual, expected) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float) and not name.startswith(_EXACT_PREFIXES):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _row_sort_key(row: dict) -> tuple:
    def format_value(value) -> str:
        return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)

    exact_values = [
        format_value(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]
