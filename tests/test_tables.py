"""Tests that table commits are atomic and maintenance rewrites only affected partitions."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from mastwatch.files import Folder
from mastwatch.maintenance.compaction import compact
from mastwatch.maintenance.current_events import (
    current_events_table,
    get_latest_versions,
    upsert_events,
)
from mastwatch.maintenance.erasure import erase_closed_accounts
from mastwatch.operators.events import parse_and_enrich, get_rejected_messages
from mastwatch.operators.ingest import decode
from mastwatch.reports.layers import reconcile_deliveries
from mastwatch.schemas import LONG, STRING, SUBSCRIBERS, TIMESTAMP
from mastwatch.session import run_concurrently
from mastwatch.sinks.lake import BY_PUBLISH_DATE, Lake
from mastwatch.sinks.table import (
    ConcurrentModificationError,
    TransactionId,
    Table,
    VerificationError,
)
from mastwatch.sources.messages import LandingZone
from mastwatch.streaming.medallion import start_live_job
from mastwatch.streaming.runner import Runner, await_all
from tests.builders import (
    DAY,
    timestamp_at,
    delivery,
    make_enriched_df,
    make_df,
    make_messages_df,
    make_event_row,
)
from tests.checks import column, finished_stages, rows

COLUMNS = {"subscriber_id": STRING, "publish_ts": TIMESTAMP}
FIRST_DATE = date(2025, 3, 3)
SECOND_DATE = date(2025, 3, 4)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "table"), COLUMNS, BY_PUBLISH_DATE)


@pytest.fixture
def table(reopen):
    return reopen()


@pytest.fixture
def calls(spark):
    def make_calls_df(subscriber_ids: str, day: int = 0):
        records = [
            {"subscriber_id": subscriber_id, "publish_ts": timestamp_at(day * DAY)}
            for subscriber_id in subscriber_ids
        ]
        return make_df(spark, records, COLUMNS).coalesce(1)

    return make_calls_df


def content(table: Table) -> str:
    return "".join(column(table.read(), "subscriber_id"))


def make_closed_accounts_df(spark, subscriber_ids: str):
    closed_accounts = [
        {"subscriber_id": subscriber_id, "closed_on": FIRST_DATE}
        for subscriber_id in subscriber_ids
    ]
    return make_df(spark, [*closed_accounts, {"subscriber_id": "a"}], SUBSCRIBERS)


def test_append_with_transaction_id_is_idempotent_across_runs(table, reopen, calls):
    for batch_id, subscriber_ids in enumerate("abcdefg"):
        table.append(calls(subscriber_ids), TransactionId("feed", batch_id))
    reopen().append(calls("x"), TransactionId("feed", 6))
    reopen().append(calls("y"), TransactionId("other feed", 0))
    assert content(table) == "abcdefgy"


def test_failed_write_leaves_table_unchanged(table, calls):
    table.append(calls("a"))
    failing_df = (
        calls("bc").repartition(2).filter("assert_true(subscriber_id = 'b') IS NULL")
    )
    with pytest.raises(PySparkException):
        table.replace(table.folders(), failing_df)
    table.stage(calls("z"))
    assert content(table) == "a"


def test_reads_have_snapshot_isolation(table, calls):
    table.append(calls("a"))
    snapshot_df = table.read()
    table.replace(table.folders(), calls("b"))
    assert (column(snapshot_df, "subscriber_id"), content(table)) == (["a"], "b")


def test_concurrent_appends_all_commit(spark, table, reopen, calls):
    run_concurrently(
        spark, lambda subscriber_id: reopen().append(calls(subscriber_id)), "abcdefgh"
    )
    assert content(table) == "abcdefgh"


def test_replace_preserves_concurrent_appends_and_rejects_conflicting_rewrites(
    table, reopen, calls
):
    table.append(calls("a"))
    snapshot_folders = table.folders()
    reopen().append(calls("b"))
    table.replace(snapshot_folders, calls("c"))
    with pytest.raises(ConcurrentModificationError):
        reopen().replace(snapshot_folders, calls("d"))
    assert content(table) == "bc"


def test_old_version_files_can_be_deleted(table, reopen, calls, tmp_path):
    for subscriber_ids in "abc":
        reopen().append(calls(subscriber_ids))
    for old_version_file in sorted((tmp_path / "table" / "versions").glob("*.json"))[
        :-1
    ]:
        old_version_file.unlink()
    table.append(calls("d"))
    assert content(reopen()) == "abcd"


def test_total_version_file_size_grows_linearly_with_commits(table, reopen, tmp_path):
    sizes = {}
    folders = [f"write={n:032}/batch={n}/publish_date={FIRST_DATE}" for n in range(600)]
    for batch_id, folder in enumerate(folders):
        table.commit([folder], load=TransactionId("feed", batch_id))
        if batch_id in (299, 599):
            sizes[batch_id] = sum(
                f.stat().st_size for f in tmp_path.glob("table/versions/*.json")
            )
    table.commit([], retire=folders[:2])
    assert sizes[599] < 2.3 * sizes[299]
    assert reopen().version() == table.version()
    assert (table.folders(), table.version().loads) == (folders[2:], {"feed": 599})


def test_read_dates_prunes_other_partitions(table, calls):
    table.append(calls("a").union(calls("b", day=1)))
    (file,) = table.read_dates([str(SECOND_DATE)]).inputFiles()
    assert str(SECOND_DATE) in file


def test_sql_view_reads_latest_committed_version(spark, table, calls):
    reader_session = spark.newSession()
    reader_session.sql(f"CREATE TEMPORARY VIEW calls AS {table.live_query()}")

    def read_view() -> str:
        return "".join(column(reader_session.table("calls"), "subscriber_id"))

    assert read_view() == ""
    for subscriber_ids in "abcdefghijk":
        table.append(calls(subscriber_ids))
    table.stage(calls("z"))
    assert read_view() == "abcdefghijk"
    compact(table)
    assert read_view() == "abcdefghijk"
    assert reader_session.table("calls").dtypes == table.read_dates().dtypes


def test_discard_rejects_unowned_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    for path in ("", "theirs", f"{folder.claim('own')}/../theirs"):
        with pytest.raises(PermissionError):
            folder.discard(path)
    assert folder.exists("theirs")


def test_opening_table_with_mismatched_schema_raises(spark, table, tmp_path):
    with pytest.raises(ValueError, match="holds"):
        Table(
            spark,
            str(tmp_path / "table"),
            COLUMNS | {"subscriber_id": LONG},
            BY_PUBLISH_DATE,
        )


def test_compaction_rewrites_only_fragmented_partitions(table, calls):
    for subscriber_ids, day in [("a", 0), ("a", 0), ("b", 0), ("c", 1)]:
        table.append(calls(subscriber_ids, day))
    unaffected_folders = table.folders([str(SECOND_DATE)])
    assert sorted(compact(table).collect()) == [(FIRST_DATE, 3, 1), (SECOND_DATE, 1, 1)]
    assert (content(table), table.folders([str(SECOND_DATE)])) == (
        "aabc",
        unaffected_folders,
    )


def test_compaction_writes_without_a_sort(spark, table, calls):
    for subscriber_ids, day in [("a", 0), ("b", 0), ("c", 1), ("d", 1)]:
        table.append(calls(subscriber_ids, day))
    rows_before = sorted(table.scan().collect())
    with finished_stages(spark) as stages:
        compact(table)
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0, 0]
    assert sorted(table.scan().collect()) == rows_before


def make_bronze_table(spark, base_dir: Path, deliveries: list[dict]) -> Table:
    landing_zone = LandingZone(spark, f"{base_dir}/inbox")
    lake = Lake(spark, f"{base_dir}/lake")
    landing_zone.deliver(make_messages_df(spark, *deliveries).coalesce(1))
    await_all(
        *start_live_job(
            landing_zone.stream(), lake, Runner(f"{base_dir}/checkpoints"), ["bronze"]
        )
    )
    return lake["bronze"]


def test_batch_spanning_midnight_is_written_without_a_sort(spark, tmp_path):
    with finished_stages(spark) as stages:
        make_bronze_table(spark, tmp_path, [delivery(n % 2 * DAY) for n in range(40)])
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0, 0]


def test_batch_with_many_dates_writes_one_file_per_partition(spark, tmp_path):
    deliveries = [delivery(n % 9 * DAY) for n in range(40)]
    actual_df = (
        make_bronze_table(spark, tmp_path, deliveries)
        .scan()
        .select("delivery_id", "publish_date")
    )
    expected = [(row["delivery_id"], row["publish_ts"].date()) for row in deliveries]
    assert (sorted(actual_df.collect()), len(actual_df.inputFiles())) == (expected, 9)


def test_compaction_aborts_when_staged_rows_differ(table, calls, monkeypatch):
    table.append(calls("a"))
    table.append(calls("b"))
    mismatched_folders = table.stage(calls("aa"))
    monkeypatch.setattr(table, "stage", lambda rows: mismatched_folders)
    with pytest.raises(VerificationError):
        compact(table)
    assert content(table) == "ab"


def test_erasure_rewrites_only_affected_partitions_and_deletes_owned_files(
    spark, table, calls, tmp_path
):
    for day, subscriber_ids in enumerate(["aab", "axxy", "x"]):
        table.append(calls(subscriber_ids, day))
    unaffected_folders = table.folders([str(FIRST_DATE)])
    result = erase_closed_accounts(table, make_closed_accounts_df(spark, "xy"))
    counts = [row[1:] for row in sorted(result.report.collect())]
    assert counts == [(3, 0, 3, 0), (4, 3, 1, 2), (1, 1, 0, 1)]
    assert table.folders([str(FIRST_DATE)]) == unaffected_folders
    on_disk_df = spark.read.parquet(str(tmp_path / "table" / "data"))
    assert "".join(column(on_disk_df, "subscriber_id")) == content(table) == "aaab"

    version = table.version()
    rerun_result = erase_closed_accounts(table, make_closed_accounts_df(spark, "xy"))
    assert (column(rerun_result.report, "rows_deleted"), table.version()) == (
        [0, 0],
        version,
    )


def test_erasure_reports_but_does_not_delete_files_from_earlier_runs(
    spark, table, reopen, calls
):
    table.append(calls("ax"))
    (folder,) = erase_closed_accounts(
        reopen(), make_closed_accounts_df(spark, "x")
    ).folders_to_delete
    assert content(table) == "a"
    assert Path(folder).is_dir()


def test_erasure_reports_all_unreferenced_folders_that_may_contain_erased_rows(
    spark, table, reopen, calls, tmp_path
):
    for subscriber_ids in ("ax", "b"):
        table.append(calls(subscriber_ids))
    table.stage(calls("x", day=1))
    compact(reopen())
    incomplete_write_dir = tmp_path / "table" / "data" / "write=cut-off" / "_temporary"
    incomplete_write_dir.mkdir(parents=True)

    reported_folders = erase_closed_accounts(
        reopen(), make_closed_accounts_df(spark, "x")
    ).folders_to_delete
    files = tmp_path.glob("table/data/*/*/*/*.parquet")
    affected_folders = {
        f.parent for f in files if "x" in pq.ParquetFile(f).read()[0].to_pylist()
    }
    assert len(affected_folders) == 3
    assert set(map(Path, reported_folders)) == {*affected_folders, incomplete_write_dir}


def test_small_upsert_writes_one_file_per_date_partition(spark, tmp_path):
    table = current_events_table(spark, str(tmp_path))
    events_df = make_enriched_df(
        spark, [make_event_row(n % 5 * DAY) for n in range(500)]
    )
    upsert_events(
        table, get_latest_versions(events_df, "history").repartition(16, "event_id")
    )
    assert len(table.read().inputFiles()) == 5


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    table = current_events_table(spark, str(tmp_path))
    history = [
        make_event_row(event_id="moved"),
        make_event_row(event_id="tied"),
        make_event_row(DAY, event_id="kept"),
    ]
    upsert_events(
        table, get_latest_versions(make_enriched_df(spark, history), "history")
    )
    unaffected_folders = table.folders([str(SECOND_DATE)])
    messages_df = make_messages_df(
        spark,
        delivery(2 * DAY, event_id="moved"),
        delivery(0, event_id="tied") | {"message_id": -1},
        delivery(0, event_id="kept"),
        delivery(3 * DAY, event_id="kept", latency_ms=-1),
        delivery(0, event_id="new"),
    )
    upsert_events(table, get_latest_versions(parse_and_enrich(messages_df), "bus"))
    version = table.version()
    upsert_events(table, get_latest_versions(parse_and_enrich(messages_df), "bus"))
    origins = sorted(table.read().select("event_id", "origin").collect())
    assert origins == [
        ("kept", "history"),
        ("moved", "bus"),
        ("new", "bus"),
        ("tied", "bus"),
    ]
    assert (table.version(), table.folders([str(SECOND_DATE)])) == (
        version,
        unaffected_folders,
    )


def test_reconciliation_detects_missing_and_duplicate_deliveries(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    duplicate_delivery = delivery(payload=b"{")
    missing_delivery = delivery()
    lake["bronze"].append(
        decode(make_messages_df(spark, duplicate_delivery, missing_delivery))
    )
    lake["quarantine"].append(
        get_rejected_messages(
            make_messages_df(spark, duplicate_delivery, duplicate_delivery)
        )
    )
    assert reconcile_deliveries(lake).collect() == [(FIRST_DATE, 2, 0, 2, 1, 1)]
