"""Test streaming jobs across micro-batches, restarts and mid-batch failures."""

import json
import math
import os
import re
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch import schemas
from mastwatch.config import WindowConfig
from mastwatch.files import Folder
from mastwatch.maintenance.compaction import compact
from mastwatch.models.outliers import fit_download_regressions, score_downloads
from mastwatch.operators.events import parse_and_enrich
from mastwatch.operators.kpi import tower_kpi
from mastwatch.reports.layers import late_data_report, late_events
from mastwatch.sinks.lake import LAYERS, Lake
from mastwatch.sinks.table import Table
from mastwatch.sources.messages import LandingZone, from_kafka_records
from mastwatch.sources.tables import history, read_table, stream_table
from mastwatch.streaming import alerts, dedup, monitors, silences, status
from mastwatch.streaming.medallion import start_live_job
from mastwatch.streaming.runner import (
    FAST_TRIGGER_INTERVAL,
    Runner,
    await_all,
    process_arrivals,
    count_dropped_late_rows,
)
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    delivery,
    make_df,
    make_messages_df,
    make_ticket,
)
from tests.checks import (
    FIRST_PARSE_PATTERN,
    assert_same_rows,
    column,
    rows,
    parametrize_jobs,
    run_reference_sql,
)

SEEN_EVENT_COLUMNS = {"event_id": schemas.STRING, "last_receive_ts": schemas.TIMESTAMP}


class StreamHarness:
    """A landing zone and stream runner isolated in their own directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.output = f"{folder}/output"
        self.inbox = LandingZone(spark, f"{folder}/inbox")
        self.runner = Runner(f"{folder}/checkpoints")

    def send(self, *deliveries: dict) -> None:
        self.inbox.deliver(make_messages_df(self.spark, *deliveries).coalesce(1))

    def events(self):
        return parse_and_enrich(self.inbox.stream())


@pytest.fixture
def bench(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def cut_power(*_):
    raise RuntimeError("a power cut, made up for the test")


@parametrize_jobs("stream_silver_events")
def test_silver_preserves_events_and_extra_fields(result, data_dir):
    def normalize_extra_fields(fields: dict) -> str | None:
        extra_fields = {
            key: value
            for key, value in fields.items()
            if key not in schemas.PAYLOAD_KEYS
        }
        return json.dumps(extra_fields, sort_keys=True) if extra_fields else None

    parse_json = partial(json.loads, parse_int=float)
    events = [
        e | {"extra_fields": normalize_extra_fields(parse_json(e["message"]))}
        for e in run_reference_sql("live", data_dir)
    ]
    assert all(row["extra_fields"] != "{}" for row in result)
    assert_same_rows(
        [
            row
            | {
                "extra_fields": normalize_extra_fields(
                    parse_json(row["extra_fields"] or "{}")
                )
            }
            for row in result
        ],
        [{name: event[name] for name in schemas.SILVER} for event in events],
    )


def test_json_lines_preserve_microseconds_and_extreme_floats(bench):
    lake = Lake(bench.spark, bench.output)
    bench.send(delivery(0.000001, upload_mb=5e-324, province="\u2028\x00\r"))
    await_all(*start_live_job(bench.inbox.stream(), lake, bench.runner, ["silver"]))
    (row,) = rows(lake["silver"].read())
    assert (row["publish_ts"], row["province"]) == (
        timestamp_at(0.000001),
        "\u2028\x00\r",
    )
    assert (row["upload_mb"], row["throughput_ratio"]) == (5e-324, math.inf)


def test_late_event_is_dropped_only_from_kpis_and_rejects_do_not_advance_watermark(
    bench,
):
    lake = Lake(bench.spark, bench.output, keep_publish_time=True)
    layers = (*LAYERS, "quarantine", "late_events")
    windows = WindowConfig(delay_seconds=0)

    def run(*deliveries):
        bench.send(*deliveries)
        stream = bench.inbox.stream()
        late_before = late_events(lake).count()
        await_all(*start_live_job(stream, lake, bench.runner, layers, windows=windows))
        counts = [column(lake[layer].read(), "event_count") for layer in LAYERS[-2:]]
        assert counts[0] == counts[1]
        return counts[0], late_events(lake).count() - late_before

    assert run(*map(delivery, (0, 59, 60, 90)), delivery(HOUR, latency_ms=-1)) == (
        [2],
        0,
    )
    assert run(delivery(30), delivery(70)) == ([2], 1)
    assert run(delivery(120)) == ([2, 3], 0)
    row_counts = [lake[layer].read().count() for layer in (*LAYERS[:3], "quarantine")]
    assert row_counts == [8, 7, 7, 1]
    for layer in layers:
        compact(lake[layer])
    assert column(late_events(lake), "publish_ts") == [timestamp_at(30)]
    report = sorted(
        tuple(row.values()) for row in rows(late_data_report(lake, windows))
    )
    assert report == [
        (timestamp_at(0), 3, 1, 2),
        (timestamp_at(60), 3, 0, 3),
        (timestamp_at(120), 1, 0, None),
    ]


def test_kpi_only_job_drops_late_events(bench):
    lake = Lake(bench.spark, bench.output)
    for publish_times, expected_dropped in (([0, 180], 0), ([59, 60], 1)):
        bench.send(*map(delivery, publish_times))
        (query,) = start_live_job(
            bench.inbox.stream(), lake, bench.runner, ["gold_tower_kpi"]
        )
        await_all(query)
        assert count_dropped_late_rows(query) == expected_dropped
    assert column(lake["gold_tower_kpi"].read(), "event_count") == [1]


def test_running_job_parses_once_keeps_late_events_and_cleans_up_staging_files(
    bench, capsys
):
    lake = Lake(bench.spark, bench.output)
    runner = Runner(bench.runner.checkpoints, FAST_TRIGGER_INTERVAL)
    layers = ("bronze", "quarantine", "gold_events", "late_events", "gold_tower_kpi")
    arrivals = (
        bench.send(delivery(seconds)) for seconds in (0, 600, 1, 1200, 1800, 2400)
    )
    queries = start_live_job(bench.inbox.stream(), lake, runner, layers)
    process_arrivals(arrivals, *queries)
    for query in queries:
        query.explain()
    assert len(re.findall(FIRST_PARSE_PATTERN, capsys.readouterr().out)) == 1
    assert column(late_events(lake), "publish_ts") == [timestamp_at(1)]
    assert column(lake["gold_tower_kpi"].read(), "event_count") == [1] * 4
    assert len(list(Path(runner.checkpoints).glob("hand-off/*/*"))) == 2


def test_file_with_month_old_mtime_is_still_ingested(bench):
    lake = Lake(bench.spark, bench.output)
    for age in (0, 30 * DAY):
        existing_files = set(Path(bench.inbox.path).glob("part-*"))
        bench.send(delivery())
        for file in set(Path(bench.inbox.path).glob("part-*")) - existing_files:
            os.utime(file, (time.time() - age,) * 2)
        await_all(*start_live_job(bench.inbox.stream(), lake, bench.runner, LAYERS[:3]))
    assert [lake[layer].read().count() for layer in LAYERS[:3]] == [2, 2, 2]


def test_raw_text_is_byte_exact_after_failure_between_file_renames(bench, monkeypatch):
    lake = Lake(bench.spark, bench.output)

    def run() -> None:
        await_all(
            *start_live_job(bench.inbox.stream(), lake, bench.runner, ["bronze_text"])
        )

    def fail_rename_for_second_window(folder, name, new_name):
        if f"window={int(timestamp_at(60).timestamp())}" in new_name:
            cut_power()
        original_rename(folder, name, new_name)

    bench.send(delivery(0, payload="\ufeff a\r\nb".encode()), delivery(60, payload=b""))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        original_rename = Folder.rename
        patch.setattr(Folder, "rename", fail_rename_for_second_window)
        run()
    bench.send(delivery(61, payload=b"\xff"), delivery(1, payload=b"late"))
    run()

    files = Path(bench.output).glob(
        "bronze_text/publish_date=2025-03-03/*/raw_data*.json"
    )
    assert sorted(f.read_bytes() for f in files) == [
        b"\n",
        b"late\n",
        "\ufeff a\r\nb\n".encode(),
    ]
    lines = sorted(tuple(row.values()) for row in rows(lake.raw_text().read()))
    assert lines == [
        (timestamp_at(0), "b"),
        (timestamp_at(0), "late"),
        (timestamp_at(0), "\ufeff a\r"),
        (timestamp_at(60), ""),
    ]
    assert column(lake["undecodable"].read(), "undecoded") == [b"\xff"]


@parametrize_jobs("stream_bus_backlog")
def test_backlog_is_processed_in_order_within_batch_size_limit(result, data_dir):
    kpis = {
        (k["tower_id"], k["window_start"]): k
        for k in run_reference_sql("stream_tower_kpi", data_dir)
    }
    kpi_keys = {
        e["delivery_id"]: (e["tower_id"], e["window_start"])
        for e in run_reference_sql("live", data_dir)
    }
    delivery_ids = sorted(
        row["delivery_id"] for row in run_reference_sql("deliveries", data_dir)
    )
    assert sorted(row["delivery_id"] for row in result) == delivery_ids
    for row in result:
        assert row["kpi_count"] == kpis.get(kpi_keys.get(row["delivery_id"]), {}).get(
            "event_count"
        )

    batches = [
        batch for _, batch in sorted((r["publish_ts"], r["batch_no"]) for r in result)
    ]
    assert batches == sorted(batches)
    assert set(batches) == set(range(1, len(set(batches)) + 1))
    assert all(
        batches.count(batch) <= math.ceil(len(delivery_ids) / 4)
        for batch in set(batches)
    )


def test_restart_recovers_from_failure_between_table_commits(bench, monkeypatch):
    lake = Lake(bench.spark, bench.output)
    bench.send(delivery(0), delivery(HOUR))
    with monkeypatch.context() as patch:
        patch.setattr(
            lake["gold_time_kpi"], "commit", lambda staged, *_: staged and cut_power()
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            await_all(*start_live_job(bench.inbox.stream(), lake, bench.runner))
    assert [lake[layer].read().count() for layer in LAYERS[-2:]] == [1, 0]
    await_all(*start_live_job(bench.inbox.stream(), lake, bench.runner))
    assert [lake[layer].read().count() for layer in LAYERS] == [2, 2, 2, 1, 1]


def test_running_job_picks_up_new_files(bench):
    lake = Lake(bench.spark, bench.output)
    runner = Runner(bench.runner.checkpoints, every="100 milliseconds")
    (query,) = start_live_job(bench.inbox.stream(), lake, runner, ["gold_events"])
    try:
        for sent_count in (1, 2):
            bench.send(delivery())
            query.processAllAvailable()
            assert lake["gold_events"].read().count() == sent_count
    finally:
        query.stop()


def test_starting_query_leaves_session_config_unchanged(bench):
    bench.spark.conf.set("spark.sql.shuffle.partitions", "999")
    original_conf = bench.spark.conf.getAll
    await_all(bench.runner.append_files(bench.inbox.stream(), "copy", bench.output))
    assert bench.spark.conf.getAll == original_conf


def test_query_with_new_checkpoint_is_not_treated_as_replay(bench):
    lake = Lake(bench.spark, bench.output)
    bench.send(delivery())
    for checkpoint_dir in ("first", "second"):
        runner = Runner(f"{bench.output}/{checkpoint_dir}")
        await_all(*start_live_job(bench.inbox.stream(), lake, runner, ["bronze"]))
    assert lake["bronze"].read().count() == 2


TABLE_JOBS = {
    "stream_dedup_events": (dedup.unique_events_table, dedup.start_dedup),
    "stream_tower_status": (status.status_table, status.start_status),
    "stream_silent_towers": (silences.silence_table, silences.start_silences),
    "stream_degradation_alerts": (
        alerts.alert_table,
        lambda events, table, runner: alerts.start_alerts(
            tower_kpi(events), table, runner
        ),
    ),
    "stream_worst_towers": (
        partial(Table, columns=monitors.WORST_TOWERS_SCHEMA),
        lambda events, table, runner: runner.append_tables(
            monitors.bad_minutes(events), "worst", {table: monitors.worst_towers}
        ),
    ),
}
FILE_JOBS = {
    "stream_sliding_tower_kpi": lambda raw_df, _: monitors.sliding_tower_kpi(
        parse_and_enrich(raw_df)
    ),
    "stream_subscriber_sessions": lambda raw_df, _: monitors.subscriber_sessions(
        parse_and_enrich(raw_df)
    ),
    "stream_reject_rate": lambda raw_df, _: monitors.reject_rate(raw_df),
    "stream_baseline_anomalies": lambda raw_df, history_df: monitors.baseline_anomalies(
        parse_and_enrich(raw_df), monitors.latency_baselines(history_df)
    ),
    "stream_download_scoring": lambda raw_df, history_df: score_downloads(
        parse_and_enrich(raw_df), fit_download_regressions(history_df)
    ),
}


def feed_in_batches(bench, data_dir, job_name):
    """Deliver the messages in multiple batches, ordered so that none arrives late."""
    deliveries_df = read_table(bench.spark, data_dir, "bus_messages")
    if job_name != "stream_dedup_events":
        deliveries_df = deliveries_df.withColumn("receive_ts", deliveries_df.publish_ts)
    return bench.inbox.deliver_in_order(deliveries_df, HOUR // 2)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_state_survives_restarts_and_batch_replay_is_idempotent(bench, data_dirs, name):
    open_table, start_query = TABLE_JOBS[name]
    failing_runner = Runner(bench.runner.checkpoints, after_batch=cut_power)
    for step, _ in enumerate(feed_in_batches(bench, data_dirs["awkward"], name)):
        if step == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_all(
                    start_query(
                        bench.events(),
                        open_table(bench.spark, bench.output),
                        failing_runner,
                    )
                )
        table = open_table(bench.spark, bench.output)
        await_all(start_query(bench.events(), table, bench.runner))
    output_df = table.read().drop("last_delivery_id")
    assert_same_rows(rows(output_df), run_reference_sql(name, data_dirs["awkward"]))


@pytest.mark.parametrize("name", FILE_JOBS)
def test_open_windows_survive_restarts(bench, data_dirs, name):
    for _ in feed_in_batches(bench, data_dirs["awkward"], name):
        stream = FILE_JOBS[name](
            bench.inbox.stream(), history(bench.spark, data_dirs["awkward"])
        )
        await_all(bench.runner.append_files(stream, name, bench.output))
    output_df = bench.spark.read.parquet(bench.output)
    assert_same_rows(rows(output_df), run_reference_sql(name, data_dirs["awkward"]))


def test_alert_is_published_when_raised_and_updated_when_cleared(bench):
    table = alerts.alert_table(bench.spark, bench.output)

    def run(latencies: dict[int, float]):
        bench.send(
            *(delivery(60 * minute, latency_ms=ms) for minute, ms in latencies.items())
        )
        kpi_df = tower_kpi(bench.events(), WindowConfig(delay_seconds=0))
        await_all(alerts.start_alerts(kpi_df, table, bench.runner))
        return [tuple(row.values()) for row in rows(table.read())]

    assert run({0: 99, 1: 50, 7: 60}) == []
    assert run({8: 1, 9: 1, 10: 70, 11: 1}) == [("T1", timestamp_at(480), None, 2, 70)]
    assert run({12: 1, 13: 1, 14: 99}) == [
        ("T1", timestamp_at(480), timestamp_at(840), 2, 70)
    ]


def test_silence_is_reported_with_microsecond_precision_before_tower_resumes(bench):
    table = silences.silence_table(bench.spark, bench.output)

    def run(*deliveries):
        bench.send(*deliveries)
        await_all(silences.start_silences(bench.events(), table, bench.runner))
        return [tuple(row.values()) for row in rows(table.read())]

    assert run(delivery(0), delivery(720, tower_id="T2")) == []
    assert run(delivery(720.000001)) == [("T1", timestamp_at(0), None)]
    assert run(delivery(300), delivery(900, tower_id="T2")) == [
        ("T1", timestamp_at(0), timestamp_at(720.000001))
    ]


def test_dedup_state_expires_one_hour_after_last_delivery(bench):
    table = dedup.unique_events_table(bench.spark, bench.output)
    for seconds, ids in [(0, "ab"), (HOUR, "a"), (2 * HOUR, "ab"), (3 * HOUR + 1, "c")]:
        bench.send(*(delivery(seconds, event_id=event_id) for event_id in ids))
        await_all(dedup.start_dedup(bench.events(), table, bench.runner))
    assert column(table.read(), "event_id") == ["a", "b", "b", "c"]
    state_table = Table(
        bench.spark, f"{bench.runner.checkpoints}/dedup/memory", SEEN_EVENT_COLUMNS
    )
    assert column(state_table.read(), "event_id") == ["c"]


def test_small_batch_appends_to_dedup_state_without_rewriting_it(bench):
    table = dedup.unique_events_table(bench.spark, bench.output)
    state_table = Table(
        bench.spark, f"{bench.runner.checkpoints}/dedup/memory", SEEN_EVENT_COLUMNS
    )
    for seconds, ids in ((0, range(5000)), (30, [7])):
        previous_folders = state_table.folders()
        bench.send(*(delivery(seconds, event_id=str(event_id)) for event_id in ids))
        await_all(dedup.start_dedup(bench.events(), table, bench.runner))
    assert state_table.folders()[:-1] == previous_folders
    assert (
        state_table.scan(state_table.folders()[-1:]).count(),
        table.read().count(),
    ) == (1, 5000)


@pytest.mark.parametrize(
    ("newest", "ended"), [(420.000499, []), (420.0005, [timestamp_at(300.0005)])]
)
def test_session_window_closes_with_microsecond_precision(bench, newest, ended):
    bench.send(delivery(0.0005), delivery(newest, subscriber_id="S2"))
    sessions_df = monitors.subscriber_sessions(bench.events())
    await_all(bench.runner.append_files(sessions_df, "sessions", bench.output))
    assert column(bench.spark.read.parquet(bench.output), "session_end") == ended


def test_event_time_windows_and_side_output_survive_restart(bench):
    def make_delivery(publish_time: int, event_time: int) -> dict:
        return delivery(publish_time, timestamp=timestamp_at(event_time).isoformat())

    first_batch = [make_delivery(70, 10), make_delivery(70, DAY)]
    for batch in (
        first_batch,
        [make_delivery(80, 20), make_delivery(90, 2 * DAY), make_delivery(200, 180)],
    ):
        bench.send(*batch)
        await_all(
            *monitors.start_event_time_kpi(bench.events(), bench.output, bench.runner)
        )
    (kpi,) = rows(bench.spark.read.parquet(f"{bench.output}/kpi"))
    future_events_df = bench.spark.read.parquet(f"{bench.output}/future_events")
    assert (kpi["window_start"], kpi["event_count"]) == (timestamp_at(0), 2)
    assert column(future_events_df, "timestamp") == [
        timestamp_at(DAY),
        timestamp_at(2 * DAY),
    ]


def test_subscriber_is_counted_once_across_restart(bench):
    batches = [[(0, "A", 90), (1, "B", 9)], [(2, "A", 90), (3, "C", 9), (HOUR, "A", 9)]]
    for batch in batches:
        bench.send(
            *(
                delivery(s, subscriber_id=subscriber_id, latency_ms=ms)
                for s, subscriber_id, ms in batch
            )
        )
        estimates_df = monitors.active_subscribers(bench.events())
        await_all(bench.runner.append_files(estimates_df, "subscribers", bench.output))
    (row,) = rows(bench.spark.read.parquet(bench.output))
    assert list(row.values()) == ["North", timestamp_at(0), 4, 3, 1]


@pytest.mark.parametrize("first", ["tickets", "events"])
def test_evidence_join_is_independent_of_stream_arrival_order(bench, tmp_path, first):
    (tmp_path / "tower_incidents.parquet").mkdir()
    tickets_df = make_df(
        bench.spark, [make_ticket("T1", 600, None)], schemas.TOWER_INCIDENTS
    )
    producers = {
        "tickets": lambda: tickets_df.write.parquet(
            f"{tmp_path}/tower_incidents.parquet", "append"
        ),
        "events": lambda: bench.send(
            *map(delivery, (-0.000001, 0, 600, 1200, 1201, 5 * HOUR))
        ),
    }
    for side in sorted(producers, key=lambda side: side != first):
        producers[side]()
        ticket_stream = stream_table(bench.spark, str(tmp_path), "tower_incidents")
        evidence_df = monitors.incident_evidence(bench.events(), ticket_stream)
        await_all(bench.runner.append_files(evidence_df, "evidence", bench.output))
    publish_times = column(bench.spark.read.parquet(bench.output), "publish_ts")
    assert publish_times == [timestamp_at(0), timestamp_at(600), timestamp_at(1200)]


def test_evidence_join_evicts_state_that_can_no_longer_match(bench, tmp_path):
    tickets = [make_ticket("T1", seconds, None) for seconds in (0, 9 * HOUR)]
    path = f"{tmp_path}/tower_incidents.parquet"
    make_df(bench.spark, tickets, schemas.TOWER_INCIDENTS).write.parquet(path)
    bench.send(*map(delivery, (0, 60, HOUR, 9 * HOUR)))
    ticket_stream = stream_table(bench.spark, str(tmp_path), "tower_incidents")
    evidence_df = monitors.incident_evidence(bench.events(), ticket_stream, salts=1)
    query = bench.runner.append_files(evidence_df, "evidence", bench.output)
    await_all(query)
    last_event_rows, last_ticket_period_rows = 1, 2
    state_row_count = query.lastProgress.stateOperators[0].numRowsTotal
    assert state_row_count == last_event_rows + last_ticket_period_rows


def test_only_events_over_one_minute_ahead_are_classified_as_future(spark):
    event_times = [
        timestamp_at(0) + timedelta(seconds=60, microseconds=micros)
        for micros in (0, 1)
    ]
    events_df = parse_and_enrich(
        make_messages_df(
            spark, *(delivery(timestamp=ts.isoformat()) for ts in event_times)
        )
    )
    actual = [
        column(split_df, "timestamp")
        for split_df in monitors.split_future_events(events_df)
    ]
    assert actual == [event_times[:1], event_times[1:]]


def test_kafka_records_are_converted_to_deliveries(spark):
    columns = {
        "partition": schemas.LONG,
        "offset": schemas.LONG,
        "timestamp": schemas.TIMESTAMP,
        "value": schemas.BINARY,
    }
    records = [
        {
            "partition": 0,
            "offset": 1,
            "timestamp": timestamp_at(5),
            "value": delivery()["payload"],
        },
        {"partition": 1, "offset": 1, "timestamp": timestamp_at(6), "value": None},
    ]
    deliveries_df = from_kafka_records(make_df(spark, records, columns))
    assert deliveries_df.dtypes == make_messages_df(spark).dtypes
    assert len(set(column(deliveries_df, "delivery_id"))) == 2
    assert column(parse_and_enrich(deliveries_df), "publish_ts") == [timestamp_at(5)]
