"""End-to-end tests for the CLI, including sequences of commands run against the same lake."""

from collections import Counter

import pytest

from mastwatch.cli import main
from mastwatch.plans.catalogue import GOLD_REPORTS, JOBS
from mastwatch.reports.layers import layer_totals
from mastwatch.schemas import GOLD_EVENTS
from mastwatch.sinks.lake import Lake
from tests.builders import (
    DAY,
    delivery,
    make_enriched_df,
    make_messages_df,
    make_event_row,
)
from tests.checks import assert_same_rows, column, rows, run_reference_sql


def test_ingest_compact_backfill_query_and_erase_end_to_end(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    root = str(tmp_path / "lake")
    locations = {"bronze": str(tmp_path / "cold")}
    lake = Lake(spark, root, locations=locations)

    def run_cli(*args: str) -> None:
        main([*args, "--lake", root, "--location", "bronze", locations["bronze"]])

    def run_and_collect(*args: str) -> list[dict]:
        run_cli(*args, "--output", str(tmp_path / args[0]))
        return rows(spark.read.parquet(str(tmp_path / args[0])))

    run_cli("live", "--source", f"{data_dir}/bus_messages*", "--quarantine")
    run_cli("compact")
    assert_same_rows(
        rows(layer_totals(lake, count_towers=True)),
        run_reference_sql("medallion_stream", data_dir),
    )
    assert_same_rows(
        run_and_collect("reconcile"),
        run_reference_sql("delivery_reconciliation", data_dir),
    )
    assert_same_rows(
        rows(lake["quarantine"].read()),
        run_reference_sql("quarantine_rejects", data_dir),
    )

    run_cli("backfill")
    statement = "SELECT * EXCEPT (publish_date) FROM gold_time_kpi"
    assert_same_rows(
        run_and_collect("sql", statement), run_reference_sql("time_kpi", data_dir)
    )

    run_cli("erase", "--subscribers", f"{data_dir}/subscribers.parquet")
    retained = [
        event
        for event in run_reference_sql("live", data_dir)
        if event["subscriber_id"] not in ("", "S5")
    ]
    scorecard = {
        row["tower_id"]: row["event_count"]
        for row in run_and_collect("report", "tower_scorecard")
    }
    assert scorecard == Counter(event["tower_id"] for event in retained)
    assert lake["silver"].read().count() == len(retained)


def test_text_export_and_import_copy_one_date_to_another_lake(spark, tmp_path):
    input_dir, source_lake, export_dir, target_lake = (
        str(tmp_path / name) for name in "abcd"
    )
    make_messages_df(
        spark, delivery(0, event_id="wanted"), delivery(DAY)
    ).write.parquet(input_dir)
    main(["backfill", "--source", input_dir, "--lake", source_lake])
    main(
        [
            "export-text",
            "--lake",
            source_lake,
            "--date",
            "2025-03-03",
            "--output",
            export_dir,
        ]
    )
    main(["import-text", "--source", export_dir, "--lake", target_lake])
    assert column(Lake(spark, target_lake)["gold_events"].read(), "event_id") == [
        "wanted"
    ]


def test_reader_options_and_row_limit_are_passed_to_kafka(tmp_path, monkeypatch):
    def fake_stream_kafka(spark, servers, topic, options):
        raise RuntimeError(servers, topic, options)

    monkeypatch.setattr("mastwatch.cli.stream_kafka", fake_stream_kafka)
    settings = ["--option", "kafka.security.protocol", "SSL", "--max-batch-rows", "500"]
    with pytest.raises(RuntimeError) as exc_info:
        main(
            [
                "live",
                "--kafka",
                "broker:9092",
                "telemetry",
                "--lake",
                str(tmp_path),
                *settings,
            ]
        )
    expected_options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": 500}
    assert exc_info.value.args == ("broker:9092", "telemetry", expected_options)


@pytest.mark.parametrize(
    ("settings", "refusal"),
    [
        ("--kafka broker:9092 telemetry --max-batch-bytes 9", "not by bytes"),
        ("--source {} --option startingOffsets latest", "no option startingOffsets"),
        ("--source {} --max-batch-rows 1", "can't be cut"),
        ("--source {} --max-batch-rows 9 --every 1s", "yet to come"),
    ],
)
def test_unsupported_source_settings_are_rejected(spark, tmp_path, settings, refusal):
    make_messages_df(spark, delivery(), delivery()).coalesce(1).write.parquet(
        f"{tmp_path}/inbox"
    )
    with pytest.raises(ValueError, match=refusal):
        main(
            [
                "live",
                "--lake",
                f"{tmp_path}/lake",
                *settings.format(tmp_path / "inbox").split(),
            ]
        )


def test_redrive_and_expire_are_visible_through_views_in_another_session(
    spark, tmp_path, capsys
):
    lake_args = ["--lake", f"{tmp_path}/lake"]
    reader_session = spark.newSession()
    messages = delivery(0), delivery(1, latency_ms="15"), delivery(2, payload=b"\xff")
    make_messages_df(spark, *messages, delivery(9 * DAY)).write.parquet(
        f"{tmp_path}/inbox"
    )
    main(["live", "--source", f"{tmp_path}/inbox", "--quarantine", *lake_args])
    main(["views", *lake_args])
    for statement in capsys.readouterr().out.split(";")[:-1]:
        reader_session.sql(statement)

    main(["redrive", *lake_args])
    assert column(reader_session.table("gold_tower_kpi"), "event_count") == [2]
    main(["expire", *lake_args])
    assert reader_session.table("gold_events").count() == 1
    main(["export-text", *lake_args, "--output", f"{tmp_path}/text"])
    assert "not text: 1" in capsys.readouterr().out


def test_missing_lake_raises_and_is_not_created(tmp_path):
    with pytest.raises(FileNotFoundError, match="gold_events"):
        main(["report", "quality_mix", "--lake", str(tmp_path / "mistyped")])
    assert not any(tmp_path.iterdir())


def test_run_command_executes_job_by_name(spark, data_dirs, tmp_path):
    main(
        [
            "run",
            "quality_mix",
            "--data",
            data_dirs["awkward"],
            "--output",
            str(tmp_path / "mix"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "mix"))
    assert_same_rows(
        rows(output_df), run_reference_sql("quality_mix", data_dirs["awkward"])
    )


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_gold_reports_require_only_gold_columns(spark):
    events = make_enriched_df(spark, [make_event_row()]).select(*GOLD_EVENTS)
    assert all(report(events).columns for report in GOLD_REPORTS.values())
