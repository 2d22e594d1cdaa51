"""Scalability tests for physical query plans and data skew handling."""

import random
import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mastwatch import session
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import running_totals, with_lead_values
from mastwatch.plans.catalogue import JOBS
from mastwatch.schemas import LONG
from tests.builders import HOUR, make_df, make_event_row, make_ticket, write_tables
from tests.checks import (
    FIRST_PARSE_PATTERN,
    assert_same_rows,
    column,
    group_records,
    rows,
    run_reference_sql,
)


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, data_dirs, explain):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda job: explain(JOBS[job](verbose_session, data_dirs["sample"]))


@pytest.mark.parametrize("job", ["tower_kpi", "time_kpi", "reject_reasons"])
def test_messages_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    plan, job
):
    plan_text = plan(job)
    assert len(re.findall(FIRST_PARSE_PATTERN, plan_text)) == 1
    assert plan_text.count("Exchange") == 1
    assert "partial_count" in plan_text
    assert "Python" not in plan_text


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("tower_scorecard")
    assert (
        "GreaterThanOrEqual(packet_loss,0.0)"
        in re.search(r"PushedFilters: .*", plan_text)[0]
    )
    assert "message_id" not in re.search(r"ReadSchema: .*", plan_text)[0]


@pytest.mark.parametrize("job", ["worst_towers_by_province", "stratified_event_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan(job))


def make_skewed_df(spark):
    return spark.range(0, 30_000, 1, 10).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key"
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, strained, explain):
    def build_join(spark_session):
        return LookupTable(spark_session.range(100).toDF("key"), ["key"]).attach(
            make_skewed_df(spark_session)
        )

    assert "BroadcastHashJoin" in explain(build_join(spark))
    assert "Broadcast" not in explain(build_join(strained))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    dimension_df = strained.range(0, 5000, 3).selectExpr("id AS key", "-id AS value")
    salted_df = LookupTable(dimension_df, ["key"]).attach(make_skewed_df(strained), how)
    unsalted_df = make_skewed_df(strained).join(dimension_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salted_lookup_spreads_identical_rows_across_partitions(strained):
    joined_df = LookupTable(strained.range(5000).toDF("key"), ["key"]).attach(
        make_skewed_df(strained)
    )
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    assert len(set(column(hot_key_df, "task"))) > 2


@pytest.fixture(params=[3, 7, 600])
def series(request, strained):
    rng = random.Random(request.param)
    records = [
        {
            "key": rng.choice([0, 1, 1, 1, 1, 2]),
            "at": position,
            "value": rng.randrange(100),
        }
        for position in range(request.param)
    ]
    return make_df(strained, records, dict.fromkeys(("key", "at", "value"), LONG))


def test_running_totals_accumulate_across_partitions(series):
    totals = rows(running_totals(series, ["key"], ["at"], ["value"]).orderBy("at"))
    assert len(totals) == series.count()
    for group in group_records(totals, "key").values():
        expected = list(accumulate(row["value"] for row in group))
        assert [row["value_through"] for row in group] == expected
        assert {row["value_total"] for row in group} == {expected[-1]}


def test_lead_values_cross_partition_boundaries(series):
    lead_rows = rows(
        with_lead_values(series, ["key"], ["at"], "at", ["next", "after"]).orderBy("at")
    )
    assert len(lead_rows) == series.count()
    for group in group_records(lead_rows, "key").values():
        positions = [*(row["at"] for row in group), None, None]
        assert [row["next"] for row in group] == positions[1:-1]
        assert [row["after"] for row in group] == positions[2:]


def test_incident_impact_is_exact_with_many_overlapping_tickets_on_one_tower(
    spark, tmp_path
):
    rng = random.Random(0)
    events = [
        make_event_row(
            rng.randrange(2 * HOUR),
            subscriber_id=f"S{n % 40}",
            latency_ms=rng.choice([9, 90]),
        )
        for n in range(600)
    ]
    open_times = [rng.randrange(HOUR) for _ in range(400)]
    tickets = [
        make_ticket("T1", opened, opened + rng.randrange(HOUR // 2))
        for opened in open_times
    ]
    data_dir = write_tables(tmp_path, network_events=events, tower_incidents=tickets)
    assert_same_rows(
        rows(JOBS["incident_impact"](spark, data_dir)),
        run_reference_sql("incident_impact", data_dir),
    )


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    configured_session = spark.newSession()
    configured_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    configured_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = session.materialize_as_parquet(configured_session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in name for name in files)


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
