"""Tests for source mixing against reference targets and fair queuing order computed in Python."""

from collections import Counter
from itertools import cycle

import pytest

from mastwatch.llm import queries
from mastwatch.llm.mixing import assign_cyclic_weights, mix_sources
from tests.checks import column, group_records, rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)


def _compute_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets, uncapped = {}, dict(weights)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = [
            name
            for name, weight in uncapped.items()
            if weight * budget_per_weight > max_epochs * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * budget_per_weight for name, weight in uncapped.items()
            }
        for name in capped:
            targets[name] = max_epochs * sizes[name]
            del uncapped[name]
    return targets


def _make_skewed_documents(spark):
    sources = ["hot", "a", "hot", "b", "hot", None]
    records = [
        {"text": generate_text(n, 1 + n % 17), "source": sources[n % 6]}
        for n in range(900)
    ]
    return documents(spark, records)


def test_job_meets_source_targets_within_one_document(spark, data_dirs):
    corpus = read_sample_rows(data_dirs["sample"])
    usage = collect_by_doc_id(queries.source_mix(spark, data_dirs["sample"]))
    sizes = Counter()
    for record in corpus:
        assert usage[record["doc_id"]]["size"] == len(record["text"].encode().split())
        sizes[record["source"]] += usage[record["doc_id"]]["size"]
    weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    targets = _compute_targets(sizes, weights, 1.5 * sizes.total(), 2)

    assert len(usage) == len(corpus)
    for (source,), group in group_records(list(usage.values()), "source").items():
        assert group[0]["source_size"] == sizes[source]
        assert group[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in group) - targets[source]) <= max(
            r["size"] for r in group
        )
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in group)


def test_schedule_follows_weighted_fair_queuing_up_to_budget(strained):
    weights = table(
        strained, source=["hot", "a", "b", None], weight=[1.0, 9.0, 1.0, 0.5]
    )
    mix = mix_sources(
        _make_skewed_documents(strained), weights, budget_share=0.9, max_epochs=2
    )
    usage = rows(mix.usage())
    targets = {r["source"]: r["target"] for r in usage}
    budget = 0.9 * sum(r["size"] for r in usage)
    schedule = sorted(rows(mix.schedule), key=lambda entry: entry["position"])

    cumulative_sizes, finish_times = Counter(), []
    for entry in schedule:
        cumulative_sizes[entry["queue"]["source"]] += entry["size"]
        finish_times.append(
            cumulative_sizes[entry["queue"]["source"]]
            / targets[entry["queue"]["source"]]
        )
    assert [entry["position"] for entry in schedule] == list(
        range(1, len(schedule) + 1)
    )
    assert finish_times == sorted(finish_times)
    assert budget - 17 < cumulative_sizes.total() <= budget
    assert {r["copies"] for r in usage if r["source"] == "a"} == {2}
    assert {r["copies"] for r in usage if r["source"] == "b"} == {1, 2}
    assert {r["copies"] for r in usage if r["source"] == "hot"} == {0, 1}


def test_mix_depends_on_seed_but_not_partitioning(spark, strained):
    def get_selected_ids(corpus, seed):
        usage_df = mix_sources(
            corpus, assign_cyclic_weights(corpus, [1]), 0.5, seed=seed
        ).usage()
        return column(usage_df.filter("taken > 0"), "doc_id")

    baseline_ids = get_selected_ids(_make_skewed_documents(spark), 1)
    assert baseline_ids == get_selected_ids(
        _make_skewed_documents(strained).repartition(7), 1
    )
    assert baseline_ids != get_selected_ids(_make_skewed_documents(spark), 2)


def test_weights_cycle_by_code_point_with_null_last(spark):
    corpus = documents(
        spark, [{"source": name} for name in ["b", None, "é", "B", "", "b"]]
    )
    weights = {
        row["source"]: row["weight"]
        for row in rows(assign_cyclic_weights(corpus, [3, 1, 2]))
    }
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(spark):
    weights = table(spark, source=["a", "b", "unknown"], weight=[1.0, None, 5.0])
    usage = rows(
        mix_sources(
            _make_skewed_documents(spark), weights, budget_share=3, max_epochs=2
        ).usage()
    )
    assert all(row["copies"] == (2 if row["source"] == "a" else 0) for row in usage)


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark)
    mix = mix_sources(
        corpus, assign_cyclic_weights(corpus, [1]), budget_share=2, max_epochs=2
    )
    usage = rows(mix.usage())
    mixed_df = mix.documents(corpus)
    assert sorted(row["size"] for row in usage) == [
        0,
        0,
        0,
        4,
        40,
        40,
        40,
        40,
        40,
        250_000,
    ]
    assert all(row["taken"] == 2 * row["size"] for row in usage)
    assert column(mixed_df, "mix_position") == list(range(1, 15))
    assert set(mixed_df.columns) == {*corpus.columns, "mix_epoch"}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = queries.build_standard_mix(documents(spark, texts))
    assert [(row["target"], row["taken"]) for row in rows(mix.usage())] == [
        (0, 0)
    ] * len(texts)
    assert mix.documents(documents(spark, texts)).count() == 0
