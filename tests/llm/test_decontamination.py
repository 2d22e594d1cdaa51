"""Tests for decontamination against a reference edit distance, using synthetic benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm import queries
from mastwatch.llm.cgk import WalkHashes, find_closest_passage
from mastwatch.llm.decontamination import (
    DEFAULT_MATCH_CONFIG,
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.checks import rows
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    apply_random_edits,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)


def _edit_distance(item: list, text: list, anywhere: bool = True) -> int:
    row = [0 if anywhere else n for n in range(len(text) + 1)]
    for n, item_word in enumerate(item, 1):
        prev_row, row = row, [n]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row) if anywhere else row[-1]


def _make_benchmark(spark, texts):
    return table(spark, item_id=list(range(len(texts))), text=texts)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
@settings(deadline=None, database=None)
def test_bit_vector_search_matches_reference_edit_distance(item, text):
    edits, start, end = find_closest_passage(item, text)
    assert (
        edits
        == _edit_distance(item, text)
        == _edit_distance(item, text[start:end], anywhere=False)
    )


def test_cgk_embedding_keeps_hamming_distance_low_for_shifted_text():
    words = np.random.default_rng(0).integers(2, 2**32, 65, dtype=np.uint32)
    embeddings = WalkHashes.draw(64, range(200)).embed(
        np.stack([words[:-1], words[1:], words[:0:-1]])
    )
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.3
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


@pytest.mark.parametrize("rate", [0, 0.1, 0.2, 0.4])
def test_search_meets_target_recall_at_max_edit_rate(rate):
    config = MatchConfig(max_edit_rate=rate, target_recall=0.97)
    rng = random.Random(rate)
    items = [generate_text(f"item{n}", rng.randint(5, 150)) for n in range(400)]
    copies = [
        apply_random_edits(item, config.edits(len(item.split())), n)
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(n, n % 50)} {copy} {generate_text(-n - 1, n % 7)}"
        for n, copy in enumerate(copies)
    ]
    results = ItemIndex(list(range(400)), items, config).search(texts)
    hits = sum(
        n in [match[0] for match in matches] for n, matches in enumerate(results)
    )
    assert hits >= (0.97 if rate else 1) * 400


def test_search_matches_brute_force():
    items = [generate_text(f"item{n}", 10 + 4 * n) for n in range(8)]
    texts = [
        f"{generate_text(n, 9)} {apply_random_edits(items[n % 8], n // 8, n)} {generate_text(n, 5)}"
        for n in range(96)
    ]
    results = ItemIndex(list(range(8)), items, DEFAULT_MATCH_CONFIG).search(texts)
    expected = {
        (n, item_id, edits)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (edits := _edit_distance(item, text.split())) <= len(item) // 5
    }
    assert {
        (n, *match[:2]) for n, matches in enumerate(results) for match in matches
    } == expected
    assert 30 < len(expected) < 90


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, data_dirs):
    items = [
        item["text"].lower()
        for item in read_sample_rows(data_dirs["sample"], "benchmark")
    ]
    results = collect_by_doc_id(queries.decontamination(spark, data_dirs["sample"]))
    for record in read_sample_rows(data_dirs["sample"]):
        expected_count = sum(item in record["text"].lower() for item in items)
        assert results[record["doc_id"]]["n_items"] == expected_count
    assert any(row["contaminated"] for row in results.values())


def test_match_reports_character_offsets_and_never_spans_texts():
    index = ItemIndex([7], ["What is the tallest tower in town?"], DEFAULT_MATCH_CONFIG)
    texts = ["what is the tallest", "tower in town"]
    texts.append("É\U0001f600: WHAT is, the tallest tower in town.")
    assert index.search(texts) == [[], [], [(7, 0, 4, len(texts[2]) - 1)]]


def test_results_are_independent_of_benchmark_block_size(spark):
    items = [generate_text(f"item{n}", 20) for n in range(6)]
    corpus = documents(
        spark, [f"{items[0]} {items[5]} {items[3]}", items[2], generate_text(1, 50)]
    )
    baseline = collect_by_doc_id(
        find_contamination(corpus, _make_benchmark(spark, items))
    )
    assert baseline == collect_by_doc_id(
        find_contamination(corpus, _make_benchmark(spark, items), block_bytes=400)
    )
    assert [[m["item_id"] for m in baseline[n]["matches"]] for n in range(3)] == [
        [0, 3, 5],
        [2],
        [],
    ]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    benchmark = table(
        spark,
        item_id=[1, 1, None, 3, 4, 5],
        text=[suffix, suffix, suffix, None, "", "12"],
    )
    results = rows(find_contamination(make_edge_case_documents(spark), benchmark))
    assert len(results) == 10
    assert [
        (row["doc_id"], row["n_items"]) for row in results if row["contaminated"]
    ] == [(4, 2)]
    assert drop_contaminated(make_edge_case_documents(spark), benchmark).count() == 9


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = _make_benchmark(spark, [generate_text(1, 20)])
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 20)]), benchmark.limit(0)
        ).count()
        == 1
    )
