"""Tests for exact top-k search and held-out toxicity accuracy, using synthetic toxic words."""

import random
import zlib
from statistics import mean

import numpy as np
import pytest

from mastwatch.llm import queries
from mastwatch.llm.block_max import BlockMaxIndex, SparseRows
from mastwatch.llm.toxicity import fit_toxicity_model, score_toxicity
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

TOXIC_WORDS = ["grobnik", "zlorp", "fnargle", "blatz", "skrunk"]


def _to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0])


def _fit_model(spark, extra_toxic_texts=()):
    toxic_suffixes = [
        " ".join(random.Random(n).sample(TOXIC_WORDS, 2)) * (n % 8 == 0)
        for n in range(800)
    ]
    texts = [
        f"{generate_text(n, 80)} {suffix}" for n, suffix in enumerate(toxic_suffixes)
    ]
    toxic_flags = [int(bool(text)) for text in (*toxic_suffixes, *extra_toxic_texts)]
    labels = table(spark, doc_id=list(range(len(toxic_flags))), toxic=toxic_flags)
    return fit_toxicity_model(documents(spark, [*texts, *extra_toxic_texts]), labels)


@pytest.fixture(scope="module")
def model(spark):
    return _fit_model(spark)


@pytest.mark.parametrize(
    ("density", "block_size", "k"), [(0.02, 8, 5), (0.3, 64, 15), (0.01, 1, 99)]
)
def test_block_max_index_matches_brute_force(density, block_size, k):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (700, 40)) * (rng.random((700, 40)) < density) / 16
    indexed_vectors = dense[:500]
    query_vectors = dense[500:]
    index = BlockMaxIndex(_to_sparse_rows(indexed_vectors), 40, block_size)
    neighbour_ids, similarities = index.nearest(_to_sparse_rows(query_vectors), k)

    dot_products = query_vectors @ indexed_vectors.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    assert np.array_equal(similarities, np.take_along_axis(dot_products, top_k, axis=1))
    assert np.array_equal(neighbour_ids, np.where(similarities > 0, top_k, -1))


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, data_dirs):
    results = collect_by_doc_id(queries.toxicity(spark, data_dirs["large"]))
    labelled = [
        label | results[label["doc_id"]]
        for label in read_sample_rows(data_dirs["large"], "labels")
    ]
    held_out = [r for r in labelled if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    toxic_scores, benign_scores = (
        np.array([r["score"] for r in held_out if r["toxic"] == y]) for y in (1, 0)
    )
    assert held_out == [r for r in labelled if r["held_out"]]
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in results.values())
    assert np.sign(toxic_scores[:, None] - benign_scores).mean() / 2 + 0.5 > 0.95
    assert mean(r["toxic"] for r in held_out if r["predicted"]) > 0.95
    assert mean(r["predicted"] for r in held_out if r["toxic"]) > 0.85
    assert mean(r["score"] - r["toxic"] for r in held_out) == pytest.approx(0, abs=0.02)


def test_score_returns_nearest_examples_and_top_terms(model):
    benign_text = generate_text("new", 500)
    scores, examples, terms = model.score(
        [f"{benign_text} Zlorp, zlorp BLATZ!", generate_text("x", 500)]
    )
    assert scores[0] > 0.9 > 0.05 > scores[1]
    assert terms[0][:2] == ["Zlorp", "BLATZ"]
    assert [(doc_id % 8, is_toxic) for doc_id, is_toxic, _ in examples[0]] == [
        (0, True)
    ] * 3


def test_near_duplicate_toxic_examples_do_not_dominate_model(spark):
    spam = generate_text("spam", 200, "bb")
    model = _fit_model(
        spark, [f"{apply_random_edits(spam, 2, n)} grobnik" for n in range(400)]
    )
    scores, _, _ = model.score(
        [f"{generate_text('new', 80)} zlorp blatz", generate_text("new", 200, "bb")]
    )
    assert scores[0] > 0.9 > 0.05 > scores[1]


def test_handles_edge_case_rows_and_labels(spark, model):
    results = rows(score_toxicity(make_edge_case_documents(spark), model))
    assert len(results) == 10 and all(0 < row["score"] < 0.05 for row in results)
    assert model.score([LONG_TEXT + " zlorp skrunk" * 500])[0] > 0.9

    labels = table(
        spark, doc_id=[1, 4, 5, 5, 5, None, 77], toxic=[0, None, 1, 1, 0, 1, 1]
    )
    edge_case_model = fit_toxicity_model(make_edge_case_documents(spark), labels)
    assert all(
        0 < row["score"] < 1
        for row in rows(
            score_toxicity(make_edge_case_documents(spark), edge_case_model)
        )
    )


def test_falls_back_to_base_rate_with_too_few_labels(spark):
    corpus = documents(spark, [generate_text(n, 10) for n in range(8)])
    labels = table(spark, doc_id=list(range(8)), toxic=[0] * 8)
    assert fit_toxicity_model(corpus, labels).score(["ka"])[0] == pytest.approx(
        0.1, abs=1e-3
    )
    untrained_model = fit_toxicity_model(documents(spark, []), labels.limit(0))
    assert {row["score"] for row in rows(score_toxicity(corpus, untrained_model))} == {
        0.5
    }
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0
