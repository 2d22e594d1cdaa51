"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from mastwatch.llm import jaccard_join, queries
from mastwatch.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from mastwatch.llm.minhash import Banding, intersection_sizes
from tests.checks import group_records, rows
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    apply_random_edits,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def _assert_matches_brute_force(
    results: dict,
    texts: list[str],
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
):
    words = [text.lower().split() for text in texts]
    shingle_sets = [
        {hash(tuple(w[k : k + n])) for k in range(max(1, len(w) - n + 1))}
        for w in words
    ]
    link_counts, cluster_ids = [0] * len(texts), list(range(len(texts)))
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if min(len(left), len(right)) < 0.99 * threshold * max(
                len(left), len(right)
            ):
                continue
            if (overlap := len(left & right)) / (
                len(left) + len(right) - overlap
            ) >= threshold:
                link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
                merged = cluster_ids[a], cluster_ids[b]
                cluster_ids = [
                    min(merged) if cluster_id in merged else cluster_id
                    for cluster_id in cluster_ids
                ]
    fields = ("class_id", "class_size", "kept")
    assert [tuple(results[a][name] for name in fields) for a in range(len(texts))] == [
        (cluster_id, cluster_ids.count(cluster_id), cluster_id == a)
        for a, cluster_id in enumerate(cluster_ids)
    ]
    if count_links:
        assert [results[a]["n_links"] for a in range(len(texts))] == link_counts


def test_job_matches_brute_force(spark, data_dirs):
    records = sorted(
        read_sample_rows(data_dirs["sample"]), key=lambda record: record["doc_id"]
    )
    results = collect_by_doc_id(queries.jaccard_join(spark, data_dirs["sample"]))
    _assert_matches_brute_force(results, [record["text"] for record in records])


@pytest.mark.parametrize(
    ("block_size", "count_links"), [(8, True), (1024, True), (2, False)]
)
def test_handles_dense_clusters_transitive_chains_and_shared_passages(
    strained, block_size, count_links
):
    base = generate_text("base", 120)
    passage = generate_text("shared", 60)
    chain_words = generate_text("chain", 600).split()
    texts = [apply_random_edits(base, n % 4, n) for n in range(200)] + [
        base.upper()
    ] * 300
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)][
        ::-1
    ]
    texts += [f"{passage} {generate_text(n, 5 + n)}" for n in range(40)]
    corpus = documents(strained, texts)
    clusters_df = find_near_duplicate_clusters(
        corpus, block_size=block_size, count_links=count_links
    )
    _assert_matches_brute_force(
        collect_by_doc_id(clusters_df), texts, count_links=count_links
    )


def test_large_cluster_has_bounded_row_replication_without_link_counts(
    spark, monkeypatch
):
    row_counts = []
    original_tiles = jaccard_join._tiles

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    texts = [apply_random_edits(generate_text("base", 200), 1, n) for n in range(2000)]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts), block_size=16, count_links=False
    )
    assert "n_links" not in clusters_df.columns
    assert {(row["class_id"], row["class_size"]) for row in rows(clusters_df)} == {
        (0, 2000)
    }
    assert sum(row_counts) < 4 * len(texts)


def test_threshold_is_inclusive_and_repeated_shingles_count_once(spark):
    texts = [
        "a b c d",
        "a b c d e",
        "a b c d e f g",
        "d c b a a a a a",
        "x y z",
        "x y z w",
    ]
    results = collect_by_doc_id(
        find_near_duplicate_clusters(documents(spark, texts), n=1)
    )
    _assert_matches_brute_force(results, texts, n=1)
    assert [results[n]["n_links"] for n in range(6)] == [2, 2, 0, 2, 0, 0]


def test_lsh_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 200) == Banding(bands=31, rows=6)
    banding = Banding.for_recall(0.8, 0.9, 64)
    elements = np.random.default_rng(0).integers(
        2**64, size=(4000, 50), dtype=np.uint64
    )
    offsets = np.arange(4001) * 45
    left, right = (
        banding.hashes(e.ravel(), offsets) for e in (elements[:, :45], elements[:, 5:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.015
    )
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.1, 0.999, 8)


@pytest.mark.parametrize("pairs", [3, 3000])
def test_intersection_sizes_are_exact_for_small_and_large_batches(pairs):
    rng = np.random.default_rng(pairs)
    sets = [np.unique(rng.integers(5000, size=900)) for _ in range(40)]
    left = rng.integers(20, size=pairs)
    right = rng.integers(10, 40, size=pairs)
    expected = [np.isin(sets[a], sets[b]).sum() for a, b in zip(left, right)]
    assert intersection_sizes(sets, left, right).tolist() == expected


def test_handles_edge_case_rows(spark):
    near_duplicate_df = documents(
        spark, [{"doc_id": 9, "text": f"{LONG_TEXT} and more"}]
    )
    corpus = make_edge_case_documents(spark).unionByName(
        near_duplicate_df, allowMissingColumns=True
    )
    results = group_records(rows(find_near_duplicate_clusters(corpus)), "doc_id")
    assert [results[n,][0]["class_id"] for n in (1, 2, 3, 4, 9)] == [1, 1, 1, 4, 4]
    assert sorted((r["n_links"], r["kept"]) for r in results[5,]) == [
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert [(r["class_id"], r["kept"]) for r in results[None,]] == [(None, True)] * 2

    deduped_df = drop_near_duplicates(corpus)
    assert (deduped_df.count(), deduped_df.columns) == (7, corpus.columns)


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
