"""Tests for exact deduplication: SQL parity, hash collisions, bucket overflow and edge cases."""

import hashlib

import duckdb
import pytest

from mastwatch.llm import queries
from mastwatch.llm.exact_dedup import build_index, drop_duplicates, find_duplicates
from mastwatch.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.checks import as_rows, assert_same_rows, group_records, rows
from tests.llm.corpora import collect_by_doc_id, documents, make_edge_case_documents


def _run_reference_sql(corpus) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register("documents", corpus.toArrow())
        return as_rows(conn.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table())


def test_job_matches_reference_sql(spark, data_dirs):
    result_df = queries.exact_dedup(spark, data_dirs["sample"])
    assert_same_rows(
        rows(result_df),
        _run_reference_sql(queries.read_table(spark, data_dirs["sample"])),
    )


def test_case_folding_is_ascii_only(spark):
    corpus = documents(
        spark, ["Été Ab", "ÉTé aB", "été ab", "ab", "AB", "ab ", "\u212a", "k"]
    )
    results = collect_by_doc_id(find_duplicates(corpus))
    assert [results[n]["keep_id"] for n in range(8)] == [1, 1, 2, 4, 4, 5, 6, 7]
    assert results[0]["text_sha256"] == hashlib.sha256("Été ab".encode()).hexdigest()
    assert all(row["kept"] for row in rows(find_duplicates(corpus, fold_case=False)))


@pytest.mark.parametrize("key_bits", [2, 62])
def test_hash_collisions_and_bucket_overflow_do_not_affect_results(strained, key_bits):
    corpus = documents(
        strained, ["Hot" if n % 3 == 0 else f"t{n % 700}" for n in range(3000)]
    )
    result_df = find_duplicates(corpus, bucket_capacity=100, key_bits=key_bits)
    assert_same_rows(rows(result_df.drop("text_hash")), _run_reference_sql(corpus))


def test_splits_only_buckets_over_capacity(spark):
    keys_df = (
        spark.range(256).filter("id < 16 OR id IN (100, 200)").selectExpr("id AS key")
    )
    index = build_index(keys_df.union(keys_df), bucket_capacity=8, key_bits=8)
    slots_by_bucket = group_records(rows(index.directory), "bucket", "local_depth")
    assert index.depth == 5
    assert {bucket: len(slots) for bucket, slots in slots_by_bucket.items()} == {
        (0, 5): 1,
        (8, 5): 1,
        (16, 4): 2,
        (32, 3): 4,
        (64, 2): 8,
        (128, 1): 16,
    }


def test_handles_edge_case_rows(spark):
    results = group_records(
        rows(find_duplicates(make_edge_case_documents(spark))), "doc_id"
    )
    assert [(r["keep_id"], r["group_size"], r["kept"]) for r in results[1,]] == [
        (2, 2, False)
    ]
    assert sorted((r["group_size"], r["kept"]) for r in results[5,]) == [
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert [(r["keep_id"], r["kept"]) for r in results[None,]] == [(None, True)] * 2

    deduped_df = drop_duplicates(make_edge_case_documents(spark))
    assert (deduped_df.count(), deduped_df.columns) == (
        8,
        make_edge_case_documents(spark).columns,
    )


def test_prefers_non_null_id_and_handles_empty_corpus(spark):
    corpus = documents(
        spark, [{"doc_id": None, "text": "a"}, {"doc_id": -7, "text": "A"}]
    )
    assert list(collect_by_doc_id(drop_duplicates(corpus))) == [-7]
    assert drop_duplicates(documents(spark, [])).count() == 0
