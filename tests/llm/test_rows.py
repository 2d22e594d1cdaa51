"""Tests for document filtering, bitmap membership and salted joins on skewed or duplicate keys."""

import pytest
from pyspark.sql import functions as F

from mastwatch.llm.rows import (
    select_keyed_text,
    salted_join_groups,
    filter_documents,
    with_bitmap_membership,
)
from tests.checks import column, rows
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.mark.parametrize("sieve_words", [1, 2**20])
@pytest.mark.parametrize(
    "kept", ["doc_id % 10 = 0", "doc_id % 10 != 0", "true", "false"]
)
def test_filter_returns_exactly_the_documents_marked_kept(spark, kept, sieve_words):
    session = spark.newSession()
    session.conf.set("spark.mastwatch.sieveWords", sieve_words)
    corpus = documents(session, [f"text {n % 7}" for n in range(300)])
    flags_df = select_keyed_text(corpus).withColumn("kept", F.expr(kept))
    expected = column(corpus.filter(kept), "doc_id")
    assert column(filter_documents(corpus, flags_df), "doc_id") == expected


def test_filter_distinguishes_duplicate_ids_by_text(spark):
    corpus = make_edge_case_documents(spark)
    flags_df = select_keyed_text(corpus, "lang").withColumn(
        "kept", F.col("lang").isNotNull()
    )
    filtered_df = filter_documents(corpus, flags_df)
    assert filtered_df.columns == corpus.columns
    assert sorted(rows(filtered_df), key=repr) == sorted(
        rows(corpus.dropna(subset="lang")), key=repr
    )


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = with_bitmap_membership(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    ).filter("maybe_listed")
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert candidates_df.count() < 10_100


def test_salted_join_spreads_hot_key_across_partitions(strained):
    facts_df = strained.range(0, 9000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    groups_df = facts_df.groupBy("key").agg(
        F.count("*").alias("members"), F.count("*").alias("size")
    )
    joined_df = salted_join_groups(facts_df, groups_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    results = rows(joined_df)
    assert sorted(row["id"] for row in results) == list(range(9000))
    assert all(row["size"] == (3000 if row["key"] < 0 else 1) for row in results)
    assert len({row["task"] for row in results if row["key"] < 0}) > 1
