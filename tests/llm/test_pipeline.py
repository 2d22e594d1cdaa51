"""End-to-end tests that each corpus pipeline stage removes exactly the expected documents."""

from collections import Counter

import pytest

import corpus_pipeline
from mastwatch.session import materialize_as_parquet
from tests.checks import column
from tests.llm.corpora import (
    apply_random_edits,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

ITEM_TEXT = generate_text("item", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    table(spark, item_id=[1], text=[ITEM_TEXT]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def _run_stages(spark, df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        df = materialize_as_parquet(stage(spark, df, data_dir))
        yield name, df


def test_each_stage_removes_expected_documents(spark, folder):
    languages = enumerate(["aa", "bb"] * 30)
    clean_records = [
        {"text": generate_text(n, 200, lang), "lang": lang} for n, lang in languages
    ]
    bad_texts = [
        "12345 !!!",
        clean_records[0]["text"].upper(),
        apply_random_edits(clean_records[1]["text"], 2, 0),
    ]
    bad_texts.append(
        f"{generate_text('host', 100)} {apply_random_edits(ITEM_TEXT, 3, 0)}"
    )
    records = [*clean_records, *({"text": text} for text in bad_texts)]
    corpus = documents(
        spark, [r | {"source": f"s{n % 4}"} for n, r in enumerate(records)]
    )

    *filter_outputs, (_, mixed_df) = _run_stages(spark, corpus, folder)
    remaining_ids = set(range(64))
    removed_by_stage = {}
    for name, df in filter_outputs:
        assert df.columns == corpus.columns
        removed_by_stage[name] = remaining_ids - set(column(df, "doc_id"))
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "language_id": {60},
        "exact_dedup": {0},
        "near_dedup": {62},
        "decontamination": {63},
    }
    copy_counts = Counter(column(mixed_df, "doc_id"))
    assert copy_counts.keys() <= remaining_ids and max(copy_counts.values()) == 2
    assert column(mixed_df, "mix_position") == list(range(1, 91))


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, folder):
    outputs = dict(_run_stages(spark, make_edge_case_documents(spark), folder))
    assert [df.count() for df in outputs.values()][:4] == [6, 5, 5, 5]
    assert outputs["decontamination"].columns == make_edge_case_documents(spark).columns
    assert set(column(outputs["source_mix"], "kept")) == {"kept"}


def test_empty_corpus_produces_empty_output_at_every_stage(spark, folder):
    assert [
        df.count() for _, df in _run_stages(spark, documents(spark, []), folder)
    ] == [0] * 5


def test_sample_corpus_output_has_no_duplicates_or_benchmark_items(spark, data_dirs):
    mixed_df = corpus_pipeline.run_pipeline(spark, data_dirs["sample"])
    texts = [text.lower() for text in column(mixed_df.filter("mix_epoch = 1"), "text")]
    items = [
        item["text"].lower()
        for item in read_sample_rows(data_dirs["sample"], "benchmark")
    ]
    assert len(set(texts)) == len(texts) > 700
    assert not any(item in text for item in items for text in texts)
