"""Tests that token counts match the tokenizer libraries on both cache hits and misses."""

import os

import pytest
import sentencepiece
import tokenizers

from mastwatch.llm import queries
from mastwatch.llm.token_counts import Vocabulary, count_tokens
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    read_sample_rows,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_TEXTS = [
    "It's  a\ttest\r\n\x0b\x0c isn 't it ",
    "It's a test isn 't it",
    "a<|endoftext|>b <|ENDOFTEXT|> <|endof text|> <s>",
    "e\u0301 e \u0301 ΟΔΟΣ Σ İ \u00a0x\u2003y\x1cz\x85 2025!!",
    "\U0001f600" * 40 + "中文" + "x" * 3000,
]


def _expected_token_counts(name: str, texts: list[str | None]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return [
            len(sentencepiece.SentencePieceProcessor(path).encode(t or ""))
            for t in texts
        ]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_job_matches_tokenizer_library(spark, data_dirs):
    records = read_sample_rows(data_dirs["sample"])
    results = collect_by_doc_id(queries.token_counts(spark, data_dirs["sample"]))
    for record, count in zip(
        records,
        _expected_token_counts(WORDS, [r["text"] for r in records]),
        strict=True,
    ):
        expected = [len(record["text"].encode()), count, count > 2048]
        assert list(results[record["doc_id"]].values()) == [record["doc_id"], *expected]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_token_counts_are_exact_for_edge_case_texts(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, None, "", " "]
    vocabulary = Vocabulary.load(name)
    results = collect_by_doc_id(
        count_tokens(documents(spark, texts), vocabulary, str(tmp_path))
    )
    assert [
        results[n]["n_tokens"] for n in range(len(texts))
    ] == _expected_token_counts(name, texts)
    assert vocabulary.splits_at_blanks() == (name == WORDS)


def test_only_distinct_cache_misses_are_tokenized_and_stored(strained, tmp_path):
    def run_with_cache(texts: list[str], name: str = WORDS) -> tuple[list[bool], int]:
        corpus = documents(strained, texts)
        results = collect_by_doc_id(
            count_tokens(corpus, Vocabulary.load(name), str(tmp_path))
        )
        assert [
            results[n]["n_tokens"] for n in range(len(texts))
        ] == _expected_token_counts(name, texts)
        cache_size = strained.read.parquet(
            str(tmp_path), recursiveFileLookup=True
        ).count()
        return [results[n]["from_cache"] for n in range(len(texts))], cache_size

    assert run_with_cache(["one two", " one\n two", "three"] * 300) == (
        [False] * 900,
        2,
    )
    assert run_with_cache(["one  two", "four five six"]) == ([True, False], 3)
    assert run_with_cache(["three", "four five six"]) == ([True, True], 3)
    assert run_with_cache(["three"], BYTES) == ([False], 4)


def test_handles_edge_case_rows(spark, tmp_path):
    vocabulary = Vocabulary.load(WORDS)
    texts = [record["text"] for record in EDGE_CASE_RECORDS]
    results = rows(
        count_tokens(make_edge_case_documents(spark), vocabulary, str(tmp_path))
    )
    expected = zip(
        [len((text or "").encode()) for text in texts],
        _expected_token_counts(WORDS, texts),
    )
    assert sorted((row["n_bytes"], row["n_tokens"]) for row in results) == sorted(
        expected
    )
    assert count_tokens(documents(spark, []), vocabulary, str(tmp_path)).count() == 0


def test_rejects_unsupported_vocabulary_file_extension():
    with pytest.raises(ValueError, match="ends in none of"):
        Vocabulary.load("README.md")
