"""Tests that the NumPy tokenizers match pure Python tokenization."""

import unicodedata
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.tasks import to_column_batches, slice_bounds
from mastwatch.llm.words import (
    tokenize_alphanumeric,
    concat_ranges,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("abAB éÉ\n\t.,7\xa0\x00ж\U0001f600", max_size=30), max_size=6)


def _extract_word_strings(words, texts):
    return [
        [
            text[s - offset : e - offset]
            for s, e in zip(words.starts[lo:hi], words.ends[lo:hi])
        ]
        for text, offset, (lo, hi) in zip(texts, words.origins, pairwise(words.bounds))
    ]


def _assert_hashes_match_words(words, expected):
    lowercased = [word.lower() for tokens in expected for word in tokens]
    pairs = set(zip(lowercased, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(lowercased)) == len(set(words.hashes.tolist()))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenize_whitespace_matches_str_split(texts):
    words = tokenize_whitespace(texts)
    expected = [text.split() for text in texts]
    assert _extract_word_strings(words, texts) == expected
    _assert_hashes_match_words(words, expected)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenize_alphanumeric_matches_unicode_categories(texts):
    runs = [
        groupby(text, lambda c: unicodedata.category(c)[0] in "LMN") for text in texts
    ]
    expected = [
        ["".join(run) for is_word, run in text_runs if is_word] for text_runs in runs
    ]
    assert _extract_word_strings(tokenize_alphanumeric(texts), texts) == expected
    _assert_hashes_match_words(tokenize_alphanumeric(texts), expected)


def test_word_hash_is_independent_of_other_texts_in_batch():
    assert (
        tokenize_alphanumeric(["word"]).hashes[0]
        == tokenize_alphanumeric(["x" * 999, "a Word!"]).hashes[-1]
    )


def test_each_ideograph_is_a_separate_token():
    assert _extract_word_strings(tokenize_alphanumeric(["ab中文cd"]), ["ab中文cd"]) == [
        ["ab", "中", "文", "cd"]
    ]


def test_concat_ranges_preserves_input_order():
    assert concat_ranges(np.array([5, 9, 2]), np.array([7, 9, 5])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_rows_are_split_into_batches_of_about_one_megabyte():
    assert slice_bounds([]) == []
    assert slice_bounds([10, 10, 3 * 2**20, 2**20, 10]) == [(0, 2), (2, 3), (3, 5)]
    batches = list(
        to_column_batches(((n, 2**19) for n in range(5)), lambda row: row[1])
    )
    assert [row_ids for row_ids, _ in batches] == [(0, 1), (2, 3), (4,)]
