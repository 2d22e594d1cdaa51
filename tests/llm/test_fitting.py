"""Tests for size-limited sampling of labelled examples and for optimiser convergence."""

from collections import Counter

import numpy as np
import pytest

from mastwatch.llm.fitting import SampleLimit, minimise, sample_examples
from tests.llm.corpora import documents, generate_text


def _make_skewed_corpus(spark):
    records = [
        {"text": generate_text(n, 20), "lang": "aa" if n % 20 else "bb"}
        for n in range(2000)
    ]
    return documents(spark, records + records[:1] * 500 + [{"text": "unlabelled"}])


def test_sample_is_class_balanced_and_weighted_by_distinct_text_counts(spark, strained):
    examples = sample_examples(
        _make_skewed_corpus(spark), "lang", SampleLimit(rows=160)
    )
    is_minority = np.array(examples.labels) == "bb"
    assert len(set(examples.texts)) == 160
    assert 60 <= Counter(examples.labels)["bb"] <= 100
    assert examples.weights[is_minority].sum() / 160 == pytest.approx(0.05)

    resampled = sample_examples(
        _make_skewed_corpus(strained).repartition(7), "lang", SampleLimit(rows=160)
    )
    assert (resampled.ids, resampled.texts) == (examples.ids, examples.texts)


def test_sample_respects_byte_limit(spark):
    examples = sample_examples(
        _make_skewed_corpus(spark), "lang", SampleLimit(bytes=5000)
    )
    assert 4800 < sum(len(text.encode()) for text in examples.texts) <= 5000


def test_optimiser_converges_on_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1000, 10)
    optimum = np.arange(10.0)
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        0 * optimum,
        500,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
