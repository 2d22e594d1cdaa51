"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each text a latent score. Ordered thresholds
divide that scale into grades: ``P(grade > k) = sigmoid(score - threshold[k])``. All grades share
the same weights, and the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.block_max import SparseRows
from mastwatch.llm.fitting import (
    DEFAULT_SAMPLE_LIMIT,
    SampleLimit,
    minimise,
    sample_examples,
    sigmoid,
)
from mastwatch.llm.rows import select_keyed_text
from mastwatch.llm.tasks import map_texts
from mastwatch.llm.words import Words, alphabet, code_points, mix64, tokenize_whitespace
from mastwatch.schemas import DOUBLE

_BUCKET_BITS = 18
_MAX_SHAPE_LENGTH = 12
_TEXT_BITS = 20


@dataclass(frozen=True)
class QualityModel:
    """The observed ``grades`` in ascending order, the thresholds between them, and the weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_chances(self, texts: list[str]) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = _compute_latent_scores(_extract_features(texts), self.weights)
        tail_probs = sigmoid(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return -np.diff(tail_probs, axis=1)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    l2_penalty: float = 0.03,
) -> QualityModel:
    """Fit the model on a sample of the rated documents, capped at ``sample_limit``.

    ``ratings`` has ``doc_id`` and a numeric ``grade_col``, where higher is better. Null and NaN
    ratings are ignored, and a text with several grades yields one example per grade. ``l2_penalty``
    is the regularisation strength. With only one distinct grade the model always predicts it; with
    none it predicts 0.
    """
    labels = ratings.select(
        "doc_id", F.col(grade_col).cast("double").alias("grade")
    ).dropna()
    examples = sample_examples(documents, "grade", sample_limit, labels)
    grades, ranks = np.unique(np.array(examples.labels or [0.0]), return_inverse=True)
    weights = np.zeros(2**_BUCKET_BITS)
    if len(grades) == 1:
        return QualityModel(grades, np.zeros(0), weights)
    batches = [
        (offset, _extract_features(texts)) for offset, texts in examples.in_parts()
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        spacing, weights = np.split(params, [len(grades) - 1])
        scores = np.concatenate(
            [_compute_latent_scores(features, weights) for _, features in batches]
        )
        loss, grad_scores, grad_spacing = _ordinal_loss(
            scores, spacing, ranks, examples.weights
        )
        grad_weights = l2_penalty * weights
        for offset, features in batches:
            contributions = features.values * grad_scores[offset:].take(features.rows)
            np.add.at(grad_weights, features.columns, contributions)
        return loss + l2_penalty / 2 * weights @ weights, np.append(
            grad_spacing, grad_weights
        )

    params = minimise(
        objective, np.append(np.zeros(len(grades) - 1), weights), max_steps=60
    )
    spacing, weights = np.split(params, [len(grades) - 1])
    return QualityModel(grades, _decode_thresholds(spacing), weights)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability of ``min_grade`` (default: the top grade) or better. A
    document is kept if that is at least ``min_probability``. Null and empty texts are graded on
    length alone, and identical texts get identical grades. The model has a fixed size, and no
    shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    meets_min_grade = model.grades >= (
        model.grades[-1] if min_grade is None else min_grade
    )

    def grade_batch(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        probs = broadcast_model.value.grade_chances(texts)
        return (probs * broadcast_model.value.grades).sum(axis=1), probs[
            :, meets_min_grade
        ].sum(1).clip(0, 1)

    columns = {"expected_grade": DOUBLE, "tail_probability": DOUBLE}
    graded = map_texts(select_keyed_text(documents), columns, grade_batch)
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def _decode_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert ``spacing`` (the first threshold, then the log gaps) to increasing thresholds."""
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _ordinal_loss(
    scores: np.ndarray,
    spacing: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to scores and spacing."""
    cutpoints = np.array([-np.inf, *_decode_thresholds(spacing), np.inf])
    lower = cutpoints[ranks] - scores
    upper = cutpoints[ranks + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    grad_lower = sample_weights * (sigmoid(lower) + 1 / gap_factor - 1)
    grad_upper = sample_weights * (1 - sigmoid(-upper) - 1 / gap_factor)
    grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
        ranks + 1, grad_upper, len(cutpoints)
    )
    grad_spacing = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
        1, np.exp(spacing[1:])
    )
    return sample_weights @ losses, -grad_lower - grad_upper, grad_spacing


def _compute_latent_scores(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    products = features.values * weights.take(features.columns)
    return np.bincount(features.rows, products, features.height)


def _extract_features(texts: list[str]) -> SparseRows:
    """Return square-rooted frequencies of words, shapes and n-gram repeats, plus a length bucket."""
    words = tokenize_whitespace(texts)
    text_ids = words.owners().astype(np.uint64)
    word_counts = np.diff(words.bounds)
    shapes = _encode_word_shapes(texts, words)
    shape_bigrams = mix64(shapes) + _lag_within_text(shapes, words)
    feature_hashes = [words.hashes, mix64(shapes), mix64(shape_bigrams)]
    flat_indices = [
        text_ids << _BUCKET_BITS | hashes >> (64 - _BUCKET_BITS)
        for hashes in feature_hashes
    ]
    flat_indices, counts = np.unique(
        np.concatenate(flat_indices).view(np.int64), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, 2**_BUCKET_BITS)

    bigrams = mix64(words.hashes * 3 + _lag_within_text(words.hashes, words))
    trigrams = mix64(words.hashes * 3 + _lag_within_text(bigrams, words))
    repeat_rates = [
        _count_repeated_ngrams(text_ids, ngrams, word_counts) / word_counts.clip(min=1)
        for ngrams in (bigrams, trigrams)
    ]
    all_rows = np.arange(len(texts))
    ones = np.ones(len(texts), int)
    return SparseRows(
        len(texts),
        np.concatenate([rows, all_rows, all_rows, all_rows]).astype(np.int32),
        np.concatenate([columns, 0 * ones, ones, 2 + np.log2(word_counts + 1)]).astype(
            np.int32
        ),
        np.sqrt(
            np.concatenate([counts / word_counts[rows], *repeat_rates, ones / 4]),
            dtype=np.float32,
        ),
    )


def _lag_within_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    shifted = np.append(np.uint64(0), values)
    shifted[words.bounds] = 0
    return shifted[:-1]


def _count_repeated_ngrams(
    text_ids: np.ndarray, ngrams: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Count, per text, the n-grams that already occurred earlier in that text."""
    sorted_keys = np.sort(text_ids << (64 - _TEXT_BITS) | ngrams >> _TEXT_BITS)
    repeat_text_ids = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> (
        64 - _TEXT_BITS
    )
    return np.bincount(repeat_text_ids.view(np.int64), minlength=len(word_counts))


def _encode_word_shapes(texts: list[str], words: Words) -> np.ndarray:
    """Encode each word's length bucket and the classes of its first, middle and last characters."""
    codes, _ = code_points(texts)
    shapes = np.uint64((words.ends - words.starts).clip(max=_MAX_SHAPE_LENGTH) // 3 + 1)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 20 ^ _character_classes().take(codes[positions])
    return shapes


@cache
def _character_classes() -> np.ndarray:
    """Map code points to uppercase, other letter or digit. Any other character is its own class."""
    classes = np.arange(len(alphabet("L")), dtype=np.uint32)
    is_upper = np.strings.isupper(classes.view("U1"))
    classes[alphabet("LM") != 0], classes[alphabet("N") != 0] = ord("a"), ord("0")
    classes[is_upper] = ord("A")
    return classes
