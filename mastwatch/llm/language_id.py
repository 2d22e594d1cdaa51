"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

A text is represented by the mean of its character n-gram embeddings, which a linear softmax layer
maps to probabilities. Both are trained by stochastic gradient descent. A holdout set from the
sample is then used to calibrate the probabilities by temperature scaling and to choose the
rejection threshold.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.fitting import (
    DEFAULT_SAMPLE_LIMIT,
    SampleLimit,
    sample_examples,
    softmax,
)
from mastwatch.llm.rows import select_keyed_text, filter_documents
from mastwatch.llm.tasks import map_texts, slice_bounds
from mastwatch.llm.words import alphabet, code_points
from mastwatch.schemas import BOOLEAN, DOUBLE, STRING

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_EXCERPT_LENGTH_RANGE = (16, 512)
_EXCERPT_BATCH_SIZE = 2000
_SUBWORD_BATCH_SIZE = 2**13
_HOLDOUT_ONE_IN = 8
_THRESHOLD_RANGE = (0.5, 0.9)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each step trains on one random excerpt of a text.

    ``false_rejections`` is the acceptable rejection rate for texts in a known language.
    """

    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 6000
    learning_rate: float = 0.2
    false_rejections: float = 0.001
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on :class:`TrainingConfig` and the sample, not the corpus."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = _THRESHOLD_RANGE[0]

    def logits(self, texts: list[str]) -> np.ndarray:
        """Compute logits per text and language from each text's mean subword embedding."""
        means = np.zeros((len(texts), self.embeddings.shape[1]))
        for mean, subwords in zip(
            means, _hash_subwords(texts, len(self.embeddings)), strict=True
        ):
            for offset in range(0, len(subwords), _SUBWORD_BATCH_SIZE):
                vectors = self.embeddings.take(
                    subwords[offset : offset + _SUBWORD_BATCH_SIZE], axis=0
                )
                mean += np.ones(len(vectors), np.float32) @ vectors / len(subwords)
        return np.einsum("td,dl->tl", means, self.output)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and a rejection flag."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        probabilities = softmax(self.logits(texts) / self.temperature)
        has_letter = np.fromiter(map(_has_letter, texts), bool, len(texts))
        labels = [*self.languages, UNDETERMINED]
        scores = np.where(has_letter, probabilities.max(axis=1), 0.0)
        best_indices = np.where(has_letter, probabilities.argmax(axis=1), -1)
        return (
            [labels[index] for index in best_indices],
            scores,
            scores < self.threshold,
        )


def fit_language_model(
    documents: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> LanguageModel:
    """Train a model to predict ``lang`` on a language-balanced sample capped by ``sample_limit``.

    Rows with no language or no letters are ignored. If no rows remain, the model has no languages
    and rejects every text.
    """
    examples = sample_examples(documents, "lang", sample_limit)
    valid_examples = [
        pair for pair in zip(examples.texts, examples.labels) if _has_letter(pair[0])
    ]
    languages = sorted({language for _, language in valid_examples})
    train_texts = {language: [] for language in languages}
    holdout = []
    for text, language in valid_examples:
        if train_texts[language] and zlib.crc32(text.encode()) % _HOLDOUT_ONE_IN == 0:
            holdout.append((text, languages.index(language)))
        else:
            train_texts[language].append(text)
    model = LanguageModel(languages, *_train_sgd(list(train_texts.values()), config))
    return _calibrate_model(model, holdout, config) if holdout else model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang_pred``, its calibrated ``score`` and ``rejected``.

    Rejected texts still report their most likely language. Ties are broken in code point order.
    Null, empty and letterless texts are labelled ``und`` with score 0 and rejected. No shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    columns = {"lang_pred": STRING, "score": DOUBLE, "rejected": BOOLEAN}
    return map_texts(
        select_keyed_text(documents),
        columns,
        lambda texts: broadcast_model.value.predict(texts),
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents that the model rejects, preserving all columns."""
    predictions = identify_languages(documents, model).withColumn(
        "kept", ~F.col("rejected")
    )
    return filter_documents(documents, predictions)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_subwords(texts: list[str], num_buckets: int) -> list[np.ndarray]:
    """Hash each text's character n-grams to buckets, treating word boundaries as characters."""
    codes, offsets = code_points(texts)
    letters = np.append(
        alphabet("LM").take(codes), np.zeros(_MAX_SUBWORD_LENGTH, np.uint32)
    )
    is_letter, size = letters != 0, len(codes)
    bucket_ids = np.empty((size, _MAX_SUBWORD_LENGTH), np.uint32)
    valid = np.empty((size, _MAX_SUBWORD_LENGTH), bool)
    rolling_hash = np.ones(size, np.uint32)
    within_word = True
    has_letter = False
    for shift in range(_MAX_SUBWORD_LENGTH):
        rolling_hash = (rolling_hash + letters[shift : shift + size]) * np.uint32(
            0x9E3779B1
        )
        rolling_hash ^= rolling_hash >> 15
        has_letter = has_letter | is_letter[shift : shift + size]
        bucket_ids[:, shift], valid[:, shift] = (
            rolling_hash & (num_buckets - 1),
            has_letter & within_word,
        )
        if shift:
            within_word = within_word & is_letter[shift : shift + size]
    return [
        bucket_ids[start:end][valid[start:end]] for start, end in pairwise(offsets - 1)
    ]


def _sample_excerpts(texts: list[str], rng: np.random.Generator) -> list[str]:
    lengths = np.exp(rng.uniform(*np.log(_EXCERPT_LENGTH_RANGE), len(texts))).astype(
        int
    )
    starts = rng.integers(
        (np.array([len(text) for text in texts]) - lengths).clip(min=0) + 1
    )
    return [
        text[start : start + length]
        for text, start, length in zip(texts, starts, lengths, strict=True)
    ]


def _train_sgd(
    texts: list[list[str]], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights. Embeddings start at 0, so unseen subwords add no signal."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(texts))
    )
    total_steps = config.steps_per_language * len(texts)
    for step in range(0, total_steps, _EXCERPT_BATCH_SIZE):
        learning_rate = config.learning_rate * (1 - step / total_steps)
        labels = rng.integers(
            len(texts), size=min(_EXCERPT_BATCH_SIZE, total_steps - step)
        )
        sampled_texts = [
            texts[label][rng.integers(len(texts[label]))] for label in labels
        ]
        excerpts = _hash_subwords(_sample_excerpts(sampled_texts, rng), len(embeddings))
        for label, subwords in zip(labels, excerpts, strict=True):
            rows, counts = np.unique(subwords, return_counts=True)
            freqs = counts / max(len(subwords), 1)
            mean = freqs @ embeddings[rows]
            error = softmax(mean @ output_weights)
            error[label] -= 1
            # Normalise the update so the mean's step size is independent of the subword count.
            embeddings[rows] -= np.outer(
                freqs / max(freqs @ freqs, 1e-9), learning_rate * output_weights @ error
            )
            output_weights -= (
                np.outer(mean, learning_rate * error)
                / (1 + mean @ mean)
                / config.dimensions
            )
    return embeddings, output_weights


def _calibrate_model(
    model: LanguageModel, holdout: list[tuple[str, int]], config: TrainingConfig
) -> LanguageModel:
    """Fit the temperature on full texts and excerpts, then the threshold on the full texts only.

    The excerpts provide misclassified examples, without which the optimal temperature would be 0.
    """
    full_texts, labels = map(list, zip(*holdout, strict=True))
    texts = full_texts + _sample_excerpts(
        full_texts, np.random.default_rng(config.seed)
    )
    batch_bounds = slice_bounds([len(text) for text in texts])
    logits = np.vstack([model.logits(texts[start:end]) for start, end in batch_bounds])
    label_smoothing = 1 / (len(texts) + 2)
    targets = np.eye(len(model.languages))[labels * 2] * (
        1 - label_smoothing
    ) + label_smoothing / len(model.languages)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    temperature = float(min(np.geomspace(0.1, 10, 101), key=loss))
    scores = softmax(logits[: len(full_texts)] / temperature).max(axis=1)
    threshold = np.quantile(scores, config.false_rejections, method="lower")
    return replace(
        model, temperature=temperature, threshold=np.clip(threshold, *_THRESHOLD_RANGE)
    )
