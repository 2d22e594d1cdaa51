"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples as evidence.

Similarity is the exact cosine of TF-IDF vectors. A few words can make a long text toxic, and over
the full vocabulary its neighbours would only share its topic. The vectors therefore keep only the
words most over-represented in toxic examples. A residual dimension, unique to each text, represents
its other words. Without it, one incidental word would match a toxic example as well as a tirade.

Cross-validation selects the terms and the residual weight, and calibrates votes to probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mastwatch.llm.block_max import BlockMaxIndex, SparseRows
from mastwatch.llm.fitting import (
    DEFAULT_SAMPLE_LIMIT,
    Examples,
    SampleLimit,
    minimise,
    sample_examples,
    sigmoid,
)
from mastwatch.llm.rows import select_keyed_text
from mastwatch.llm.tasks import Batches, map_batches, map_texts, slice_batches
from mastwatch.llm.words import Words, tokenize_alphanumeric
from mastwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, to_struct_type

_FOLDS = 5
_MIN_LIFT = 3
# Candidate G statistic thresholds for feature selection.
_G_STATISTIC_THRESHOLDS = (96, 64, 48, 32, 24, 20, 16, 12, 8)
# Candidate TF-IDF weights for the residual dimension. Feature selection uses the first.
_REST_WEIGHTS = (6, 0, 3, 9, 12)
_MAX_EVIDENCE_EXAMPLES = 3
_MAX_EVIDENCE_TERMS = 5


class _KnnClassifier:
    """A k-NN classifier that weights each neighbour's vote by its squared similarity."""

    def __init__(
        self,
        counts: SparseRows,
        toxic: np.ndarray,
        idf: np.ndarray,
        residual: float,
        k: int,
    ):
        self.toxic = np.append(toxic, False)
        self._idf = idf
        self._rest = residual
        self._neighbours = k
        self._index = BlockMaxIndex(self.vectors(counts), len(idf))

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Return TF-IDF vectors without zero-IDF terms, L2-normalised including the residual."""
        mask = self._idf[counts.columns] > 0
        values = (1 + np.log(counts.values[mask])) * self._idf[counts.columns[mask]]
        tfidf = SparseRows(
            counts.height, counts.rows[mask], counts.columns[mask], values
        )
        return tfidf.normalised(self._rest)

    def poll(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the toxic vote share, neighbour indices and similarities for each vector.

        One full non-toxic vote is always added, so distant neighbours have little influence.
        """
        indices, similarities = self._index.nearest(vectors, self._neighbours)
        votes = similarities**2
        vote_shares = (votes * self.toxic[indices]).sum(axis=1) / (
            votes.sum(axis=1) + 1
        )
        return vote_shares, indices, similarities


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN classifier with its example ``ids``, hashed ``terms`` and calibration."""

    ids: Sequence
    terms: np.ndarray
    voters: _KnnClassifier
    calibration: np.ndarray

    def score(
        self, texts: list[str]
    ) -> tuple[np.ndarray, list[list[tuple]], list[list[str]]]:
        """Return each text's toxicity probability, nearest examples and top-weighted terms."""
        words = tokenize_alphanumeric(texts)
        counts, positions = _count_terms(words, self.terms)
        vectors = self.voters.vectors(counts)
        vote_shares, indices, similarities = self.voters.poll(vectors)

        examples = [[] for _ in texts]
        terms = [[] for _ in texts]
        for row, rank in np.argwhere(indices[:, :_MAX_EVIDENCE_EXAMPLES] >= 0).tolist():
            index = indices[row, rank]
            similarity = float(similarities[row, rank])
            examples[row].append(
                (self.ids[index], bool(self.voters.toxic[index]), similarity)
            )
        order = np.lexsort((positions, -vectors.values, vectors.rows))
        term_ranks = np.arange(len(order)) - np.searchsorted(vectors.rows, vectors.rows)
        for entry in order[term_ranks < _MAX_EVIDENCE_TERMS]:
            row, word = vectors.rows[entry], positions[entry]
            offset = words.origins[row]
            terms[row].append(
                texts[row][words.starts[word] - offset : words.ends[word] - offset]
            )
        return (
            sigmoid(self.calibration[0] * vote_shares + self.calibration[1]),
            examples,
            terms,
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    k: int = 15,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a ``k``-NN model on a sample of the documents labelled by ``doc_id`` and ``toxic``.

    The sample is capped by ``sample_limit``, but document frequencies cover all documents. Null
    labels are ignored, and a text with both labels is an example of each class. With no examples,
    every score is 0.5. Near-duplicates are removed, because otherwise every word of a frequently
    duplicated toxic text would look discriminative.
    """
    examples = sample_examples(
        documents, "toxic", sample_limit, labels
    ).without_near_copies()
    toxic = np.array(examples.labels, bool)
    vocabulary, counts = _count_words(examples)
    folds = np.arange(len(toxic)) % _FOLDS
    # One ranking per held-out fold, plus a final one from all examples.
    rankings = [
        _select_discriminative_words(counts, toxic, folds != f, max_terms)
        for f in range(_FOLDS + 1)
    ]
    candidates = np.unique(np.concatenate([words for words, _ in rankings]))
    counts = _select_columns(counts, candidates)
    idf = _inverse_document_frequencies(documents, vocabulary[candidates])

    def get_feature_mask(fold: int, threshold: float) -> np.ndarray:
        words, g_statistics = rankings[fold]
        return np.isin(candidates, words[g_statistics >= threshold])

    @cache
    def cross_validate(threshold: float, residual: float) -> tuple[float, np.ndarray]:
        vote_shares = np.zeros(len(toxic))
        for fold in range(_FOLDS):
            test_mask = folds == fold
            fold_idf = idf * get_feature_mask(fold, threshold)
            knn = _KnnClassifier(
                counts.only(~test_mask), toxic[~test_mask], fold_idf, residual, k
            )
            vote_shares[test_mask] = knn.poll(knn.vectors(counts.only(test_mask)))[0]
        return _calibrate(vote_shares, toxic, examples.weights)

    threshold = min(
        _G_STATISTIC_THRESHOLDS, key=lambda t: cross_validate(t, _REST_WEIGHTS[0])[0]
    )
    residual = min(
        _REST_WEIGHTS, key=lambda weight: cross_validate(threshold, weight)[0]
    )
    selected, (_, calibration) = np.flatnonzero(
        get_feature_mask(_FOLDS, threshold)
    ), cross_validate(threshold, residual)
    knn = _KnnClassifier(
        _select_columns(counts, selected), toxic, idf[selected], residual, k
    )
    return ToxicityModel(
        examples.ids, vocabulary[candidates[selected]], knn, calibration
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``score``, with ``examples`` and ``terms`` as evidence.

    Each example has ``example_id``, ``toxic`` and ``similarity``; ties keep the sample order. A
    text with no selected terms, such as a null or empty one, has no evidence and scores as such
    texts did in the sample. The model is broadcast, so there is no shuffle.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    id_type = select_keyed_text(documents).schema["doc_id"].dataType
    example_schema = {"example_id": id_type, "toxic": BOOLEAN, "similarity": DOUBLE}
    schema = {
        "score": DOUBLE,
        "examples": ArrayType(to_struct_type(example_schema)),
        "terms": ArrayType(STRING),
    }
    return map_texts(
        select_keyed_text(documents), schema, lambda texts: broadcast.value.score(texts)
    )


def _count_terms(words: Words, terms: np.ndarray) -> tuple[SparseRows, np.ndarray]:
    """Return per-text counts of the sorted terms and the word index of each first occurrence."""
    prefix_filter = np.zeros(2**16, bool)
    prefix_filter[terms >> 48] = True
    positions = np.flatnonzero(prefix_filter.take((words.hashes >> 48).view(np.int64)))
    columns = terms.searchsorted(words.hashes[positions]).clip(max=len(terms) - 1)
    is_term = terms[columns] == words.hashes[positions]
    positions = positions[is_term]
    columns = columns[is_term]
    rows = words.bounds.searchsorted(positions, side="right") - 1
    _, first, counts = np.unique(
        rows << 32 | columns, return_index=True, return_counts=True
    )
    return (
        SparseRows(len(words.bounds) - 1, rows[first], columns[first], counts),
        positions[first],
    )


def _count_words(examples: Examples) -> tuple[np.ndarray, SparseRows]:
    """Return the vocabulary as sorted word hashes, and the word counts of each example."""
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
    for offset, texts in examples.in_parts():
        words = tokenize_alphanumeric(texts)
        hashes, columns = np.unique(words.hashes, return_inverse=True)
        pairs, counts = np.unique(
            (words.owners() + offset) << 32 | columns, return_counts=True
        )
        parts.append(
            (np.int32(pairs >> 32), hashes[pairs & 2**32 - 1], np.int32(counts))
        )
    rows, hashes, counts = map(np.concatenate, zip(*parts, strict=True))
    vocabulary = np.unique(hashes, return_counts=True)[0]
    columns = vocabulary.searchsorted(hashes)
    return vocabulary, SparseRows(len(examples.texts), rows, columns, counts)


def _select_columns(counts: SparseRows, columns: np.ndarray) -> SparseRows:
    """Select the given sorted columns and reindex them from zero."""
    mask = np.isin(counts.columns, columns)
    reindexed = columns.searchsorted(counts.columns[mask])
    return SparseRows(counts.height, counts.rows[mask], reindexed, counts.values[mask])


def _select_discriminative_words(
    counts: SparseRows, toxic: np.ndarray, train_mask: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top words over-represented in toxic examples, with their G statistics.

    A minimum lift is required because in a large sample even common words differ significantly,
    for example because toxic texts are longer.
    """
    vocab_size = counts.columns.max(initial=-1) + 1
    class_masks = train_mask & toxic, train_mask & ~toxic
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    doc_freqs = np.array(
        [
            np.bincount(counts.columns[m[counts.rows]], None, vocab_size)
            for m in class_masks
        ]
    )
    words = np.flatnonzero(
        doc_freqs[0] * class_sizes[1] > _MIN_LIFT * doc_freqs[1] * class_sizes[0]
    )
    observed = np.stack([doc_freqs[:, words], class_sizes - doc_freqs[:, words]])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    contributions = observed * np.log(observed.clip(min=1) / expected.clip(min=1e-12))
    g_statistics = 2 * contributions.sum(axis=(0, 1))
    top_indices = np.argsort(-g_statistics, kind="stable")[:max_terms]
    return words[top_indices], g_statistics[top_indices]


def _inverse_document_frequencies(
    documents: DataFrame, terms: np.ndarray
) -> np.ndarray:
    """Compute smoothed IDFs. Each task emits one count per term; the last slot counts documents."""

    def count_partition(batches: Batches) -> Iterator[Sequence]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_batches(batches):
            counts, _ = _count_terms(
                tokenize_alphanumeric(batch["text"].to_pylist()), terms
            )
            totals += np.append(
                np.bincount(counts.columns, minlength=len(terms)), len(batch)
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    texts = select_keyed_text(documents).select(F.make_valid_utf8("text").alias("text"))
    partial_counts = map_batches(texts, {"term": LONG, "texts": LONG}, count_partition)
    totals = np.zeros(len(terms) + 1)
    for term, total in partial_counts.groupBy("term").sum("texts").collect():
        totals[term] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _calibrate(
    vote_shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit Platt scaling and return the minimum log loss with the fitted slope and intercept."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    inputs = np.stack([vote_shares, np.ones(len(vote_shares))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params @ inputs
        loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return loss, inputs @ (weights * (sigmoid(logits) - targets))

    params = minimise(objective, np.zeros(2))
    return objective(params)[0], params
