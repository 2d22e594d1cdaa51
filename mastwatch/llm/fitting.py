"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.minhash import Banding, build_shingles
from mastwatch.llm.rows import select_keyed_text
from mastwatch.llm.tasks import slice_bounds
from mastwatch.llm.words import tokenize_whitespace
from mastwatch.operators.joins import LookupTable
from mastwatch.session import checkpoint_df, materialize_as_parquet

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_NEAR_DUPLICATE_BANDING = Banding(bands=8, rows=4)
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, in rows and total text bytes."""

    rows: int = 8000
    bytes: int = 32 * 2**20


DEFAULT_SAMPLE_LIMIT = SampleLimit()


@dataclass(frozen=True)
class Examples:
    """Untruncated labelled texts in random order. ``weights`` corrects for class-balanced sampling."""

    ids: list
    texts: list[str]
    labels: list
    weights: np.ndarray

    def in_parts(self) -> Iterator[tuple[int, list[str]]]:
        """Yield ``(start index, texts)`` batches of about one megabyte each."""
        for start, end in slice_bounds([len(text) for text in self.texts]):
            yield start, self.texts[start:end]

    def without_near_copies(self) -> "Examples":
        """Drop near-duplicates: texts that share a label and a MinHash band with an earlier text."""
        seen, keep_indices = set(), []
        for offset, texts in self.in_parts():
            bands = _NEAR_DUPLICATE_BANDING.hashes(
                *build_shingles(tokenize_whitespace(texts), 5)
            )
            for text_idx, text_bands in enumerate(bands.tolist(), offset):
                band_keys = {(self.labels[text_idx], band) for band in text_bands}
                if seen.isdisjoint(band_keys):
                    keep_indices.append(text_idx)
                seen |= band_keys
        deduplicated = (
            [values[i] for i in keep_indices]
            for values in (self.ids, self.texts, self.labels)
        )
        return Examples(*deduplicated, self.weights[keep_indices])


def sample_examples(
    documents: DataFrame,
    label_col: str,
    limit: SampleLimit,
    labels: DataFrame | None = None,
) -> Examples:
    """Sample distinct texts by hash, balancing the classes as far as the data allows.

    ``label_col`` is read from ``labels`` (joined on ``doc_id``) if given, else from ``documents``.
    Rows with null labels are ignored, and duplicate texts count once per label. Texts larger than a
    quarter of the byte limit are skipped. Choosing the sample does not shuffle any text.
    """
    keyed = (
        select_keyed_text(documents, label_col)
        if labels is None
        else select_keyed_text(documents)
    )
    text_sizes = keyed.withColumn("text", F.octet_length("text")).withColumnRenamed(
        "text", "text_bytes"
    )
    if labels is not None:
        text_sizes = text_sizes.join(
            labels.select("doc_id", label_col).distinct(), "doc_id"
        )
    eligible = text_sizes.filter(
        F.col(label_col).isNotNull() & (F.col("text_bytes") <= limit.bytes // 4)
    )
    candidates = eligible.groupBy(
        "text_hash", "text_bytes", F.col(label_col).alias("label")
    )
    candidates = materialize_as_parquet(
        candidates.agg(*named_columns(doc_id="min(doc_id)")), "labelled"
    )

    label_counts = LookupTable(
        candidates.groupBy("label").agg(*named_columns(label_size="count(*)")),
        ["label"],
    )
    rank_expr = "(xxhash64(text_hash) >>> 1) / pow(2, 63) * label_size"
    sort_cols = ["place", "text_hash", "label"]
    sampled = checkpoint_df(
        label_counts.attach(candidates)
        .withColumn("place", F.expr(rank_expr))
        .filter(f"place <= {2 * limit.rows + 100}")
        .orderBy(*sort_cols)
        .limit(limit.rows)
        .withColumn(
            "bytes_through", F.sum("text_bytes").over(Window.orderBy(*sort_cols))
        )
        .filter(f"bytes_through <= {limit.bytes}")
    )
    texts = select_keyed_text(documents).join(
        F.broadcast(sampled.select("text_hash")), "text_hash", "semi"
    )
    texts = texts.select("text_hash", F.make_valid_utf8("text")).distinct()
    text_by_hash = dict(zip(*texts.toArrow().to_pydict().values(), strict=True))

    rows = sorted(sampled.collect(), key=lambda row: (row.text_hash, row.label))
    sample_counts = Counter(row.label for row in rows)
    weights = np.array([row.label_size / sample_counts[row.label] for row in rows])
    return Examples(
        [row.doc_id for row in rows],
        [text_by_hash[row.text_hash] for row in rows],
        [row.label for row in rows],
        weights * len(rows) / max(weights.sum(), 1),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable logistic function."""
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Compute a numerically stable softmax along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def minimise(
    objective: Objective, initial_point: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` must return its value and gradient."""
    point, (value, grad) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history)
        for _ in range(40):
            new_value, new_grad = objective(point + step)
            if new_value <= value + 1e-4 * (grad @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        improvement = value - new_value
        point = point + step
        value = new_value
        grad = new_grad
        if improvement <= 1e-7 * max(abs(value), 1e-3):
            break
    return point


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(1, np.linalg.norm(grad))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ grad / (step @ grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in history:
        grad = grad + step * (alphas.pop() - grad_delta @ grad / (step @ grad_delta))
    return grad
