"""Word n-gram shingling, MinHash LSH banding, and exact set intersection sizes."""

import math
from dataclasses import dataclass

import numpy as np

from mastwatch.llm.words import Words, mix64, hash_ngrams, owners, concat_ranges

_COLUMN_BATCH_SIZE = 2048
# Approximate cost of one matrix multiplication step, relative to merging one set element.
_MATMUL_STEP_COST = 0.005


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that reach the target recall, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1], and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one hash per set and band. Sets must be non-empty; each band has its own seed."""
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=(self.bands, self.rows)) | 1
        )
        truncated = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(truncated)
        hashes = np.empty((self.bands, len(offsets) - 1), np.uint64)
        for band, band_multipliers in enumerate(multipliers.astype(np.uint32)):
            hashes[band] = band << 32
            for multiplier in band_multipliers:
                np.multiply(truncated, multiplier, out=permuted)
                hashes[band] = mix64(
                    hashes[band] ^ np.minimum.reduceat(permuted, offsets[:-1])
                )
        return hashes.T.view(np.int64)


def build_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts, including duplicates, and each text's offsets.

    A text of fewer than ``n`` words is zero-padded, so it has exactly one n-gram.
    """
    word_counts = np.diff(words.bounds)
    padded = np.insert(
        words.hashes, np.repeat(words.bounds[1:], (n - word_counts).clip(min=0)), 0
    )
    ends = np.cumsum(word_counts.clip(min=n))
    starts = ends - word_counts.clip(min=n)
    offsets = np.concatenate([[0], np.cumsum(ends - starts - n + 1)])
    return hash_ngrams(padded, n)[concat_ranges(starts, ends - n + 1)], offsets


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each pair of set indices in ``left`` and ``right``.

    Uses pairwise merges for a few pairs, and a product of incidence matrices for many.
    """
    sizes = np.array([len(members) for members in sets])
    merge_cost = int((sizes[left] + sizes[right]).sum())
    if merge_cost > 4 * sizes.sum():
        _, element_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        if _MATMUL_STEP_COST * len(sets) ** 2 * is_shared.sum() < merge_cost:
            set_indices = owners(np.cumsum([0, *sizes]))[is_shared[element_ids]]
            columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
            overlaps = _count_common_columns(
                set_indices, columns, len(sets), left, right
            )
            return np.where(left == right, sizes[left], overlaps)
    intersections = (
        np.intersect1d(sets[a], sets[b], assume_unique=True)
        for a, b in zip(left, right)
    )
    return np.fromiter(map(len, intersections), np.int64, len(left))


def _count_common_columns(
    rows: np.ndarray,
    columns: np.ndarray,
    num_rows: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    left_end = left.max() + 1
    right_start = right.min()
    overlaps = np.zeros(len(left), np.int64)
    for batch_index in range(
        math.ceil((columns.max(initial=-1) + 1) / _COLUMN_BATCH_SIZE)
    ):
        in_batch = columns // _COLUMN_BATCH_SIZE == batch_index
        batch_columns = columns[in_batch] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((num_rows, batch_columns.max() + 1), np.float32)
        incidence[rows[in_batch], batch_columns] = 1
        overlaps += (incidence[:left_end] @ incidence[right_start:].T)[
            left, right - right_start
        ].astype(np.int64)
    return overlaps
