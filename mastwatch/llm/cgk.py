"""Locality-sensitive hashing (LSH) for word-level edit distance.

Uses the random-walk embedding of Chakraborty, Goldenberg and Koucky (STOC 2016). Each step emits
the symbol at a pointer, and a random bit derived from the step and that symbol decides whether the
pointer advances. Two walks misaligned by an edit eventually resynchronise, so a small edit distance
maps to a small Hamming distance, which can be hashed by sampling coordinates.
"""

from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np

_TABLES_PER_WALK = 6
_SAMPLES_PER_TABLE = 3
_TRIALS = 2000
_MAX_WALKS = 1024


@dataclass(frozen=True)
class WalkHashes:
    """A set of random walks, each with several hash tables that sample its coordinates.

    ``coins`` is indexed by walk and step; ``samples`` and ``weights`` by walk, table and sample.
    """

    coins: np.ndarray
    samples: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, size: int, walk_ids: range) -> "WalkHashes":
        """Generate the seeded walks for ``walk_ids``. Each covers ``size`` words on average."""
        walk_params = []
        for walk_id in walk_ids:
            rng = np.random.default_rng([size, walk_id])
            steps = np.tile(np.arange(2 * size), (_TABLES_PER_WALK, 1))
            samples = rng.permuted(steps, axis=1)[:, :_SAMPLES_PER_TABLE]
            coins = rng.integers(2**32, size=2 * size, dtype=np.uint32) | 1
            weights = rng.integers(2**64, size=samples.shape, dtype=np.uint64) | 1
            walk_params.append((coins, samples, weights))
        return cls(*map(np.stack, zip(*walk_params, strict=True)))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by step, walk and window. Windows are padded with 1."""
        num_walks, num_steps = self.coins.shape
        padded = np.ones((len(windows), num_steps), np.uint32)
        padded[:, : windows.shape[1]] = windows
        pointers = np.tile(np.arange(len(windows)) * num_steps, (num_walks, 1))
        embedding = np.empty((num_steps, num_walks, len(windows)), np.uint32)
        for step in range(num_steps):
            padded.take(pointers, out=embedding[step], mode="clip")
            pointers += (embedding[step] * self.coins[:, step, None]) >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one key per window and table by hashing the sampled embedding coordinates."""
        walk_indices = np.arange(len(self.coins))[:, None, None]
        sampled = (
            self.embed(windows)[self.samples, walk_indices] * self.weights[..., None]
        )
        return sampled.sum(axis=2).reshape(-1, len(windows)).T


@cache
def hashes_for_recall(size: int, edits: int, recall: float) -> WalkHashes:
    """Return the fewest walks that reach ``recall`` on windows with ``edits`` random edits.

    Recall is measured on simulated pairs, since the theoretical bounds are far too loose to use.
    """
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(2, 2**32, (_TRIALS, size), dtype=np.uint32)
    edited = _apply_random_edits(originals, edits, rng)
    for walk_id in count():
        if walk_id == _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at {edits} edits in {size}"
            )
        hashes = WalkHashes.draw(size, range(walk_id, walk_id + 1))
        missed = (hashes.keys(originals) != hashes.keys(edited)).all(axis=1)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= (1 - recall) * _TRIALS:
            return WalkHashes.draw(size, range(walk_id + 1))


def find_closest_passage(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``item``."""
    edits, end = _find_best_match_end(item, text)
    _, length = _find_best_match_end(item[::-1], text[:end][::-1][: len(item) + edits])
    return edits, end - length, end


def _find_best_match_end(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the best match's edit distance and end, using Myers' bit-vector algorithm.

    Each column of the distance matrix is stored as bitmasks of its positive and negative deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(item) - 1
    vert_pos = full_mask = (1 << len(item)) - 1
    vert_neg, distance = 0, len(item)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    windows: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions and deletions.

    Deletions pad the end of the window with random words to simulate the text that follows.
    """
    num_rows, size = windows.shape
    columns = np.arange(size)
    for _ in range(edits):
        new_words = rng.integers(2, 2**32, (num_rows, 1), dtype=np.uint32)
        position = rng.integers(size, size=(num_rows, 1))
        shift = rng.integers(-1, 2, (num_rows, 1))
        source = np.where(columns < position, columns, columns + shift)
        source[(columns == position) & (shift <= 0)] = size
        windows = np.take_along_axis(np.hstack([windows, new_words]), source, axis=1)
    return windows
