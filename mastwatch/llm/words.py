"""Vectorised tokenization and n-gram hashing for batches of texts, using flat NumPy arrays."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# Radicals, kana and ideographs. They are written without spaces, so each counts as a word.
_CJK_RANGE = (0x2E80, 0x9FFF)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are character offsets into the concatenated texts, and ``origins`` holds
    the start offset of each text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.bounds)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the bounds of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def alphabet(categories: str) -> np.ndarray:
    """Build a code point lookup table: 0 for separators, else the lowercase code point plus 1.

    Word characters are those in the given major Unicode categories, such as ``"LN"``. Whitespace
    is always a separator.
    """
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    table = codes + 1
    for code in np.flatnonzero(np.strings.isupper(characters)).tolist():
        table[code] = ord(chr(code).lower()[0]) + 1
    table[
        ~np.isin(_major_categories(), list(categories)) | np.strings.isspace(characters)
    ] = 0
    return table


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, joined and padded with spaces, and their start offsets.

    The last offset is the total length.
    """
    joined = " ".join(["", *texts, ""])
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def tokenize_alphanumeric(texts: list[str]) -> Words:
    """Split texts into lowercase runs of letters and digits, with punctuation as a separator."""
    codes, offsets = code_points(texts)
    is_cjk = (codes >= _CJK_RANGE[0]) & (codes <= _CJK_RANGE[1])
    return _hash_words(alphabet("LMN").take(codes), offsets, is_cjk[1:] | is_cjk[:-1])


def tokenize_whitespace(texts: list[str]) -> Words:
    """Split texts on whitespace into lowercase tokens."""
    codes, offsets = code_points(texts)
    return _hash_words(alphabet("LMNPSC").take(codes), offsets, np.False_)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word ``n``-gram, including those that span a boundary between texts."""
    count = max(0, len(hashes) - n + 1)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= np.uint64(_HASH_BASE)
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@cache
def _major_categories() -> np.ndarray:
    names = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(names[::2].encode("utf-32-le"), "U1")


def _hash_words(
    codes: np.ndarray, offsets: np.ndarray, forced_breaks: np.ndarray
) -> Words:
    """Compute polynomial word hashes: weight characters by position, then cancel word offsets."""
    in_word = codes != 0
    is_boundary = (in_word[1:] != in_word[:-1]) | forced_breaks
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    inverse_powers = powers[len(codes) - starts] * np.uint64(
        pow(_HASH_BASE, -len(codes), 2**64)
    )
    powers *= codes
    hashes = mix64(np.add.reduceat(powers, starts) * inverse_powers)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets)
