"""Detect benchmark contamination in documents with fuzzy word-level matching.

Item-sized sliding windows over each text are embedded by random walks and looked up in the items'
LSH tables (:mod:`mastwatch.llm.cgk`). Each candidate is then verified by exact edit distance. A
prefilter skips embedding windows that share too few n-grams with the benchmark, since they provably
cannot match. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mastwatch.functions import named_columns
from mastwatch.llm.cgk import find_closest_passage, hashes_for_recall
from mastwatch.llm.rows import DOCUMENT_KEY, select_keyed_text, filter_documents
from mastwatch.llm.tasks import map_texts
from mastwatch.llm.words import Words, hash_ngrams, tokenize_alphanumeric, concat_ranges
from mastwatch.operators.ordering import running_totals
from mastwatch.schemas import LONG, to_struct_type
from mastwatch.session import materialize_as_parquet

# Window sizes in words. Each item uses the largest window it fills; longer items are chunked.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 64)
_PREFILTER_BITS = 22
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    The word-level edit distance may be up to ``max_edit_rate`` times the item's word count. Case
    and punctuation are ignored. Matches at that limit are found with probability ``target_recall``,
    closer ones more often, and exact ones always. Items with fewer than ``min_words`` words are
    treated as common phrases and do not count as contamination.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.max_edit_rate <= 0.4 or self.min_words < 1:
            raise ValueError(
                "max_edit_rate must be from 0 to 0.4, and min_words at least 1"
            )

    def edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed in ``num_words`` words."""
        return int(num_words * self.max_edit_rate + 1e-9)


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Search every document for the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``matches`` and ``text_hash`` for every row.
    Each match is an item's closest passage (the earliest on ties), with ``item_id``, ``edits`` and
    the zero-based character offsets ``start`` and ``end``. Null and empty texts on either side never
    match. Duplicate items count once, but identical texts with different ids are each reported.

    The items are indexed and broadcast in blocks of at most ``block_bytes`` plus one item. Each
    block takes one pass over the documents; the number of blocks does not affect the result.
    """
    items = benchmark.select(
        "item_id", *named_columns(text="make_valid_utf8(text)")
    ).dropna(subset="text")
    items = items.distinct().select(
        "*", *named_columns(bytes="octet_length(text) + 64L")
    )
    items = running_totals(items, [], ["text", "item_id"], ["bytes"])
    block_expr = f"(bytes_through - bytes) div {block_bytes}"
    items = materialize_as_parquet(
        items.select("item_id", "text", *named_columns(block=block_expr)), "benchmark"
    )
    blocks = sorted(row.block for row in items.select("block").distinct().collect())

    def search_block(block: int) -> DataFrame:
        return _search_documents(documents, items.filter(f"block = {block}"), config)

    results = search_block(0)
    if blocks[1:]:
        hits = [
            materialize_as_parquet(search_block(block).filter("size(matches) > 0"))
            for block in blocks[1:]
        ]
        by_document = reduce(DataFrame.union, hits).groupBy(
            *named_columns(key=DOCUMENT_KEY)
        )
        extra_matches = by_document.agg(
            *named_columns(more="flatten(collect_set(matches))")
        )
        results = results.join(extra_matches, F.expr(f"key = {DOCUMENT_KEY}"), "left")
        results = results.withColumn(
            "matches", F.expr("concat(matches, coalesce(more, array()))")
        )
    summary = named_columns(
        contaminated="size(matches) > 0", n_items="bigint(size(matches))"
    )
    return results.select(
        "doc_id", *summary, *named_columns(matches="sort_array(matches)"), "text_hash"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    results = find_contamination(documents, benchmark, config)
    return filter_documents(
        documents, results.withColumn("kept", ~F.col("contaminated"))
    )


def _search_documents(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    block = items.select("item_id", "text").toArrow().to_pydict()
    index = documents.sparkSession.sparkContext.broadcast(
        ItemIndex(*block.values(), config)
    )
    match_fields = {
        "item_id": items.schema["item_id"].dataType,
        "edits": LONG,
        "start": LONG,
        "end": LONG,
    }
    columns = {"matches": ArrayType(to_struct_type(match_fields))}
    return map_texts(
        select_keyed_text(documents), columns, lambda texts: [index.value.search(texts)]
    )


class ItemIndex:
    """LSH index over one block of benchmark items, with hash tables for each window size."""

    def __init__(self, ids: list, texts: list[str], config: MatchConfig):
        self._ids, self._matching = ids, config
        words = tokenize_alphanumeric(texts)
        self._hashes = words.hashes
        self._bounds = words.bounds
        chunks_by_size = defaultdict(list)
        for item_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - start >= config.min_words:
                # By the pigeonhole principle, at least one chunk of a match is within the edit rate.
                chunk_bounds = np.linspace(
                    start, end, -((start - end) // _WINDOW_SIZES[-1]) + 1
                ).astype(int)
                for chunk_start, chunk_end in pairwise(chunk_bounds.tolist()):
                    size = max(
                        size
                        for size in _WINDOW_SIZES
                        if size <= chunk_end - chunk_start
                    )
                    chunks_by_size[size].append((item_idx, chunk_start))
        self._tables = [
            _WindowHashTables(size, *np.transpose(chunks), words.hashes, config)
            for size, chunks in chunks_by_size.items()
        ]

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's matches as ``(item_id, edits, start, end)`` tuples."""
        words = tokenize_alphanumeric(texts)
        best = {}
        for text_idx, item_idx, edits, start, end in self._verified(words):
            passage = edits, int(words.ends[end - 1]), int(words.starts[start])
            best[text_idx, item_idx] = min(
                passage, best.get((text_idx, item_idx), passage)
            )
        matches = [[] for _ in texts]
        for (text_idx, item_idx), (edits, end, start) in best.items():
            offset = int(words.origins[text_idx])
            matches[text_idx].append(
                (self._ids[item_idx], edits, start - offset, end - offset)
            )
        return matches

    def _verified(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        ngram_slots = {
            n: _prefilter_slots(words.hashes, n) for n in {t.gram for t in self._tables}
        }
        for tables in self._tables:
            for text_idx, first_start, last_start, items in tables.candidates(
                words, ngram_slots[tables.gram]
            ):
                for item_idx in items.tolist():
                    item_words = self._hashes[
                        self._bounds[item_idx] : self._bounds[item_idx + 1]
                    ].tolist()
                    max_edits = self._matching.edits(len(item_words))
                    start = max(
                        words.bounds[text_idx],
                        first_start - len(item_words) - max_edits,
                    )
                    end = min(
                        words.bounds[text_idx + 1],
                        last_start + len(item_words) + max_edits,
                    )
                    context_words = words.hashes[start:end].tolist()
                    if len(set(item_words).difference(context_words)) <= max_edits:
                        edits, match_start, match_end = find_closest_passage(
                            item_words, context_words
                        )
                        if edits <= max_edits:
                            yield text_idx, item_idx, edits, start + match_start, start + match_end


class _WindowHashTables:
    """LSH tables for the items that share one window size."""

    def __init__(
        self,
        size: int,
        items: np.ndarray,
        starts: np.ndarray,
        hashes: np.ndarray,
        config: MatchConfig,
    ):
        self._size = size
        self._edits = config.edits(
            min([larger - 1 for larger in _WINDOW_SIZES if larger > size] or [size])
        )
        self._walks = hashes_for_recall(size, self._edits, config.target_recall)
        keys = np.vstack([keys for _, keys in self._window_keys(hashes, starts)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = items[order // keys.shape[1]].astype(np.int32)

        # An edit changes at most n of a window's n-grams, so a match must share all the others.
        min_shared = {n: size - n + 1 - n * self._edits for n in (1, 2, 3)}
        self.gram = max(
            [n for n, num_shared in min_shared.items() if num_shared >= 2] or [1]
        )
        self._intact = min_shared[self.gram]
        slots = _prefilter_slots(hashes, self.gram).astype(np.int32)
        self._known_slots = slots[concat_ranges(starts, starts + size - self.gram + 1)]

    @cached_property
    def _known(self) -> np.ndarray:
        """Prefilter bitmap. It is very sparse, so it is built on the workers instead of broadcast."""
        bitmap = np.zeros(2**_PREFILTER_BITS, bool)
        bitmap[self._known_slots] = True
        return bitmap

    def candidates(
        self, words: Words, slots: np.ndarray
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (text index, first start, last start, items) for each run of windows with LSH hits."""
        for starts, keys in self._window_keys(
            words.hashes, self._possible_starts(slots)
        ):
            entries = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            window_indices, table_indices = np.nonzero(self._keys[entries] == keys)
            starts = starts[window_indices]
            keys = keys[window_indices, table_indices]
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            is_run_start = (np.diff(text_indices, prepend=-1) > 0) | (
                np.diff(starts, prepend=0) > self._size
            )
            for first, end in pairwise([*np.flatnonzero(is_run_start), len(starts)]):
                hit_keys = np.unique(keys[first:end])
                hit_entries = concat_ranges(
                    *(
                        np.searchsorted(self._keys, hit_keys, s)
                        for s in ("left", "right")
                    )
                )
                yield text_indices[first], starts[first], starts[end - 1], np.unique(
                    self._items[hit_entries]
                )

    def _possible_starts(self, slots: np.ndarray) -> np.ndarray:
        """Return the window starts with enough benchmark n-grams within the maximum match length."""
        hits = np.flatnonzero(self._known.take(slots))
        last_hits = hits[self._intact - 1 :]
        earliest = (last_hits - (self._size + self._edits - self.gram)).clip(min=0)
        latest = hits[: len(last_hits)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, latest + 1)

    def _window_keys(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            windows = hashes.take(
                batch_starts[:, None] + np.arange(self._size), mode="clip"
            )
            yield batch_starts, self._walks.keys(windows.astype(np.uint32))


def _prefilter_slots(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hash_ngrams(hashes, n) >> (64 - _PREFILTER_BITS)).view(np.int64)
