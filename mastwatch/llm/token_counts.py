"""Token counting with a content-addressed cache, so that no text is encoded twice.

The cache is a Parquet table in shared storage, keyed by the digests of the tokenizer version and
the normalised text. Only distinct cache misses are encoded, and their counts are appended to it.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.files import Folder
from mastwatch.functions import named_columns
from mastwatch.llm.rows import select_keyed_text, salted_join_groups, filter_documents
from mastwatch.llm.tasks import map_texts
from mastwatch.schemas import BINARY, LONG, to_struct_type
from mastwatch.session import materialize_as_parquet

TokenCounter = Callable[[list[str]], np.ndarray]

_CACHE_SCHEMA = {"digest": BINARY, "n_tokens": LONG}
_TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# Tokenizer steps that never operate across whitespace, and those that also discard it.
_LOCAL_NORMALISERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's ``content``, and the ``library`` that reads it."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a local ``.json`` or ``.model`` file. The folder defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _TOKENIZER_LIBRARIES:
            raise ValueError(
                f"{name} ends in none of {', '.join(_TOKENIZER_LIBRARIES)}"
            )
        return cls(_TOKENIZER_LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Hash the file and its library version, so changing either invalidates cached counts."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def splits_at_blanks(self) -> bool:
        """Return whether whitespace is guaranteed to only separate words and produce no tokens."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        normalisers = _get_stage_steps(config.get("normalizer"), "normalizers")
        first_step, *remaining_steps = _get_stage_steps(
            config.get("pre_tokenizer"), "pretokenizers"
        ) or [None]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            all(
                n["type"] in _LOCAL_NORMALISERS or n == _WHITESPACE_NORMALISER
                for n in normalisers
            )
            and first_step in _WORD_PRE_TOKENIZERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(
                added_token.split() == [added_token] for added_token in added_tokens
            )
        )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``from_cache`` flag for each row.

    Texts are encoded in full, without added special tokens, truncation or padding. Null and empty
    texts have zero bytes and tokens. Texts that differ only in whitespace share a cache entry if the
    tokenizer discards it. The cache is append-only, so a failed run loses nothing, and entries
    written by more than one run are deduplicated on read.
    """
    spark = documents.sparkSession
    normalised = "text"
    if vocabulary.splits_at_blanks():
        normalised = r"trim(regexp_replace(text, r'[\t-\r][ \t-\r]*| [ \t-\r]+', ' '))"
    digest = named_columns(digest=f"unhex(sha2({normalised}, 256))")
    cache = Folder(spark, f"{cache_path.rstrip('/')}/tokenizer={vocabulary.digest()}")
    cache.create()

    def read_cache() -> DataFrame:
        entries = spark.read.schema(to_struct_type(_CACHE_SCHEMA)).parquet(cache.path)
        return entries.groupBy("digest").agg(*named_columns(n_tokens="min(n_tokens)"))

    metadata_cols = named_columns(
        n_bytes="bigint(octet_length(text))", row_id="monotonically_increasing_id()"
    )
    row_digests = materialize_as_parquet(
        select_keyed_text(documents).select(
            "doc_id", "text_hash", *digest, *metadata_cols
        ),
        "digests",
    )
    digest_groups = row_digests.groupBy("digest").agg(
        *named_columns(first_row="min(row_id)", members="count(*)")
    )
    digest_groups = digest_groups.join(read_cache(), "digest", "left")
    digest_groups = materialize_as_parquet(
        digest_groups.select("*", *named_columns(from_cache="n_tokens IS NOT NULL")),
        "contents",
    )

    is_first_miss = F.expr("NOT from_cache AND row_id = first_row")
    decisions = salted_join_groups(
        row_digests, digest_groups, "digest", "row_id"
    ).withColumn("kept", is_first_miss)
    cache_misses = select_keyed_text(
        filter_documents(documents.select("doc_id", "text"), decisions)
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    new_entries = map_texts(
        cache_misses.select(*digest, "text"),
        {"n_tokens": LONG},
        lambda texts: [_load_token_counter(broadcast_vocabulary.value)(texts)],
    )
    new_entries.write.parquet(f"{cache.path}/{cache.claim('run=')}")

    counts = digest_groups.select("digest", "members", "from_cache").join(
        read_cache(), "digest"
    )
    result_df = salted_join_groups(
        row_digests, materialize_as_parquet(counts, "counts"), "digest", "row_id"
    )
    return result_df.select("doc_id", "n_bytes", "n_tokens", "from_cache")


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    if stage is None:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]


@lru_cache(maxsize=1)
def _load_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Load the tokenizer once per Python worker, leaving parallelism to Spark."""
    if vocabulary.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: np.array(
            [len(processor.encode(text)) for text in texts], np.int64
        )

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, encodings), np.int64, len(texts))

    return _CachedTokenCounter(count) if vocabulary.splits_at_blanks() else count


class _CachedTokenCounter:
    """Token counter that sums per-word counts and caches those of recently seen words."""

    def __init__(self, count: TokenCounter):
        self._count = count
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._known.get(word, -1) for word in unique_words], np.int64
        )
        miss_indices = np.flatnonzero(counts < 0)
        counts[miss_indices] = self._count(unique_words[miss_indices].tolist())

        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        new_entries = zip(
            unique_words[miss_indices], counts[miss_indices].tolist(), strict=True
        )
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        cumulative_counts = np.append(
            0, np.cumsum(counts[dict_encoded.indices.to_numpy()])
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])
