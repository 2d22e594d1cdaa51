"""Exact deduplication with an extendible hash index, using only DataFrame operations.

Each text is keyed by its hash. The index is stored as two tables in shared storage: the chains,
which hold the document count per key, and the directory, which maps a key's leading bits to its
bucket. A bucket is a key range processed by a single task. Keys are used only for partitioning:
texts in the same chain are compared byte for byte to resolve hash collisions.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.rows import (
    select_keyed_text,
    filter_documents,
    salt_expr,
    compute_salt_counts,
    with_bitmap_membership,
)
from mastwatch.session import checkpoint_df, materialize_as_parquet

# The directory is broadcast, so cap it at about a million rows of three numeric columns.
_MAX_DEPTH = 20
_RESULT_COLUMNS = (
    "doc_id",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
    "text_hash",
)

# lower() is much faster than translate() and gives the same result for ASCII-only text.
_CASE_FOLDED_TEXT = f"""if(
    octet_length(text) = length(text),
    lower(text),
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored as DataFrames.

    ``chains`` holds each ``key`` and its row count, ``members``. ``directory`` has ``2 ** depth``
    rows, each mapping a ``slot`` to its ``bucket`` and that bucket's ``local_depth``. A bucket is
    identified by the first key in its range.
    """

    chains: DataFrame
    directory: DataFrame
    depth: int


def build_index(keys: DataFrame, bucket_capacity: int, key_bits: int) -> HashIndex:
    """Index the ``key`` column, doubling the directory until no bucket has too many distinct keys.

    Each doubling splits only the buckets over capacity. The others get twice as many slots.
    """
    chains = materialize_as_parquet(
        keys.groupBy("key").agg(*named_columns(members="count(*)")), "hash-chains"
    )
    max_depth = min(key_bits, _MAX_DEPTH)
    prefix_counts = checkpoint_df(
        chains.groupBy(*named_columns(cell=f"key >> {key_bits - max_depth}")).count()
    )

    directory = keys.sparkSession.range(0, 1, 1, 1).select(
        *named_columns(slot="id", local_depth="0")
    )
    depth = 0
    while depth < max_depth:
        slot_counts = prefix_counts.groupBy(
            *named_columns(slot=f"cell >> {max_depth - depth}")
        ).sum("count")
        overfull_slots = checkpoint_df(
            slot_counts.filter(f"`sum(count)` > {bucket_capacity}").select("slot")
        )
        if overfull_slots.isEmpty():
            break
        splits = F.broadcast(overfull_slots.withColumn("split", F.lit(1)))
        directory = directory.join(splits, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + zeroifnull(split) AS local_depth",
        )
        depth += 1

    first_key = f"(slot >> ({depth} - local_depth)) << ({key_bits} - local_depth)"
    directory = materialize_as_parquet(
        directory.select("*", *named_columns(bucket=first_key)), "hash-directory"
    )
    return HashIndex(chains, directory, depth)


def find_duplicates(
    documents: DataFrame,
    fold_case: bool = True,
    bucket_capacity: int = 1024,
    key_bits: int = 62,
) -> DataFrame:
    """Group documents with identical text, lower-casing A-Z first if ``fold_case`` is set.

    Returns ``doc_id``, ``keep_id`` (the largest id in the group), ``group_size``, ``kept``,
    ``text_sha256`` (of the text as compared) and ``text_hash`` for every row. Null and empty texts
    form one group. A null id ranks below all others. Exactly one row of each group is kept, even
    if its id is duplicated. ``bucket_capacity`` and ``key_bits`` do not affect the result.
    """
    if not 1 <= key_bits <= 63:
        raise ValueError("key_bits must be from 1 to 63")
    texts = select_keyed_text(documents).withColumn(
        "text", F.expr(_CASE_FOLDED_TEXT if fold_case else "text")
    )
    keyed = texts.select("*", *named_columns(key=f"xxhash64(text) >>> {64 - key_bits}"))
    index = build_index(keyed, bucket_capacity, key_bits)
    pages = materialize_as_parquet(
        _deduplicate_within_pages(_assign_buckets(keyed, index, key_bits)), "hash-pages"
    )
    merged_overflow = _merge_pages(pages.filter("overflows"))
    return (
        pages.filter("NOT overflows")
        .select(*_RESULT_COLUMNS)
        .union(merged_overflow.select(*_RESULT_COLUMNS))
    )


def drop_duplicates(documents: DataFrame, fold_case: bool = True) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and preserving all columns."""
    return filter_documents(documents, find_duplicates(documents, fold_case))


def _assign_buckets(keyed: DataFrame, index: HashIndex, key_bits: int) -> DataFrame:
    """Assign each row to a bucket and an overflow page.

    Hot keys are salted across pages because splitting a bucket cannot shorten a chain. A text with
    a unique key needs no comparison, so its bytes are left out of the shuffle.
    """
    return (
        with_bitmap_membership(keyed, index.chains.filter("members > 1"), "key")
        .withColumn("slot", F.expr(f"key >> {key_bits - index.depth}"))
        .join(F.broadcast(index.directory), "slot", "left")
        .join(compute_salt_counts(index.chains, "key"), "key", "left")
        .select(
            *("doc_id", "text_hash", "bucket", "key"),
            *named_columns(
                page=salt_expr("doc_id"),
                overflows="salts IS NOT NULL",
                text_sha256="sha2(text, 256)",
                bytes="if(maybe_listed, binary(text), NULL)",
            ),
        )
    )


def _deduplicate_within_pages(bucketed: DataFrame) -> DataFrame:
    """Within each page, number a key's distinct texts as ``link`` and mark one row of each as kept."""
    chain_cols = ("bucket", "page", "key")
    chain_window = Window.partitionBy(*chain_cols).orderBy("bytes")
    group_window = Window.partitionBy(*chain_cols, "link")
    return (
        bucketed.repartition("bucket", "page")
        .withColumn("link", F.dense_rank().over(chain_window))
        .withColumn("bytes", F.expr("if(overflows, bytes, NULL)"))
        .withColumn(
            "kept",
            F.row_number().over(group_window.orderBy(F.desc("doc_id"), "text_hash"))
            == 1,
        )
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(group_window),
                "group_size": F.count("*").over(group_window),
            }
        )
        .withColumn("bytes", F.expr("if(kept, bytes, NULL)"))
    )


def _merge_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate the kept rows across a hot key's pages and join the results back to all rows."""
    join_keys = ["key", "page", "link"]
    group_window = Window.partitionBy("key", "bytes")
    rank = F.row_number().over(
        group_window.orderBy(F.desc("doc_id"), "text_hash", "page")
    )
    group_results = pages.filter("kept").select(
        *join_keys,
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.sum("group_size").over(group_window).alias("group_size"),
        (rank == 1).alias("wins"),
    )
    merged = pages.drop("keep_id", "group_size", "bytes").join(group_results, join_keys)
    return merged.withColumn("kept", F.expr("kept AND wins"))
