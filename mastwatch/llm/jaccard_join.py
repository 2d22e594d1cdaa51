"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Exact duplicates are first collapsed into one node. Nodes are shuffled on their band hashes, and
those that share a bucket are candidates. Candidate pairs are never materialized as rows, since
their number is quadratic in the size of a near-duplicate group. Instead, neighbouring nodes are
packed into blocks of bounded size, and two blocks that share a bucket form a tile. Every candidate
pair belongs to exactly one tile, where it is verified against the full n-gram sets; only link
counts and a spanning forest are emitted.

When only the clusters are needed, tiles whose nodes are already known to be connected are skipped.
A near-duplicate group then takes time linear in its size, and the clusters are unchanged.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mastwatch.functions import named_columns
from mastwatch.llm.minhash import Banding, intersection_sizes, build_shingles
from mastwatch.llm.rows import (
    fetch_documents,
    select_keyed_text,
    salted_join_groups,
    filter_documents,
    with_bitmap_membership,
)
from mastwatch.llm.tasks import (
    Batches,
    to_column_batches,
    map_batches,
    map_texts,
    slice_batches,
    small_batches,
)
from mastwatch.llm.words import tokenize_whitespace
from mastwatch.operators.graph import connected_components
from mastwatch.schemas import BINARY, LONG
from mastwatch.session import materialize_as_parquet

_CANDIDATE_COLUMNS = ("node", "grams", "anchor", "buckets")
# The block capacity used by a group of texts. A long text counts as several.
_WEIGHTED_NODE_COUNT = "sum(greatest(grams / 512, 1))"
_TILES_PER_TASK = 4


def find_near_duplicate_clusters(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.9999,
    max_hashes: int = 200,
    block_size: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose ``n``-gram Jaccard similarity reaches ``threshold``.

    Texts are tokenized on whitespace and lowercased. A pair exactly at the threshold is found with
    probability ``target_recall``, and more similar pairs more often; there are no false positives.
    ``block_size`` limits the texts that a task holds, with long ones counting as several, and does
    not affect the result. Disabling ``count_links`` omits ``n_links``, which avoids comparing all
    pairs in a large group.

    Returns, for every row, ``doc_id``, ``class_id`` (the minimum id in its cluster), ``n_links``
    (the number of other similar rows, including exact duplicates), ``class_size``, ``kept`` (true
    for the one row per cluster that supplies its id) and ``text_hash``. A text of fewer than ``n``
    words matches only texts with the same words, so all null and empty texts form one cluster.
    ``class_id`` is null only if all ids in the cluster are null. Repeated rows count as duplicates.
    """
    banding = Banding.for_recall(threshold, target_recall, max_hashes)
    columns = {"digest": BINARY, "grams": LONG, "bands": ArrayType(LONG)}
    signatures = map_texts(
        select_keyed_text(documents),
        columns,
        partial(_compute_signatures, n=n, banding=banding),
    )
    with small_batches(documents.sparkSession):
        signatures = materialize_as_parquet(
            signatures.withColumn("row_id", F.monotonically_increasing_id()),
            "signatures",
        )
    nodes = signatures.groupBy("digest").agg(
        *named_columns(
            node="min(row_id)",
            copies="count(*)",
            grams="min(grams)",
            bands="first(bands)",
        ),
        *named_columns(
            head="min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row_id))"
        ),
    )
    nodes = materialize_as_parquet(nodes, "distinct-texts")

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        tiles = _tiles(documents, nodes, blocks)
        verify = partial(_verify_candidates, n=n, threshold=threshold)
        verified_links = map_batches(
            tiles, dict.fromkeys(("node", "other", "links"), LONG), verify
        )
        with small_batches(documents.sparkSession):
            return materialize_as_parquet(verified_links, "links")

    blocks = _blocks(
        _find_candidates(nodes).withColumn("side", F.lit(None).cast(LONG)), block_size
    )
    links = (
        verify_blocks(blocks)
        if count_links
        else _find_spanning_edges(blocks, verify_blocks, block_size)
    )

    rows = signatures.select("doc_id", "text_hash", "row_id", "digest")
    clusters = salted_join_groups(
        rows, _build_clusters(nodes, links), "digest", "row_id"
    ).select(
        "doc_id",
        *named_columns(class_id="head.doc_id"),
        *("n_links", "class_size"),
        *named_columns(kept="row_id = head.row_id"),
        "text_hash",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the minimum id, with all columns."""
    return filter_documents(
        documents,
        find_near_duplicate_clusters(documents, n, threshold, count_links=False),
    )


def _compute_signatures(texts: list[str], n: int, banding: Banding) -> Sequence:
    shingles, offsets = build_shingles(tokenize_whitespace(texts), n)
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(offsets)
    ]
    return digests, np.diff(offsets), banding.hashes(shingles, offsets).tolist()


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share ``buckets``, with the minimum node within two hops as ``anchor``."""
    candidates = nodes.select(
        "node", "grams", *named_columns(anchor="node", buckets="bands")
    )
    for _ in range(2):
        entries = candidates.select(
            "node", "grams", "anchor", F.explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            *named_columns(anchor="min(anchor)", members="count(*)")
        )
        shared_buckets = materialize_as_parquet(
            buckets.filter("members > 1"), "shared-buckets"
        )
        prefiltered = with_bitmap_membership(entries, shared_buckets, "bucket").filter(
            "maybe_listed"
        )
        matched = salted_join_groups(
            prefiltered.select("bucket", "node", "grams"),
            shared_buckets,
            "bucket",
            "node",
        )
        agg_exprs = named_columns(anchor="min(anchor)", buckets="collect_list(bucket)")
        candidates = materialize_as_parquet(
            matched.groupBy("node", "grams").agg(*agg_exprs), "candidates"
        )
    return candidates


def _blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Assign each candidate a ``block`` and a ``part`` index within its anchor group.

    Any assignment is correct, but grouping by anchor keeps the tile count low. Each group is split
    into parts small enough for a task, and into enough parts to use its share of the parallelism.
    """
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_tiles_expr = (
        f"count(*) * {_TILES_PER_TASK * num_partitions} / {max(candidates.count(), 1)}"
    )
    num_parts_expr = f"greatest(ceil({_WEIGHTED_NODE_COUNT} / {block_size}), floor(sqrt(2 * {target_tiles_expr})))"
    anchors = materialize_as_parquet(
        candidates.groupBy("anchor").agg(
            *named_columns(parts=num_parts_expr, members="count(*)")
        )
    )
    assigned = salted_join_groups(candidates, anchors, "anchor", "node")
    assigned = assigned.select(
        *_CANDIDATE_COLUMNS, "side", *named_columns(part="pmod(xxhash64(node), parts)")
    )
    return materialize_as_parquet(
        assigned.withColumn("block", F.xxhash64("anchor", "part")), "blocks"
    )


def _find_spanning_edges(
    blocks: DataFrame, verify_blocks: Callable[[DataFrame], DataFrame], block_size: int
) -> DataFrame:
    """Return enough links to produce the same connected components as the full set of links.

    The first pass compares one part of each group with all its candidates, which connects most of
    a near-duplicate group. The second compares the remaining nodes, skipping pairs that are
    already in the same large component.
    """
    links = verify_blocks(blocks.withColumn("side", F.expr("if(part > 0, 0L, NULL)")))
    remaining = blocks.filter("part > 0").select(*_CANDIDATE_COLUMNS)
    if remaining.isEmpty():
        return links
    remaining = materialize_as_parquet(
        connected_components(remaining, links), "unsettled"
    )
    agg_exprs = named_columns(
        side=f"if(2 * {_WEIGHTED_NODE_COUNT} >= {block_size}, component, NULL)",
        members="count(*)",
    )
    remaining = salted_join_groups(
        remaining,
        materialize_as_parquet(remaining.groupBy("component").agg(*agg_exprs)),
        "component",
        "node",
    )
    # Node ids are non-negative, so a negative anchor gives each large component its own blocks.
    remaining = materialize_as_parquet(
        remaining.withColumn("anchor", F.expr("coalesce(-1 - side, anchor)")),
        "candidates",
    )
    return links.union(verify_blocks(_blocks(remaining, block_size)))


def _tiles(documents: DataFrame, nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each node's text once per block that holds one of its candidates, sorted by tile.

    Blocks with the same ``side`` are not compared. A block with a null ``side`` can be paired with
    any block, including itself.
    """
    entries = blocks.select(
        "node", "block", "side", F.explode("buckets").alias("bucket")
    )
    entries = entries.withColumn("cell", F.xxhash64("bucket", "side"))
    paired_blocks_expr = (
        "flatten(filter(sides, other -> (other.side = side) IS NOT TRUE).blocks)"
    )
    paired_blocks = (
        entries.groupBy("bucket", "side", "cell")
        .agg(*named_columns(blocks="collect_set(block)", members="count(*)"))
        .select(
            "*",
            *named_columns(
                sides="collect_list(struct(side, blocks)) OVER (PARTITION BY bucket)"
            ),
        )
        .select("cell", "members", *named_columns(reach=paired_blocks_expr))
    )
    tile_members = (
        salted_join_groups(
            entries,
            materialize_as_parquet(paired_blocks).filter("size(reach) > 0"),
            "cell",
            "node",
        )
        .groupBy("node", "block")
        .agg(*named_columns(reach="array_distinct(flatten(collect_list(reach)))"))
        .join(nodes, "node")
        .select(
            "node", "block", "reach", "copies", "bands", "head.doc_id", "head.text_hash"
        )
        .withColumn("key", F.struct("doc_id", "text_hash"))
    )
    return (
        fetch_documents(
            documents.select("doc_id", "text"),
            materialize_as_parquet(tile_members, "tile-members"),
        )
        .select("node", "block", "reach", "copies", "bands", "row.text")
        .distinct()
        .withColumn("facing", F.explode("reach"))
        .select(
            *named_columns(low="least(block, facing)", high="greatest(block, facing)"),
            *("block", "node", "copies", "bands"),
            *named_columns(text="make_valid_utf8(coalesce(text, ''))"),
        )
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "block")
    )


def _verify_candidates(
    batches: Batches, n: int, threshold: float
) -> Iterator[Sequence]:
    tiles = groupby(
        _iter_tile_members(batches, n),
        key=lambda member: (member["low"], member["high"]),
    )
    return to_column_batches(
        row for _, members in tiles for row in _verify_tile(list(members), threshold)
    )


def _iter_tile_members(batches: Batches, n: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        members = batch.to_pylist()
        shingles, offsets = build_shingles(
            tokenize_whitespace([member.pop("text") for member in members]), n
        )
        for member, (start, end) in zip(members, pairwise(offsets), strict=True):
            ordered = np.sort(shingles[start:end])
            yield member | {
                "set": ordered[np.append(True, ordered[1:] != ordered[:-1])]
            }


def _verify_tile(
    members: list[dict], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Return each linked node, its minimum connected node and linked document count in the tile."""
    nodes, copies, bands = (
        np.array([m[k] for m in members]) for k in ("node", "copies", "bands")
    )
    low_count = sum(member["block"] == member["low"] for member in members)
    high_start = 0 if members[0]["low"] == members[0]["high"] else low_count
    collisions = np.zeros((low_count, len(members) - high_start), bool)
    for band in np.ascontiguousarray(bands.T):
        collisions |= band[:low_count, None] == band[high_start:]
    left, right = np.nonzero(np.triu(collisions, 1 - high_start))
    right = right + high_start

    sets = [member["set"] for member in members]
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = intersection_sizes(sets, left, right)
    is_link = overlaps / (sizes[left] + sizes[right] - overlaps) >= threshold
    src = np.concatenate([left[is_link], right[is_link]])
    dst = np.concatenate([right[is_link], left[is_link]])

    link_counts = np.zeros_like(copies)
    components = nodes.copy()
    np.add.at(link_counts, src, copies[dst])
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
    return zip(
        *(
            column[link_counts > 0].tolist()
            for column in (nodes, components, link_counts)
        ),
        strict=True,
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each digest's ``members`` count, ``n_links``, and its cluster's ``head`` and size."""
    linked = links.groupBy("node").agg(*named_columns(links="sum(links)"))
    linked = linked.join(nodes.select("node", "head", "copies"), "node")
    linked = materialize_as_parquet(connected_components(linked, links), "components")
    clusters = linked.groupBy("component").agg(
        *named_columns(
            class_head="min(head)", class_size="sum(copies)", members="count(*)"
        )
    )
    linked = salted_join_groups(
        linked.drop("head", "copies"),
        materialize_as_parquet(clusters),
        "component",
        "node",
    )
    digest_columns = named_columns(
        members="copies",
        n_links="copies - 1 + zeroifnull(links)",
        head="coalesce(class_head, head)",
        class_size="coalesce(class_size, copies)",
    )
    return materialize_as_parquet(
        nodes.join(linked, "node", "left").select("digest", *digest_columns), "classes"
    )
