"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one *node* with a MinHash signature.
2. Nodes whose signatures match in a band share an LSH bucket.
3. In a large group of near duplicates, each node is compared exactly with one pivot node. The closest form a *core*, in
   which every pair is guaranteed to be linked. These links are counted, not enumerated, so a core's cost is linear.
4. Nodes are partitioned into small *blocks* of similar nodes. Two blocks that share a bucket form a *tile*, unless both
   belong to the same core. Every other candidate pair thus falls in exactly one tile, and large groups span many tiles.
5. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as the posterior probability that
   it reaches the threshold falls below the tolerance.
6. Texts are fetched only for the remaining pairs and compared exactly. Each tile outputs link counts and a spanning
   forest rather than individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm import minhash
from shortlist.llm.arrays import to_binary_array, flat_bytes, iter_batch_slices
from shortlist.llm.components import connected_components, local_connected_components
from shortlist.llm.expressions import digest
from shortlist.llm.frames import text_or_empty
from shortlist.operators.joins import SALT, salt_hot_keys, salted_join
from shortlist.session import stage

BLOCK_NODES = 128
BLOCK_SHINGLES = 500_000

_TILE_KEYS = ("low", "high")
_NO_CORE = ""
_VALUE_BYTES = 4


def cluster_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    hashes: int = 128,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Cluster documents by linking pairs whose ``shingle``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are lower-cased and split on ASCII whitespace; a text with fewer than ``shingle`` words is a single shingle.
    Every link is verified exactly. A pair exactly at the threshold is missed with probability on the order of
    ``tolerance``.

    Returns one row per ``doc_id``: ``class_id``, the smallest id in its connected component; ``n_links``, the number of
    other documents linked to it, including exact duplicates; and ``n_copies``, the number of documents with identical
    text, including itself. Texts with no words, including nulls, are linked only to their exact duplicates. Rows with a
    null id are dropped, and among rows with the same id, the one with the smallest text digest is used.
    """
    if not 0 < threshold <= 1 or shingle < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle must be positive.")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    sketch = F.min(F.struct("digest", "shingles", "signature")).alias("sketch")
    doc_sketches = stage(
        _compute_sketches(texts, shingle, hashes)
        .groupBy("doc_id")
        .agg(sketch)
        .select("doc_id", "sketch.*")
    )
    nodes = stage(
        doc_sketches.groupBy("digest", "shingles", "signature").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    bucketed_nodes = _assign_bucket_leaders(
        nodes.filter(F.col("shingles") > 0),
        hashes,
        choose_band_width(hashes, threshold, tolerance),
    )
    node_texts = _join_node_texts(bucketed_nodes, nodes, texts)
    cores = _find_cores(bucketed_nodes, node_texts, shingle, threshold)
    required = minhash.compute_required_matches(hashes, threshold, tolerance)
    candidates = stage(
        _prune_candidates(
            _tiles(_assign_blocks(bucketed_nodes, cores)).join(nodes, "node"), required
        )
    )
    verified_links = _verify_candidates(
        node_texts.drop("n").join(candidates.hint("shuffle_hash"), "node"),
        shingle,
        threshold,
    )
    links = stage(verified_links.unionByName(_link_core_nodes(cores)))

    roots = connected_components(links.filter(F.col("root") < F.col("node")))
    degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    clustered_nodes = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    clusters_by_digest = clustered_nodes.select(
        "digest",
        F.coalesce("root", "node").alias("class_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.col("n").alias("n_copies"),
    )
    return salted_join(
        doc_sketches.select("doc_id", "digest"),
        clusters_by_digest,
        "digest",
        sizes=nodes,
    ).drop("digest")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster from ``cluster_near_duplicates``."""
    representative_ids = (
        cluster_near_duplicates(docs, **options)
        .filter(F.col("doc_id") == F.col("class_id"))
        .select("doc_id")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.struct("*").alias("document"),
        text_or_empty().alias("text"),
    )
    unique_docs = keyed_docs.groupBy("doc_id").agg(
        F.min_by("document", digest(F.col("text"))).alias("document")
    )
    return unique_docs.join(representative_ids, "doc_id", "left_semi").select(
        "document.*"
    )


def choose_band_width(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``tolerance``."""
    valid_widths = [
        width
        for width in range(1, num_hashes + 1)
        if (1 - threshold**width) ** (num_hashes // width) <= tolerance
    ]
    if not valid_widths:
        raise ValueError(
            f"This threshold and tolerance need {math.ceil(math.log(tolerance, 1 - threshold))} hashes."
        )
    return max(valid_widths)


def _compute_sketches(
    texts: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "text")
        ):
            shingle_counts, min_hashes = minhash.compute_signatures(
                chunk["text"], shingle_size, num_hashes
            )
            signatures = to_binary_array(
                min_hashes, num_hashes * np.arange(len(chunk) + 1)
            )
            yield chunk.drop_columns("text").append_column(
                "shingles", shingle_counts
            ).append_column("signature", signatures)

    lowercase_texts = texts.withColumn("text", F.lower("text"))
    return lowercase_texts.mapInArrow(
        sketch_texts, "doc_id long, digest binary, shingles long, signature binary"
    )


def _assign_bucket_leaders(nodes: DataFrame, num_hashes: int, width: int) -> DataFrame:
    """Return each node with shared ``buckets``, their smallest node as ``leader``, and their total size as ``reach``."""
    band_bytes = width * _VALUE_BYTES
    band_hashes = [
        F.xxhash64(F.lit(i), F.substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(num_hashes // width)
    ]
    bucket_entries = nodes.select(
        "node", "shingles", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("node").alias("leader")
    )
    shared_buckets = stage(bucket_stats.filter(F.col("n") > 1))
    return stage(
        salted_join(bucket_entries, shared_buckets, "bucket", sizes=shared_buckets)
        .groupBy("node", "shingles")
        .agg(
            F.min("leader").alias("leader"),
            F.collect_set("bucket").alias("buckets"),
            F.sum("n").alias("reach"),
        )
    )


def _join_node_texts(
    bucketed_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the lower-cased ``text`` and the document count ``n`` for each node in ``bucketed_nodes``."""
    node_digests = nodes.join(bucketed_nodes, "node", "left_semi").select(
        "node", "digest", "n"
    )
    node_texts = texts.withColumnRenamed("doc_id", "node").join(
        node_digests.hint("shuffle_hash"), ["node", "digest"]
    )
    return stage(
        node_texts.dropDuplicates(["node", "digest"]).select(
            "node", "n", F.lower("text").alias("text")
        )
    )


def _compute_group_sizes(
    bucketed_nodes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's node count ``n`` and the number of bounded-size ``blocks`` it needs."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_NODES, F.sum("shingles") / BLOCK_SHINGLES)
    )
    return bucketed_nodes.groupBy(*keys).agg(
        F.count("*").alias("n"), num_blocks.alias("blocks"), *extra_aggs
    )


def _hash_to_block() -> Column:
    return F.pmod(F.xxhash64("node"), "blocks")


def _find_cores(
    bucketed_nodes: DataFrame,
    node_texts: DataFrame,
    shingle_size: int,
    threshold: float,
) -> DataFrame:
    """For each multi-block group, find the nodes within half the maximum distance of its pivot (most central node).

    Jaccard distance satisfies the triangle inequality, so all nodes in such a ``core`` are linked to each other.
    """

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        block = block.sort_by("is_member")
        member_indices = np.arange(1, len(block))
        similarity = minhash.exact_jaccard(
            block["text"].combine_chunks(),
            np.zeros_like(member_indices),
            member_indices,
            shingle_size,
        )
        return block.select(["node", "n", "core"]).take(
            member_indices[similarity > (1 + threshold) / 2]
        )

    pivot = F.max_by("node", F.struct("reach", "node")).alias("core")
    groups = _compute_group_sizes(bucketed_nodes, ["leader"], pivot).filter(
        F.col("blocks") > 1
    )
    members = salted_join(
        bucketed_nodes.select("node", "leader"), groups, "leader", sizes=groups
    ).select(
        "node", "core", _hash_to_block().alias("block"), F.lit(True).alias("is_member")
    )
    pivots = groups.selectExpr("core AS node", "core", "blocks AS n")
    block_pivots = pivots.selectExpr(
        "node", "core", "explode(sequence(0, n - 1)) AS block", "false AS is_member"
    )
    salted_nodes, replicated_texts = salt_hot_keys(
        members.unionByName(block_pivots), node_texts, ["node"], sizes=pivots
    )
    blocks = replicated_texts.join(
        salted_nodes.hint("shuffle_hash"), ["node", SALT]
    ).groupBy("core", "block")
    return stage(blocks.applyInArrow(filter_near_pivot, "node long, n long, core long"))


def _link_core_nodes(cores: DataFrame) -> DataFrame:
    """For each core node, return the number of ``linked`` documents and the core's smallest node as ``root``."""
    core_stats = cores.groupBy("core").agg(
        F.count("*").alias("n"), F.sum("n").alias("total"), F.min("node").alias("root")
    )
    members = salted_join(
        cores.withColumnRenamed("n", "own"), core_stats, "core", sizes=core_stats
    )
    return members.selectExpr("node", "root", "total - own AS linked")


def _assign_blocks(bucketed_nodes: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each node a ``block`` by hash partitioning its leader's group, keeping ``core`` nodes separate."""
    core = F.coalesce(F.col("core").cast("string"), F.lit(_NO_CORE))
    nodes_with_core = bucketed_nodes.join(cores.drop("n"), "node", "left").withColumn(
        "core", core
    )
    groups = _compute_group_sizes(nodes_with_core, ["leader", "core"])
    block = F.xxhash64("leader", "core", _hash_to_block()).alias("block")
    return salted_join(
        nodes_with_core, groups, ["leader", "core"], sizes=groups
    ).select("node", "core", block, "buckets")


def _tiles(seats: DataFrame) -> DataFrame:
    """Return one row per node and block it shares a bucket with, keyed by the block pair ``low`` and ``high``.

    Each block is joined to the relevant cores first and only then to their blocks, which avoids a quadratic self-join
    within a core.
    """
    bucket_entries = seats.select(
        "node", "core", "block", F.explode("buckets").alias("bucket")
    )
    bucket_blocks = stage(
        bucket_entries.groupBy("bucket", "core", "block").agg(
            F.collect_list("node").alias("nodes")
        )
    )
    block_core_pairs = salted_join(
        bucket_blocks.withColumnRenamed("core", "own"),
        bucket_blocks.select("bucket", "core").distinct(),
        "bucket",
    )
    block_core_pairs = block_core_pairs.filter(
        (F.col("own") != F.col("core")) | (F.col("own") == _NO_CORE)
    )
    block_pairs = salted_join(
        block_core_pairs,
        bucket_blocks.select("bucket", "core", F.col("block").alias("other")),
        ["bucket", "core"],
    )
    nodes_by_block_pair = (
        block_pairs.filter((F.col("block") != F.col("other")) | (F.size("nodes") > 1))
        .groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
    )
    tile_keys = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return nodes_by_block_pair.select(
        *tile_keys, "block", F.explode("nodes").alias("node")
    )


def _prune_candidates(tiles: DataFrame, required: list[int]) -> DataFrame:
    """Return each tile's nodes that remain in a candidate pair. ``partners`` is a bitmap over them in ascending order."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        signatures = (
            flat_bytes(tile["signature"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(len(tile), -1)
        )
        block_ids = tile["block"].to_numpy()
        left, right = np.triu_indices(len(tile), 1)
        belongs_to_tile = (block_ids[left] != block_ids[right]) | (
            tile["low"][0] == tile["high"][0]
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[
            minhash.prune_pairs(
                signatures, left[belongs_to_tile], right[belongs_to_tile], required
            )
        ] = True
        candidate_indices = np.flatnonzero(
            adjacency.any(axis=0) | adjacency.any(axis=1)
        )
        bitmaps = np.packbits(
            adjacency[np.ix_(candidate_indices, candidate_indices)], axis=1
        )
        partners = to_binary_array(
            bitmaps, bitmaps.shape[1] * np.arange(len(candidate_indices) + 1)
        )
        return (
            tile.select([*_TILE_KEYS, "node", "n"])
            .take(candidate_indices)
            .append_column("partners", partners)
        )

    schema = "low long, high long, node long, n long, partners binary"
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(prune_tile, schema)


def _verify_candidates(
    candidates: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Verify pairs exactly, returning per tile each linked node's ``linked`` document count and smallest reachable node."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        doc_counts = tile["n"].to_numpy()
        bitmaps = flat_bytes(tile["partners"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
        is_similar = (
            minhash.exact_jaccard(
                tile["text"].combine_chunks(), left, right, shingle_size
            )
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
        link_counts = np.bincount(
            np.append(left, right), doc_counts[np.append(right, left)], len(tile)
        ).astype(np.int64)
        roots = nodes[local_connected_components(len(tile), left, right)]
        return pa.table({"node": nodes, "root": roots, "linked": link_counts}).filter(
            link_counts > 0
        )

    return candidates.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, root long, linked long"
    )
