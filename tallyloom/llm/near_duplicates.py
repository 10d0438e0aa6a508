"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Compute a BagMinHash signature per text and band it into LSH buckets. Exact duplicates collapse
   into one node, and nodes that share no bucket need no further work.
2. Group the remaining nodes by their largest bucket, in blocks of bounded size. Verify each block
   by exact multiset overlap, together with one representative from each block that shares a bucket
   with it. This merges a group of near duplicates of any size in linear work.
3. Exhaustively verify buckets that still span several clusters. A text is pruned if too few of its
   shingles occur in other clusters, which filters out matches on shared boilerplate. The rest probe
   the blocks that contain nodes from larger clusters in the same bucket.

Candidate pairs are never materialized as rows, a task holds at most one block plus a block's worth
of probes, and buckets are not capped. A match is missed only if no band collides, with a
probability of 3 in a million at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from tallyloom.llm.frames import (
    Save,
    broadcast_if_small,
    join_materialized,
    saved,
    scratch_tables,
    sanitize_text,
    unique_column_name,
)
from tallyloom.llm.words import group_indices
from tallyloom.llm.workers import as_list_array, sliced_udf, iter_slices
from tallyloom.operators.custom import Batches, to_batches
from tallyloom.operators.graphs import UNION_FIND_BATCH_SIZE, find_connected_components
from tallyloom.operators.keys import with_key_aggregate

# Added to each text's weight so that the number of rows per block is also bounded.
_ROW_OVERHEAD_WEIGHT = 500
_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


@dataclass(frozen=True)
class MatchConfig:
    """Texts match if the similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    Texts with similarity s share a bucket with probability ``1 - (1 - s**band_slots)**bands``. A
    block holds about ``block_weight`` shingles, which affects partitioning but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_weight: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: MatchConfig = MatchConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its ``key_col``, ``class_id`` and ``class_size``.

    A cluster contains documents that match directly or transitively, and its id is their smallest
    key. Matching ignores case and the type of whitespace. A text shorter than a shingle matches
    only the same words; null, empty and blank texts match each other. A row's cluster depends only
    on its text, so duplicate rows and null keys are handled like any other row.
    """
    with scratch_tables(docs.sparkSession) as save:
        doc_digests, clusters = _build_clusters(docs, config, key_col, text_col, save)
        assignments = join_materialized(doc_digests, clusters, "digest", "left").select(
            F.col("id").alias(key_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )
        return saved(assignments, "duplicate-classes")


def drop_near_duplicates(
    docs: DataFrame,
    config: MatchConfig = MatchConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest key in each cluster from ``cluster_near_duplicates``.

    Null keys sort last. On ties, such as duplicate rows, exactly one row is kept.
    """
    decision_col = unique_column_name(docs, "_verdict")
    with scratch_tables(docs.sparkSession) as save:
        doc_digests, clusters = _build_clusters(docs, config, key_col, text_col, save)
        is_canonical = F.col("leads") & F.equal_null("id", "class_id")
        decisions = saved(
            join_materialized(doc_digests, clusters, "digest")
            .groupBy("id", "digest", is_canonical.alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
            .select(F.struct("id", "digest", "stays").alias(decision_col)),
            "duplicate-verdicts",
        )
    decision = F.col(decision_col)
    join_condition = [
        F.equal_null(key_col, decision["id"]),
        _digest(sanitize_text(text_col)) == decision["digest"],
    ]
    joined = docs.join(broadcast_if_small(decisions), join_condition, "left")
    deduplicated = joined.filter(decision.isNull())
    if not decisions.filter(decision["stays"]).isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(decision["stays"]).dropDuplicates([decision_col])
        )
    return deduplicated.drop(decision_col)


def _build_clusters(
    docs: DataFrame, config: MatchConfig, key_col: str, text_col: str, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return (id, digest) per row, and (digest, class_id, class_size, leads) for non-singletons."""
    docs = docs.select(
        F.col(key_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    docs = docs.withColumn("digest", _digest(F.col("text")))
    sketched_docs = docs.withColumn("sketch", _sketch(config)).select(
        "id", "digest", "sketch.*"
    )
    sketches = save(sketched_docs, "signed")
    nodes = save(
        sketches.groupBy("digest", "weight", "buckets")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    node_blocks, bucket_members = _assign_blocks(nodes, config, save)
    block_lookup = broadcast_if_small(node_blocks.withColumnRenamed("digest", "wanted"))
    candidates = save(
        docs.join(
            block_lookup,
            [F.col("digest") == F.col("wanted"), F.equal_null("id", "first_id")],
        )
        .select("node", "block", "weight", "text")
        .dropDuplicates(["node"]),
        "residents",
    )

    singletons = candidates.withColumn("root", F.col("node"))
    roots = _connected_components(
        _verify_candidates(
            singletons, _representative_probes(bucket_members), config, "left"
        ),
        save,
    )
    unresolved, probes = _find_unresolved_candidates(
        bucket_members, _with_roots(candidates, roots), config, save
    )
    roots = _connected_components(
        roots.union(_verify_candidates(unresolved, probes, config, "inner")), save
    )

    sort_key = F.struct(
        F.col("first_id").isNull().alias("is_null"), "first_id", "digest"
    )
    members = _with_roots(nodes.select("node", "digest", "first_id", "copies"), roots)
    aggregates = {"first": F.min(sort_key), "class_size": F.sum("copies")}
    clusters = with_key_aggregate(
        members, ["root"], aggregates, spread_by="node"
    ).select(
        "digest",
        F.col("first.first_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("first.digest")).alias("leads"),
    )
    return sketches.select("id", "digest"), save(
        clusters.filter("class_size > 1"), "classes"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _sketch(config: MatchConfig) -> Column:
    """Return the shingle count of ``text`` and the LSH bucket of each signature band."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, config.bands * config.band_slots), config.bands
        )
        buckets = as_list_array(
            band_keys.reshape(-1), np.full(len(texts), config.bands)
        )
        return pa.StructArray.from_arrays(
            [bags.sizes(), buckets], ["weight", "buckets"]
        )

    return sliced_udf(compute_sketches, "weight bigint, buckets array<bigint>")("text")


def _shingle_tokens(config: MatchConfig) -> Column:
    """Encode the shingle multiset of ``text`` as a set of integer tokens."""

    def tokenize(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        return as_list_array(bags.tokens().view(np.int64), bags.sizes())

    return sliced_udf(tokenize, "array<bigint>")("text")


def _assign_blocks(
    nodes: DataFrame, config: MatchConfig, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return block assignments for nodes that share a bucket, and their (bucket, node, block)."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = save(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = save(join_materialized(node_buckets, shared_buckets, "bucket"), "members")
    largest_bucket = F.max(F.struct("count", "bucket"))["bucket"]
    primary_buckets = members.groupBy("node").agg(largest_bucket.alias("home"))
    bucketed_nodes = nodes.select("node", "digest", "first_id", "weight").join(
        primary_buckets, "node"
    )
    node_blocks = save(
        _split_groups(bucketed_nodes, "home", "block", config).drop("home"), "housed"
    )
    block_lookup = broadcast_if_small(node_blocks.select("node", "block"))
    return node_blocks, save(
        members.select("bucket", "node").join(block_lookup, "node"), "cells"
    )


def _split_groups(
    nodes: DataFrame, group_col: str, output_col: str, config: MatchConfig
) -> DataFrame:
    """Hash each group into roughly block-sized splits and add the split id as ``output_col``."""
    aggregates = {"load": F.sum(F.col("weight") + _ROW_OVERHEAD_WEIGHT)}
    salt = F.pmod(
        F.xxhash64(group_col, "node"), F.ceil(F.col("load") / config.block_weight)
    )
    nodes_with_load = with_key_aggregate(
        nodes, [group_col], aggregates, spread_by="node"
    )
    return nodes_with_load.withColumn(output_col, F.xxhash64(group_col, salt)).drop(
        "load"
    )


def _representative_probes(bucket_members: DataFrame) -> DataFrame:
    """Return probes (node, block) from one node per block of a bucket to its first block."""
    representatives = bucket_members.groupBy("bucket", "block").agg(
        F.min("node").alias("node")
    )
    return (
        with_key_aggregate(
            representatives, ["bucket"], {"host": F.min("block")}, spread_by="block"
        )
        .filter(F.col("host") != F.col("block"))
        .select("node", F.col("host").alias("block"))
        .distinct()
    )


def _find_unresolved_candidates(
    bucket_members: DataFrame, candidates: DataFrame, config: MatchConfig, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return candidates that share a bucket with another cluster, and the probes to verify them."""
    cluster_sizes = with_key_aggregate(
        candidates.select("node", "root"),
        ["root"],
        {"size": F.count("*")},
        spread_by="node",
    )
    ranks = save(
        cluster_sizes.select("node", F.struct("size", "root").alias("rank")), "ranks"
    )
    ranked = bucket_members.join(broadcast_if_small(ranks), "node")
    rank_bounds = {"lowest": F.min("rank"), "highest": F.max("rank")}
    # The largest cluster in a bucket stays in place; only the other clusters send probes.
    unresolved_members = save(
        with_key_aggregate(ranked, ["bucket"], rank_bounds, spread_by="node")
        .filter(F.col("lowest") != F.col("highest"))
        .select(*ranked.columns, (F.col("rank") < F.col("highest")).alias("travels")),
        "mixed",
    )
    probe_flags = unresolved_members.groupBy("node").agg(
        F.max("travels").alias("travels")
    )
    unresolved = save(candidates.join(probe_flags, "node"), "rivals")
    prunable = save(_find_prunable_nodes(unresolved, config, save), "spared")

    remaining = unresolved_members.join(
        broadcast_if_small(prunable), "node", "left_anti"
    )
    target_blocks = remaining.groupBy("bucket", F.col("block").alias("host")).agg(
        F.max("rank").alias("top")
    )
    probes = (
        join_materialized(
            remaining.filter("travels"), save(target_blocks, "hosts"), "bucket"
        )
        .filter((F.col("rank") < F.col("top")) & (F.col("block") != F.col("host")))
        .select("node", F.col("host").alias("block"))
        .distinct()
    )
    return unresolved, save(probes, "visits")


def _find_prunable_nodes(
    candidates: DataFrame, config: MatchConfig, save: Save
) -> DataFrame:
    """Return probe nodes that share too few shingles with other clusters to match any of them."""
    tokens = candidates.select(
        "node",
        "root",
        "weight",
        "travels",
        F.explode(_shingle_tokens(config)).alias("token"),
    )
    spans_clusters = (F.min("root") != F.max("root")).alias("crosses")
    shared_tokens = save(
        tokens.groupBy("token").agg(spans_clusters).filter("crosses"), "crossing"
    )
    return (
        join_materialized(tokens.filter("travels"), shared_tokens, "token", "left")
        .filter(F.col("crosses").isNull())
        .groupBy("node", "weight")
        .count()
        .filter((F.col("weight") - F.col("count")) / F.col("weight") < config.threshold)
        .select("node")
    )


def _verify_candidates(
    candidates: DataFrame, probes: DataFrame, config: MatchConfig, join_type: str
) -> DataFrame:
    """Return edges (node, root) between clusters, found per tile (a block and some of its probes).

    ``join_type`` is ``left`` to also verify blocks without probes, or ``inner`` to skip them.
    """
    weighted_probes = probes.join(
        broadcast_if_small(candidates.select("node", "weight")), "node"
    )
    tiled_probes = _split_groups(weighted_probes, "block", "tile", config)
    tiles = tiled_probes.select("block", "tile").distinct()
    block_members = candidates.select("node", "block").join(tiles, "block", join_type)
    tile_members = tiled_probes.select(
        "node", "tile", F.lit(True).alias("is_guest")
    ).union(block_members.select("node", F.coalesce("tile", "block"), F.lit(False)))

    def verify_partition(batches: Batches) -> Batches:
        by_tile = groupby(
            _tokenize_tile_rows(batches, config.shingle_words), key=itemgetter(0)
        )
        edges = (
            edge
            for _, tile_rows in by_tile
            for edge in _find_tile_edges(tile_rows, config.threshold)
        )
        return to_batches(edges, _EDGE_SCHEMA)

    return (
        tile_members.join(candidates, "node")
        .select("tile", "is_guest", "root", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_guest")
        .mapInArrow(verify_partition, "node bigint, root bigint")
    )


def _tokenize_tile_rows(batches: Batches, shingle_words: int) -> Iterator[tuple]:
    """Yield rows of (tile, is_guest, root, text) with each text replaced by its token set."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            *metadata_columns, texts = batch[row_slice].columns
            bags = build_shingle_bags(texts, shingle_words)
            token_sets = np.split(bags.tokens(), bags.sizes().cumsum()[:-1])
            yield from zip(
                *(column.to_pylist() for column in metadata_columns), token_sets
            )


def _find_tile_edges(
    tile_rows: Iterator[tuple], threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare each text with the preceding block members and yield one edge per merged cluster."""
    _, is_probe, roots, token_sets = zip(*tile_rows)
    roots = np.array(roots)
    sizes = np.array([len(tokens) for tokens in token_sets])
    block_size = is_probe.count(False)
    bitsets = _shared_token_bits(np.concatenate(token_sets), sizes)
    for i in range(1, len(roots)):
        candidates = np.flatnonzero(roots[: min(i, block_size)] != roots[i])
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = overlap / (sizes[candidates] + sizes[i] - overlap) >= threshold
        root, *merged_roots = sorted(
            {int(roots[i]), *roots[candidates[is_similar]].tolist()}
        )
        for merged_root in merged_roots:
            roots[roots == merged_root] = root
            yield merged_root, root


def _shared_token_bits(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per text, with a bit for each token that occurs in multiple texts."""
    _, token_ids, doc_freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    bit_positions = np.cumsum(doc_freqs > 1)
    is_shared = doc_freqs[token_ids] > 1
    row = group_indices(sizes)[is_shared]
    column = bit_positions[token_ids[is_shared]]
    bitsets = np.zeros((len(sizes), bit_positions[-1] // 64 + 1), np.uint64)
    masks = np.uint64(1) << (column % 64).astype(np.uint64)
    np.add.at(bitsets.reshape(-1), row * bitsets.shape[1] + column // 64, masks)
    return bitsets


def _connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Return (node, root) for connected nodes. Fuller partitions reduce the iterative work."""
    edges = save(edges, "links")
    return find_connected_components(
        edges.repartition(max(1, math.ceil(edges.count() / UNION_FIND_BATCH_SIZE)))
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))
