"""Exact top-k inner product search, using score-at-a-time traversal of an impact-ordered index.

Each dimension is a term. Its postings are grouped into segments by impact (the quantised component
value), and segments are processed by descending impact magnitude. The contribution of a vector's
unread postings is bounded by their norm times the query's norm. A query terminates early once this
bound leaves only a few top-k candidates, which are then rescored exactly.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each (shard,
block) tile is searched within one task, so nothing is broadcast and a tile emits at most k rows
per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.llm.frames import saved
from tallyloom.llm.words import group_indices, positions_in_group
from tallyloom.operators.ordering import get_top_n_per_key
from tallyloom.session import get_parallelism

TILE_COMPONENTS = 1 << 20

# Tiles are sized for at least this many dimensions, capping their rows for low-dimensional vectors.
_MIN_DIMENSIONS = 32
_QUERY_BATCH_SIZE = 64
# The target impact of a 99.9th-percentile component. Outliers are clipped at the maximum impact.
_LARGE_IMPACT = 16
_MAX_IMPACT = 127
# Postings are split into this many equal tiers, with an early termination check after each.
_NUM_TIERS = 6
# Rescoring this fraction of a shard exactly is cheaper than reading more postings.
_SMALL_FRACTION = 1 / 16
# Relative to the product of the two norms, and well above any rounding error in a score.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    doubles = as_column(vector).cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as (query_id, rank, ``key``, score).

    Both DataFrames need an integer ``key`` and an integer array ``vector``. Ties go to the smaller
    key, and a query never matches its own key. Rows with a null key, vector or component are
    dropped. Rows are deduplicated by key, keeping the smallest vector. Shorter vectors are
    zero-padded, and scores that overflow are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    vectors, queries = (
        saved(_select_valid_vectors(df, key, vector), "vectors")
        for df in (vectors, queries)
    )
    (vector_count, vector_dims), (query_count, query_dims) = (
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (vectors, queries)
    )
    num_dims = max(vector_dims, query_dims, 1)
    tile_rows = max(1, tile_components // max(num_dims, _MIN_DIMENSIONS))
    num_shards, num_blocks = (
        max(1, math.ceil(count / tile_rows)) for count in (vector_count, query_count)
    )
    num_partitions = min(num_shards * num_blocks, get_parallelism(vectors.sparkSession))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        """Hash rows into buckets, replicate them per bucket of the other side, and group by tile."""
        return (
            df.withColumn(bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .withColumn(
                "tile", F.col("block").cast("bigint") * num_shards + F.col("shard")
            )
            .select("tile", "id", "vector")
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if shard.num_rows == 0 or block.num_rows == 0:
            return _MATCH_SCHEMA.empty_table()
        results = ImpactIndex(*_as_matrix(shard, num_dims)).search(
            *_as_matrix(block, num_dims), k
        )
        return pa.table(list(map(np.concatenate, zip(*results))), schema=_MATCH_SCHEMA)

    matches_df = (
        group_by_tile(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_tile(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search_tile, "query_id bigint, id bigint, score bigint")
    )
    top_k_df = get_top_n_per_key(matches_df, ["query_id"], [F.desc("score"), "id"], k)
    return top_k_df.select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(key), "score"
    )


class _Tier(NamedTuple):
    """Consecutive segments (dimension, value, rows), and each vector's residual norm after them."""

    segments: list[tuple[int, float, np.ndarray]]
    unread: np.ndarray


class ImpactIndex:
    """Impact-ordered index of one shard. ``postings_read`` and ``rescored`` sum over all queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self._tiers = list(_tiers(vectors.astype(float)))
        self.postings_read = self.rescored = 0

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """Yield (query id, id, score) arrays for each query's top ``k`` vectors in this shard."""
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for offset, rows in self._possible_members(
                ids[batch], queries[batch].astype(float), k
            ):
                yield self._best(ids[start + offset], queries[start + offset], rows, k)

    def _possible_members(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and candidate rows, guaranteed to include its top ``k`` and ties."""
        active = np.arange(len(ids))
        scores = np.where(self._ids[:, None] == ids, -np.inf, 0.0)
        for tier in self._tiers:
            weights = np.ascontiguousarray(queries[active].T)
            queries_per_dim = np.count_nonzero(weights, axis=1).tolist()
            for dimension, value, rows in tier.segments:
                if queries_per_dim[dimension]:
                    scores[rows] += value * weights[dimension]
                    self.postings_read += len(rows) * queries_per_dim[dimension]

            is_candidate = self._within_reach(scores, tier.unread, queries[active], k)
            is_done = is_candidate.sum(axis=0) <= k + _SMALL_FRACTION * len(self._ids)
            is_done |= tier is self._tiers[-1]
            for column in np.flatnonzero(is_done):
                yield active[column], np.flatnonzero(is_candidate[:, column])
            if is_done.all():
                return
            active = active[~is_done]
            scores = scores.compress(~is_done, axis=1)

    def _within_reach(
        self,
        scores: np.ndarray,
        residual_norms: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Flag vectors whose upper bound reaches the lowest true score in a query's current top k."""
        query_norms = np.linalg.norm(queries, axis=1)
        top_k = np.argpartition(scores, max(len(scores) - k, 0), axis=0)[-k:]
        lower_bounds = np.einsum("kqd,qd->kq", self._vectors[top_k], queries)
        lower_bounds -= _ROUNDING_TOLERANCE * self._lengths[top_k] * query_norms
        lower_bounds[np.take_along_axis(scores, top_k, axis=0) == -np.inf] = -np.inf
        upper_bounds = scores + np.outer(
            residual_norms + _ROUNDING_TOLERANCE * self._lengths, query_norms
        )
        return upper_bounds >= lower_bounds.min(axis=0)

    def _best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple:
        """Rescore ``rows`` with exact integer arithmetic and return the top ``k``."""
        rows = rows[self._ids[rows] != query_id]
        self.rescored += len(rows)
        score_bound = self._lengths[rows].max(initial=0) * np.linalg.norm(
            query.astype(float)
        )
        if score_bound < _MAX_SCORE / 2:
            scores = self._vectors[rows] @ query
        else:
            exact_scores = self._vectors[rows].astype(object) @ query.astype(object)
            scores = exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return np.full(len(top_k), query_id), self._ids[rows[top_k]], scores[top_k]


def _tiers(residuals: np.ndarray) -> Iterator[_Tier]:
    """Quantise vectors and yield tiers of posting segments, by descending impact magnitude."""
    magnitudes = np.abs(residuals[residuals != 0])
    step = (
        max(1.0, np.quantile(magnitudes, 0.999) / _LARGE_IMPACT)
        if len(magnitudes)
        else 1.0
    )
    all_impacts = (
        np.rint(residuals / step).clip(-_MAX_IMPACT, _MAX_IMPACT).astype(np.int64)
    )
    rows, dimensions = np.nonzero(all_impacts)
    impacts = all_impacts[rows, dimensions]
    segment_keys = (
        (_MAX_IMPACT - np.abs(impacts)) * residuals.shape[1] + dimensions
    ) * 2 + (impacts < 0)
    order = np.argsort(segment_keys, kind="stable")
    starts = np.flatnonzero(np.diff(segment_keys[order], prepend=-1)).tolist()

    segments_by_tier = [[] for _ in range(_NUM_TIERS)]
    for start, end in pairwise([*starts, len(order)]):
        first_posting = order[start]
        segment_rows = rows[order[start:end]]
        tier = segments_by_tier[start * _NUM_TIERS // len(order)]
        tier.append(
            (dimensions[first_posting], step * impacts[first_posting], segment_rows)
        )
    for segments in segments_by_tier:
        for dimension, value, segment_rows in segments:
            residuals[segment_rows, dimension] -= value
        yield _Tier(segments, np.linalg.norm(residuals, axis=1))


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.select(F.col(key).cast("bigint"), F.col(vector).cast("array<bigint>"))
        .toDF("id", "vector")
        .filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _as_matrix(table: pa.Table, num_dims: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[group_indices(lengths), positions_in_group(lengths)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["id"].to_numpy(), matrix
