"""Tests for top-k search against a brute-force reference implementation."""

from __future__ import annotations

import math
import operator

import numpy as np
import pytest

from tallyloom.llm.impact_search import ImpactIndex, quantise, top_inner_products
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import to_multiset, collect_multiset

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scored = (
            (-sum(map(operator.mul, query, v)), vec_id) for vec_id, v in vectors.items()
        )
        top_k = sorted(match for match in scored if match[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


def generate_vectors(distribution: str, num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    dense = rng.normal(0, 128, (num_rows, 24)).astype(np.int64)
    return {
        "dense": dense,
        "sparse": dense * (rng.random(dense.shape) < 0.1),
        "tied": dense[rng.integers(0, 3, num_rows)],
        "tiny": dense // 200,
        "zero": dense * 0,
        "uneven": dense * np.where(np.arange(num_rows) % 50 == 0, 10**6, 1)[:, None],
    }[distribution]


@pytest.mark.parametrize("shape", ["dense", "sparse", "tied", "tiny", "zero", "uneven"])
@pytest.mark.parametrize("rows", [1, 10, 11, 700])
def test_index_search_matches_brute_force(shape, rows):
    vectors = generate_vectors(shape, rows)
    ids = np.arange(rows)[::-1]
    results = ImpactIndex(ids, vectors).search(ids[::10], vectors[::10], 10)
    ranked = [
        (query_id, rank, vec_id, score)
        for columns in results
        for rank, (query_id, vec_id, score) in enumerate(zip(*columns), start=1)
    ]
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    queries = {vec_id: vectors_by_id[vec_id] for vec_id in ids[::10]}
    assert to_multiset(ranked) == to_multiset(
        brute_force_top_k(vectors_by_id, queries, 10)
    )


def test_early_termination_limits_postings_read_and_rescoring():
    vectors = generate_vectors("dense", 5000)
    ids = np.arange(5000)
    index = ImpactIndex(ids, vectors)
    list(index.search(ids[:50], vectors[:50], 10))
    assert index.postings_read < 0.7 * 50 * vectors.size
    assert index.rescored < 0.1 * 50 * len(ids)


@pytest.mark.parametrize("tile_components", [1 << 20, 32 * 40])
def test_result_is_independent_of_tile_size(spark, tile_components):
    mixed_vectors = np.vstack(
        [generate_vectors("dense", 200), generate_vectors("tied", 100)]
    )
    vectors = dict(enumerate(mixed_vectors.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 300, 3)} | {999: [1] * 24}
    input_dfs = (
        table(spark, list(rows.items()), VECTORS_SCHEMA) for rows in (vectors, queries)
    )
    result = top_inner_products(*input_dfs, 10, tile_components=tile_components)
    assert collect_multiset(result) == to_multiset(
        brute_force_top_k(vectors, queries, 10)
    )


def test_handles_nulls_duplicates_unequal_lengths_and_large_components(spark):
    valid_vectors = {1: [2, 3], 2: [], 3: [5], 4: [1, 1, 9], 5: [2**53 + 1, 0]}
    rows = [
        *valid_vectors.items(),
        (1, [2, 3]),
        (3, [6]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    assert collect_multiset(top_inner_products(vectors, vectors, 10)) == to_multiset(
        brute_force_top_k(valid_vectors, valid_vectors, 10)
    )


def test_scores_saturate_on_int64_overflow():
    ids = np.arange(3)
    vectors = np.array([[2**62], [2**62], [-(2**62)]])
    ((_, neighbor_ids, scores),) = ImpactIndex(ids, vectors).search(
        ids[:1], vectors[:1], 10
    )
    assert (neighbor_ids.tolist(), scores.tolist()) == ([1, 2], [2**63 - 1, 1 - 2**63])


def test_only_finite_vectors_are_quantised(spark):
    float_vectors = [
        [0.5, -0.0001],
        [],
        None,
        [None],
        [math.nan],
        [math.inf],
        [1.0, -math.inf],
    ]
    vectors = table(spark, [(vector,) for vector in float_vectors], "v array<float>")
    actual = [row[0] for row in vectors.select(quantise("v", 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None, None]
