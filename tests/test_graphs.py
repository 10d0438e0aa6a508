"""Test graph operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyloom.operators.graphs import (
    find_connected_components,
    compute_page_rank,
    count_shared_members,
)
from tallyloom.sources.local_lists import from_rows
from tests.support import collect_multiset

RNG = random.Random(5)
GRAPHS = {
    "no links": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ordered chain": list(pairwise(range(200))),
    "shuffled chain": list(pairwise(RNG.sample(range(300), 300))),
    "large hub": [(999, n) for n in range(50)],
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(220)],
}


def reference_connected_components(links: list[tuple]) -> dict:
    roots = {node: node for link in links for node in link}
    while unmerged_links := [
        link for link in links if roots[link[0]] != roots[link[1]]
    ]:
        for source, target in unmerged_links:
            roots[source] = roots[target] = min(roots[source], roots[target])
    return roots


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
@pytest.mark.parametrize("links_at_once", [1, 1000])
def test_connected_components_match_reference(spark, links, links_at_once):
    expected = Counter(
        pair
        for pair in reference_connected_components(links).items()
        if pair[0] != pair[1]
    )
    df = from_rows(spark, links, "a int, b int")
    assert (
        collect_multiset(
            find_connected_components(df, hot_rows=5, links_at_once=links_at_once)
        )
        == expected
    )


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_page_rank_matches_power_iteration(spark, hot_rows):
    num_nodes, rng = 12, random.Random(2)
    # Node 0 is a hub, nodes 8 to 10 are dangling (no outgoing links) and node 11 is isolated.
    weights = {(0, target): 1 + target for target in range(11)}
    weights |= {
        (rng.randrange(1, 8), rng.randrange(11)): rng.randint(1, 9) for _ in range(20)
    }

    transition_matrix = np.zeros((num_nodes, num_nodes))
    for link, weight in weights.items():
        transition_matrix[link] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    rows = [(*link, weight) for link, weight in weights.items()]
    links_df = from_rows(spark, rows, "source bigint, target bigint, weight bigint")
    scores_df = compute_page_rank(
        spark.range(num_nodes).toDF("node"), links_df, iterations=4, hot_rows=hot_rows
    )
    assert [score for _, score in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("tile_side", [1, 4, 64])
def test_shared_member_counts_match_set_intersections(spark, tile_side):
    rng = random.Random(8)
    memberships = {(group, "everywhere") for group in range(25)}
    memberships |= {(group, f"twin {n}") for group in (3, 4, 27) for n in range(5)}
    memberships |= {
        (rng.randrange(30), f"member {rng.randrange(40)}") for _ in range(90)
    }

    members = {group: {m for g, m in memberships if g == group} for group in range(30)}
    shared_counts = (
        (a, b, len(members[a] & members[b])) for a, b in combinations(range(30), 2)
    )
    df = from_rows(spark, sorted(memberships), "club int, person string")
    result = count_shared_members(df, "club", "person", tile_side)
    assert collect_multiset(result) == Counter(row for row in shared_counts if row[2])
