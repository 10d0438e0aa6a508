"""Tests for source mixing against a reference that sorts each source by hash."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tallyloom.llm.mixing import cycled_weights, named_weights, plan_mix
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, collect_multiset

DOC_SIZES_SCHEMA = "doc_id bigint, source string, n bigint"
SHARES = [0.1, 0.6, 1.5, 5.0]


@pytest.fixture(scope="module")
def sized(spark):
    rng = Random(0)
    sources = (
        ["hot"] * 5000
        + ["Z"] * 900
        + ["é"] * 3000
        + ["😀"] * 40
        + ["\uffff", None] * 700
    )
    rows = [
        (doc_id, source, rng.randint(0, 300)) for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, DOC_SIZES_SCHEMA)


@pytest.fixture(scope="module")
def mix(sized):
    return plan_mix(sized, "n", cycled_weights([3, 1, 2]), SHARES, max_repeats=2)


def redistribute_capped_targets(sizes: dict, share: float) -> dict:
    """Cap each target at twice its source size and iteratively redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = dict.fromkeys(sizes, 0.0)
    excess = share * sum(sizes.values())
    while excess > 1e-9 and (
        uncapped_sources := [s for s in sizes if targets[s] < 2 * sizes[s]]
    ):
        size_per_weight = excess / sum(weights[source] for source in uncapped_sources)
        excess = 0
        for source in uncapped_sources:
            proposed_target = targets[source] + size_per_weight * weights[source]
            targets[source] = min(proposed_target, 2 * sizes[source])
            excess += proposed_target - targets[source]
    return targets


@pytest.mark.parametrize("share", SHARES)
def test_selects_hash_ordered_prefix_closest_to_each_source_target(sized, mix, share):
    rows_by_source = defaultdict(list)
    for row in mix.with_copies(sized, share).orderBy(mix.ticket).toArrow().to_pylist():
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["n"] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in redistribute_capped_targets(sizes, share).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(target)
        copies = [row["copies"] for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 2
        )

        prefix_sums = [0]
        for row in rows * 2:
            prefix_sums.append(prefix_sums[-1] + row["n"])
        sampled_size = sum(row["n"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - target)
            <= min(abs(total - target) for total in prefix_sums) + 1
        )


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(sized, mix):
    samples = [collect_by_id(mix.with_copies(sized, share)) for share in SHARES]
    for smaller, larger in zip(samples, samples[1:]):
        assert all(
            row["copies"] <= larger[doc_id]["copies"] for doc_id, row in smaller.items()
        )
    repartitioned_mix = plan_mix(
        sized.repartition(7), "n", cycled_weights([3, 1, 2]), [0.6], max_repeats=2
    )
    assert collect_by_id(repartitioned_mix.with_copies(sized, 0.6)) == samples[1]


def test_mix_is_applied_without_sort_shuffle_or_python_udfs(sized, mix):
    mixed_df = mix.mixed(sized, 1.5)
    expected = {
        (doc_id,): row["copies"]
        for doc_id, row in collect_by_id(mix.with_copies(sized, 1.5)).items()
    }
    assert collect_multiset(mixed_df.select("doc_id")) == {
        key: n for key, n in expected.items() if n
    }
    assert mixed_df.columns == sized.columns
    plan = get_physical_plan(mixed_df)
    assert not any(
        node in plan for node in ("Sort", "Python", "Arrow", "hashpartitioning")
    )
    with pytest.raises(ValueError, match="not planned"):
        mix.mixed(sized, 0.2)


def test_handles_nulls_zero_weights_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, None, 30),
        (None, None, 30),
        (2, "unnamed", 40),
    ]
    rows += [(3, "empty", None), (4, "empty", -5)]
    docs = with_conflicting_columns(table(spark, rows, DOC_SIZES_SCHEMA))
    weights = named_weights({"a": 1, None: 1, "empty": 1})
    result = plan_mix(docs, "n", weights, [1.0], max_repeats=2).with_copies(docs, 1.0)
    assert collect_multiset(result.select("doc_id", "target", "copies")) == to_multiset(
        [
            (1, 40, 2),
            (1, 40, 2),
            (None, 80, 1),
            (None, 80, 1),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
        ]
    )
    assert_preserves_conflicting_columns(result, replaced=("target",))
