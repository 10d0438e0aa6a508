"""Test row indexes, running totals, medians, slices and top-N against plain Python results."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.ordering import (
    get_top_n,
    get_top_n_per_key,
    compute_median_by_key,
    with_row_index,
    with_running_totals,
    with_slice_index,
)
from tallyloom.sources.local_lists import from_list, from_rows
from tests.support import (
    NO_COALESCE_CONF,
    get_max_partition_fraction,
    get_physical_plan,
    collect_multiset,
    settings,
)

POSITIONS = {
    "one row": [7],
    "fewer rows than slices": [-3, 4, 5],
    "dense": list(range(-500, 500)),
    "clustered": [-(2**63), *range(10**12, 10**12 + 3000, 3), 2**40, 2**63 - 1],
}
WORDS = [None, "", '"', "\\", "\uff76", "\U0001f34b", *(f"w{n}" for n in range(100))]
COUNTED_WORDS = [(n, word) for n in range(3) for word in WORDS]
RANKED_WORDS = sorted(
    COUNTED_WORDS, key=lambda row: (-row[0], row[1] is not None, row[1])
)


@pytest.mark.parametrize("slices", [1, 2, 5, 300])
@pytest.mark.parametrize("positions", POSITIONS.values(), ids=POSITIONS)
def test_slices_are_contiguous_and_balanced(spark, positions, slices):
    df = from_rows(spark, [(pos,) for pos in reversed(positions)], "pos bigint")
    expected = Counter(
        (pos, (slices * (index + 1) - 1) // len(positions))
        for index, pos in enumerate(sorted(positions))
    )
    assert collect_multiset(with_slice_index(df, "pos", slices)) == expected


def test_slicing_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        with_slice_index(spark.range(1000), "id", 4)
    )


def test_plan_contains_each_slice_boundary_once(spark):
    plan = get_physical_plan(with_slice_index(spark.range(777_000, 777_080), "id", 8))
    assert [plan.count(str(boundary)) for boundary in range(777_010, 777_080, 10)] == [
        1
    ] * 7


def test_slice_count_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        with_slice_index(spark.range(3), "id", 0)


@pytest.mark.parametrize("min_block_rows", [1, 200, 10_000])
def test_running_totals_per_key(spark, min_block_rows):
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + ["", "null", *"abcdefgh"]
    amounts = [None, -5, 3, 2**31 - 1]
    rows = [
        (pos, rng.choice(keys), rng.choice(amounts))
        for pos in rng.sample(range(10**9), 900)
    ]

    sums, expected = Counter(), Counter()
    for pos, key, amount in sorted(rows):
        sums[key] += amount or 0
        expected[pos, key, amount, sums[key]] += 1

    df = from_rows(spark, rows, "pos bigint, key string, amount int")
    totals_df = with_running_totals(
        df, ["pos"], {"total": "amount"}, ["key"], min_block_rows
    )
    assert collect_multiset(totals_df) == expected


@pytest.mark.parametrize("min_block_rows", [1, 10_000])
def test_medians_are_exact_for_keys_split_across_blocks(spark, min_block_rows):
    rng = random.Random(2)
    values = {
        "odd": [rng.randrange(-300, 300) for _ in range(901)],
        "even": rng.sample(range(10**6), 600),
        "two runs": [1, 1, 4, 4],
        "all equal": [7] * 50,
        "wide": [2**31 - 1, 2**31 - 2],
        None: [3],
    }
    rows = [(key, value) for key in values for value in [None, *values[key]]] + [
        ("empty", None)
    ]
    df = from_rows(spark, rows, "key string, value int")
    medians_df = compute_median_by_key(df, ["key"], "value", min_block_rows)
    assert collect_multiset(medians_df) == Counter(
        (key, statistics.median(values[key])) for key in values
    )


def test_running_totals_support_multi_column_ordering(spark):
    df = from_rows(spark, COUNTED_WORDS, "n int, word string")
    ranked_df = with_running_totals(
        df, [-F.col("n"), "word"], {"rank": F.lit(1)}, min_block_rows=1
    )
    assert collect_multiset(ranked_df) == Counter(
        (*row, rank) for rank, row in enumerate(RANKED_WORDS, 1)
    )


def test_row_index_supports_multi_column_ordering(spark):
    df = from_rows(spark, COUNTED_WORDS, "n int, word string")
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = with_row_index(df, [-F.col("n"), "word"])
    assert collect_multiset(indexed_df) == Counter(
        (*row, index) for index, row in enumerate(RANKED_WORDS)
    )


def test_running_totals_spread_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 4 == 0, F.col("id"))
    )
    totals_df = with_running_totals(
        df, ["id"], {"n": F.lit(1)}, ["key"], min_block_rows=100
    )
    assert get_max_partition_fraction(totals_df) < 0.2
    assert totals_df.agg(F.max("n")).first()[0] == 30_000


def test_block_partitioning_is_deterministic(spark):
    def collect_block_assignments() -> Counter:
        totals_df = with_running_totals(
            spark.range(5000), ["id"], {"n": F.lit(1)}, min_block_rows=100
        )
        return collect_multiset(totals_df.withColumn("block", F.spark_partition_id()))

    assert collect_block_assignments() == collect_block_assignments()


def test_indexed_rows_are_sorted_without_extra_shuffle(spark):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = with_row_index(spark.range(1000), [-F.col("id")])
    assert "Exchange" not in get_physical_plan(indexed_df)
    assert indexed_df.collect() == [(999 - index, index) for index in range(1000)]
    assert get_max_partition_fraction(indexed_df) < 0.2


def test_top_n_by_position_and_by_value(spark):
    numbers_df = from_list(spark, [5, 7, 8, 6, 9, 1, 2, 9, 4], "num int", slices=2)
    numbers_df = numbers_df.withColumnRenamed("place", "pos")
    assert get_top_n(numbers_df, ["pos"], 2).select("place", "num").collect() == [
        (1, 5),
        (2, 7),
    ]
    top_df = get_top_n(numbers_df.select("num"), [F.desc("num")], 3)
    assert top_df.collect() == [(1, 9), (2, 9), (3, 8)]


def test_top_n_avoids_global_sort(spark):
    plan = get_physical_plan(get_top_n(spark.range(1000), [F.desc("id")], 2))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    top_df = get_top_n_per_key(df, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_multiset(top_df) == Counter(
        [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )
