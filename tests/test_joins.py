"""Test each join strategy against a nested-loop reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.joins import JOIN_TYPES, intersect_distinct, join_on_key
from tallyloom.operators.keys import with_key_aggregate
from tallyloom.sources.local_lists import from_rows
from tests.support import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_multiset,
)

JOIN_STRATEGIES = {
    "broadcast": {},
    "shuffle": {"broadcast_bytes": 0, "hot_rows": 10**12},
    "cells": {"broadcast_bytes": 0, "hot_rows": 10},
}

# (left, right) row counts for each join key.
SKEW_SCENARIOS = {
    "hot on one side": {
        "a": (3000, 2),
        None: (1, 3000),
        "b": (3000, 0),
        "c": (0, 3000),
    },
    "hot on both sides": {None: (700, 600)},
}
RARE_KEYS = {"": (1, 2), "null": (2, 2), "left": (1, 0), "right": (0, 1)}


def nested_loop_join(left: Counter, right: Counter, how: str) -> Counter:
    joined = Counter()
    for (key, left_value), left_count in left.items():
        matches = {row[1]: n for row, n in right.items() if row[0] == key}
        for right_value, right_count in (
            matches or ({None: 1} if how in ("left", "full") else {})
        ).items():
            joined[key, left_value, right_value] += left_count * right_count
    if how in ("right", "full"):
        left_keys = {key for key, _ in left}
        joined.update(
            {(k, None, v): n for (k, v), n in right.items() if k not in left_keys}
        )
    return joined


@pytest.mark.parametrize("shape", SKEW_SCENARIOS.values(), ids=SKEW_SCENARIOS)
@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_matches_nested_loop_reference(spark, how, strategy, shape):
    rng = random.Random(3)
    key_counts = shape | RARE_KEYS
    left, right = (
        [
            (key, rng.choice([None, 1]))
            for key in key_counts
            for _ in range(key_counts[key][side])
        ]
        for side in (0, 1)
    )
    joined_df = join_on_key(
        from_rows(spark, left, "key string, x int"),
        from_rows(spark, right, "key string, y int"),
        ["key"],
        how,
        **JOIN_STRATEGIES[strategy],
    )
    assert ("explode" in get_physical_plan(joined_df)) == (
        strategy == "cells"
    ) or how == "full"
    row_counts = {
        tuple(row[:3]): row[3]
        for row in joined_df.groupBy("key", "x", "y").count().collect()
    }
    assert row_counts == nested_loop_join(Counter(left), Counter(right), how)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_distributes_identical_hot_key_rows_across_partitions(spark, how):
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 32).select(key, F.lit(1).alias("x"))
    uniform_df = spark.range(-1, 60_000).select(
        F.col("id").alias("key"), F.lit(2).alias("y")
    )
    joined_df = join_on_key(
        uniform_df, skewed_df, ["key"], how, broadcast_bytes=0, hot_rows=1000
    )
    assert get_max_partition_fraction(joined_df, where=F.col("key") == -1) < 0.5


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_high_fanout_join_of_small_inputs_uses_multiple_partitions(spark, how):
    left_df = from_rows(spark, [(None, 1)] * 3000, "key string, x int").coalesce(1)
    right_df = from_rows(spark, [(None, 2)] * 1000, "key string, y int").coalesce(1)
    joined_df = join_on_key(left_df, right_df, ["key"], how)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) <= 1_000_000
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(joined_df)


def test_broadcast_decision_uses_measured_size(spark, tmp_path):
    # 100,000 identical rows compress to a few kilobytes in Parquet but take megabytes in memory.
    spark.range(100_000).select(F.lit(1).alias("key")).coalesce(1).write.parquet(
        f"{tmp_path}/t"
    )
    compressed_df = spark.read.parquet(f"{tmp_path}/t")
    probe_df = spark.range(10**6).select(F.col("id").alias("key"))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_on_key(probe_df, compressed_df, ["key"], "left")
    )
    over_threshold_df = join_on_key(
        probe_df, compressed_df, ["key"], "left", broadcast_bytes=10**6
    )
    assert "SortMergeJoin" in get_physical_plan(over_threshold_df)


def test_self_join_on_composite_key(spark):
    df = from_rows(
        spark, [(1, None, 5), (1, None, 6), (1, "a", 7)], "a int, b string, x int"
    )
    joined_df = join_on_key(df, df.withColumnRenamed("x", "y"), ["a", "b"])
    assert sorted(joined_df.select("x", "y").collect()) == [
        (5, 5),
        (5, 6),
        (6, 5),
        (6, 6),
        (7, 7),
    ]


def test_salted_join_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(5000).select(
        F.greatest("id", F.lit(4000)).cast("int").alias("key")
    )
    joined_df = join_on_key(
        int_keys_df, spark.range(5000).toDF("key"), ["key"], **JOIN_STRATEGIES["cells"]
    )
    assert collect_multiset(joined_df) == collect_multiset(int_keys_df)


def test_join_rejects_ambiguous_columns_and_unsupported_join_type(spark):
    df = from_rows(spark, [(1, 2)], "key int, x int")
    with pytest.raises(ValueError, match="both sides"):
        join_on_key(df, df, ["key"])
    with pytest.raises(ValueError, match="how"):
        join_on_key(df, df, ["key", "x"], "cross")


def test_intersect_distinct_deduplicates_without_join(spark):
    left_df = from_rows(spark, [(2,), (2,), (5,), (None,)], "num int")
    right_df = from_rows(spark, [(2,), (2,), (6,), (None,)], "num int")
    assert collect_multiset(intersect_distinct(left_df, right_df)) == Counter(
        [(2,), (None,)]
    )
    assert "Join" not in get_physical_plan(intersect_distinct(left_df, right_df))


@pytest.mark.parametrize("hot_rows", [0, 3, 1000])
def test_key_aggregates_are_independent_of_hot_key_threshold(spark, hot_rows):
    rows = [
        (key, n)
        for key, size in [(None, 9), ("a", 4), ("b", 3), ("", 1)]
        for n in range(size)
    ]
    key_counts = Counter(key for key, _ in rows)
    aggregates = {"rows": F.count("*"), "last": F.max("n")}
    df = from_rows(spark, rows, "key string, n int")
    result = with_key_aggregate(df, ["key"], aggregates, "n", hot_rows)
    assert collect_multiset(result) == Counter(
        (key, n, key_counts[key], key_counts[key] - 1) for key, n in rows
    )


def test_key_aggregates_distribute_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id"))
    )
    result = with_key_aggregate(
        df, ["key"], {"rows": F.count("*")}, "id", hot_rows=1000
    )
    assert get_max_partition_fraction(result) < 0.2


@pytest.mark.parametrize("hot_keys", [[], [None], ["a", "absent"], [None, "a", ""]])
def test_key_aggregates_match_with_and_without_precomputed_values(spark, hot_keys):
    key_counts = Counter({None: 9, "a": 4, "": 1})
    df = from_rows(
        spark, [(1, key) for key in key_counts.elements()], "n int, key string"
    )
    precomputed_df = from_rows(
        spark, [(key, key_counts[key]) for key in hot_keys], "key string, rows bigint"
    )
    result = with_key_aggregate(
        df, ["key"], {"rows": F.count("*")}, "n", known=precomputed_df
    )
    assert collect_multiset(result) == Counter(
        (1, key, key_counts[key]) for key in key_counts.elements()
    )
