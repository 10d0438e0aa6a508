"""Tests for grouping, cogrouping and paginated cogrouping."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.grouping import (
    cogroup,
    cogroup_in_pages,
    group_rows,
    group_values,
)
from tallyloom.operators.layout import get_partition_count
from tallyloom.sources.local_lists import from_rows
from tests.support import (
    to_multiset,
    get_max_partition_fraction,
    get_physical_plan,
    collect_multiset,
)

PAIRS_SCHEMA = "key string, value int"


def sorted_values(rows: list[tuple], key: str | None) -> list:
    values = [value for row_key, value in rows if row_key == key]
    return sorted(values, key=lambda value: (value is not None, value))


def test_cogroup_scans_repeated_input_once_without_duplicating_values(spark):
    first_df = from_rows(
        spark, [("spark", 2), ("hadoop", 3), ("scala", 2), ("scala", 3)], PAIRS_SCHEMA
    )
    second_df = from_rows(
        spark, [("spark", 1), ("hive", 3), ("scala", 4)], PAIRS_SCHEMA
    )
    result = cogroup(
        {"w": first_df, "x": second_df, "y": first_df, "z": second_df}, ["key"], "value"
    )
    assert get_physical_plan(result).count("LocalTableScan") == 2
    assert collect_multiset(result) == to_multiset(
        [
            ("spark", [2], [1], [2], [1]),
            ("hadoop", [3], [], [3], []),
            ("scala", [2, 3], [4], [2, 3], [4]),
            ("hive", [], [3], [], [3]),
        ]
    )


def test_cogroup_supports_empty_inputs_and_mixed_value_types(spark):
    inputs = {
        "numbers": from_rows(spark, [(None, 1), (None, None), (None, 1)], PAIRS_SCHEMA),
        "texts": from_rows(spark, [(None, "x")], "key string, value string"),
        "nothing": from_rows(spark, [], PAIRS_SCHEMA),
    }
    assert cogroup(inputs, ["key"], "value").collect() == [
        (None, [None, 1, 1], ["x"], [])
    ]


def test_group_values_uses_requested_partition_count(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 10)
    assert (
        get_partition_count(group_values(df, ["key"], "id", "ids", partitions=5)) == 5
    )


def test_group_rows_by_computed_key(spark):
    df = from_rows(
        spark, [("b", 1), ("B", 2), ("b", None), ("b", 1), (None, None)], PAIRS_SCHEMA
    )
    assert collect_multiset(
        group_rows(df, F.lower("key"), "lowered", "members")
    ) == to_multiset(
        [("b", [("B", 2), ("b", None), ("b", 1), ("b", 1)]), (None, [(None, None)])]
    )


@pytest.mark.parametrize("page_size", [1, 7, 1000])
def test_pages_match_chunks_of_sorted_values(spark, page_size):
    rng = random.Random(page_size)
    keys = ["hot"] * 6 + [None, "a", "b"]
    values = [None, 1, 1, 1, 2, 3]
    left, right = (
        [(rng.choice(keys), rng.choice(values)) for _ in range(n)] for n in (200, 15)
    )

    expected = []
    for key in {key for key, _ in left + right}:
        arrays = [sorted_values(left, key), sorted_values(right, key)]
        for page_no, start in enumerate(range(0, max(map(len, arrays)), page_size)):
            expected.append(
                (key, page_no, *(array[start:][:page_size] for array in arrays))
            )

    inputs = {
        "left": from_rows(spark, left, PAIRS_SCHEMA),
        "right": from_rows(spark, right, PAIRS_SCHEMA),
    }
    assert collect_multiset(
        cogroup_in_pages(inputs, ["key"], "value", page_size)
    ) == to_multiset(expected)


def test_duplicate_values_can_span_many_pages(spark):
    df = spark.range(20_001).select(F.lit("hot").alias("key"), F.lit(1).alias("value"))
    pages_df = cogroup_in_pages({"values": df}, ["key"], "value", page_size=2)
    full_pages = [("hot", page_no, [1, 1]) for page_no in range(10_000)]
    assert collect_multiset(pages_df) == to_multiset(
        [*full_pages, ("hot", 10_000, [1])]
    )


def test_group_rows_preserves_rows_when_key_alias_shadows_column(spark):
    df = from_rows(spark, [("A", 1)], PAIRS_SCHEMA)
    assert collect_multiset(
        group_rows(df, F.lower("key"), "key", "members")
    ) == to_multiset([("a", [("A", 1)])])


def test_map_values_are_grouped_with_and_without_pagination(spark):
    df = spark.range(5).select(
        F.lit("k").alias("key"), F.expr("map('n', id % 2)").alias("value")
    )
    unpaginated_df = group_values(df, ["key"], "value", "maps")
    for grouped_df in (
        unpaginated_df,
        cogroup_in_pages({"maps": df}, ["key"], "value", page_size=2),
    ):
        assert sorted(m["n"] for row in grouped_df.collect() for m in row.maps) == [
            0,
            0,
            0,
            1,
            1,
        ]


def test_hot_key_pages_are_distributed_across_partitions(spark):
    df = spark.range(50_000).select(
        F.lit("hot").alias("key"), (F.col("id") % 3).alias("value")
    )
    assert (
        get_max_partition_fraction(cogroup_in_pages({"v": df}, ["key"], "value", 100))
        < 0.25
    )
