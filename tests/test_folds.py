"""Tests for seeded aggregation within and across slices."""

from __future__ import annotations

import operator
import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.folds import (
    ADD,
    MAX,
    MIN,
    SUBTRACT,
    Fold,
    Rule,
    aggregate_all,
    aggregate_by_key,
    fold_all,
)
from tallyloom.sources.local_lists import from_list, from_rows
from tests.support import get_physical_plan
from tests.test_examples import SEEDED_PAIRS

PAIRS_SCHEMA = "slice_no int, key string, amount int"
SLICED_PAIRS = [(pos // 3, *pair) for pos, pair in enumerate(SEEDED_PAIRS)]


@pytest.mark.parametrize(
    "values, slices, folded, subtracted",
    [
        ([1, 2, 3, 4], 2, 310, -110),
        ([1, 2, 3, 4], 8, 910, -710),
        ([1, 2, None, 4], 20, 2107, -1907),
        ([], 2, 300, -100),
        ([], 20, 2100, -1900),
    ],
)
def test_seed_is_applied_per_slice_and_on_merge(
    spark, values, slices, folded, subtracted
):
    numbers_df = from_list(spark, values, "num int", slices).repartition(3)
    assert fold_all(numbers_df, "num", 100, slices).collect() == [(folded,)]
    result = aggregate_all(numbers_df, Fold("num", 100, ADD, SUBTRACT), slices).first()
    assert (len(result.partials), result.total) == (slices, subtracted)


def test_partials_merge_in_slice_order(spark):
    numbers_df = from_list(spark, [1, 2, 3, 4], "num int", 2)
    fold = Fold("num", 100, across=lambda acc, partial: acc * 1000 + partial)
    assert aggregate_all(numbers_df, fold, 2).collect() == [([103, 107], 100_103_107)]


def test_fold_all_accepts_custom_aggregation_rule(spark):
    numbers_df = from_list(spark, [2.0, 3.0], "num double", 2)
    assert (
        fold_all(numbers_df, "num", 10.0, 2, Rule(F.product, operator.mul))
        .first()
        .total
        == 6000
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_seed_is_applied_once_per_slice_containing_key(spark, partitions):
    pairs_df = from_rows(spark, SLICED_PAIRS, PAIRS_SCHEMA).repartition(partitions)
    folds = {"total": Fold("amount", 10), "peaks": Fold("amount", 10, MAX)}
    result = aggregate_by_key(pairs_df, ["key"], folds, 3)
    expected = [
        ("hadoop", 23, 20),
        ("hive", 26, 20),
        ("scala", 33, 21),
        ("spark", 24, 20),
    ]
    assert sorted(result.collect()) == expected


@pytest.mark.parametrize("slices", [3, 30])
def test_aggregate_by_key_matches_sequential_fold(spark, slices):
    rng = random.Random(slices)
    keys = [None, "", *"abcdefghij"]
    rows = [
        (
            rng.randrange(slices),
            rng.choice(keys),
            rng.choice([None, -7, 4, 12, 2**31 - 1]),
        )
        for _ in range(60)
    ]

    def reference_fold(key, seq_op, comb_op):
        partials = {}
        for slice_no, _, amount in (row for row in rows if row[1] == key):
            acc = partials.get(slice_no, 10)
            partials[slice_no] = acc if amount is None else seq_op(acc, amount)
        return reduce(comb_op, (partials[slice_no] for slice_no in sorted(partials)))

    folds = {
        "one": Fold("amount", 10, ADD, SUBTRACT),
        "two": Fold("amount", 10, SUBTRACT, MAX),
        "three": Fold("amount", 10, MIN, ADD),
    }
    rules = [(operator.add, operator.sub), (operator.sub, max), (min, operator.add)]
    expected = {
        (key, *(reference_fold(key, *ops) for ops in rules)) for _, key, _ in rows
    }
    result = aggregate_by_key(
        from_rows(spark, rows, PAIRS_SCHEMA), ["key"], folds, slices
    )
    assert set(result.collect()) == expected


def test_aggregate_by_key_shuffles_once_for_few_slices(spark):
    pairs_df = from_rows(spark, SLICED_PAIRS, PAIRS_SCHEMA)
    totals_df = aggregate_by_key(pairs_df, ["key"], {"total": Fold("amount", 10)}, 3)
    assert get_physical_plan(totals_df).count("Exchange") == 1


@pytest.mark.parametrize("kind", ["decimal(10,2)", "decimal(38,2)", "double"])
def test_fractional_values_with_integer_seed(spark, kind):
    value = (F.col("id") + 0.25).cast(kind).alias("v")
    df = spark.range(4).select(
        F.lit("k").alias("key"), F.expr("int(id % 2) AS slice_no"), value
    )
    assert fold_all(df, "v", 10, slices=3).first().total == 47
    assert (
        aggregate_all(df, Fold("v", 10, ADD, SUBTRACT), slices=3).first().total == -27
    )
    assert aggregate_by_key(df, ["key"], {"t": Fold("v", 1, MAX)}, 3).first().t == 5.5
