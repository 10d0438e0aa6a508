"""Seeded aggregation over the logical slices of a dataset.

The seed is applied once per slice, so with a non-identity seed the result depends on the slicing.
Slices are defined by a ``slice_no`` column (see ``ordering.with_slice_index``), not by physical
partitioning, and partial aggregates merge in slice order. The result is the same on any cluster.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyloom.functions.columns import ColumnOrName, as_column

Merge = Callable[[Column, Column], Column]

# Up to this many slices, each gets its own aggregate columns, which avoids a second shuffle.
_MAX_SLICES_AS_COLUMNS = 8


@dataclass(frozen=True)
class Rule:
    """A rule for updating an accumulator that supports map-side aggregation.

    ``gather`` is any aggregate function that ignores nulls, and ``apply`` combines its result
    with the accumulator. The rule is callable, so it can also be used to merge partial aggregates.
    """

    gather: Callable[[Column], Column]
    apply: Merge

    def __call__(self, accumulator: Column, value: Column) -> Column:
        return F.when(value.isNull(), accumulator).otherwise(
            self.apply(accumulator, value)
        )


ADD = Rule(F.sum, operator.add)
SUBTRACT = Rule(F.sum, operator.sub)
MAX = Rule(F.max, F.greatest)
MIN = Rule(F.min, F.least)


@dataclass(frozen=True)
class Fold:
    """Aggregate ``value`` from ``seed``, using ``within`` per slice and ``across`` to merge slices.

    ``across`` is any function of two columns, and need not be associative or commutative.
    """

    value: ColumnOrName
    seed: object
    within: Rule = ADD
    across: Merge = ADD

    def partial(self, in_slice: Column) -> Column:
        """Return the seeded partial aggregate of the rows matching ``in_slice``."""
        aggregated = self.within.gather(F.when(in_slice, as_column(self.value)))
        return self.within(_seed_column(self.seed), aggregated)

    def accumulator_type(self, df: DataFrame) -> DataType:
        """Infer the common type of the seed, the partial aggregates of ``df`` and their merge."""
        partial = self.partial(F.lit(True))
        return df.agg(self.across(partial, partial)).schema[0].dataType


def fold_all(
    df: DataFrame, value: ColumnOrName, seed: object, slices: int, rule: Rule = ADD
) -> DataFrame:
    """Fold all values into one ``total`` row, applying the seed once per slice and once on merge.

    The rule must be associative and commutative. Slice assignment then does not affect the
    result, so the input needs no ordering and is scanned once.
    """
    if slices < 1:
        raise ValueError(f"slices must be positive, got {slices}")
    initial = _seed_column(seed)
    merged_seeds = _merge_partials(
        F.array_repeat(initial, slices), initial, Fold(value, seed, rule, rule), df
    )
    return df.agg(rule(merged_seeds, rule.gather(as_column(value))).alias("total"))


def aggregate_all(sliced_df: DataFrame, fold: Fold, slices: int) -> DataFrame:
    """Return one row with the per-slice ``partials`` and their ``total``, merged from the seed.

    An empty slice contributes the seed as its partial aggregate.
    """
    seed = _seed_column(fold.seed)
    by_slice = _compute_partials(sliced_df, [], {"partial": fold}, slices).select(
        F.map_from_entries("partials").alias("by_slice")
    )
    partials = F.transform(
        F.sequence(F.lit(0), F.lit(slices - 1)),
        lambda slice_no: F.coalesce(F.try_element_at("by_slice", slice_no), seed),
    )
    return by_slice.select(partials.alias("partials")).withColumn(
        "total", _merge_partials(F.col("partials"), seed, fold, sliced_df)
    )


def aggregate_by_key(
    sliced_df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold], slices: int
) -> DataFrame:
    """Return one row per key, with one column for each of ``folds``.

    The seed is applied once per slice containing the key, but not on merge. Values are combined
    map-side, leaving at most one partial aggregate per key and slice regardless of row count.
    """
    first = F.get("partials", 0)
    rest = F.slice("partials", 2, slices)
    return _compute_partials(sliced_df, keys, folds, slices).select(
        *keys,
        *(
            _merge_partials(rest[name], first[name], fold, sliced_df).alias(name)
            for name, fold in folds.items()
        ),
    )


def _compute_partials(
    sliced_df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold], slices: int
) -> DataFrame:
    """Compute each key's ``partials`` array, with one entry per non-empty slice, in slice order."""

    def build_partial(slice_no: Column, in_slice: Column) -> Column:
        values = (fold.partial(in_slice).alias(name) for name, fold in folds.items())
        return F.when(F.max(in_slice), F.struct(slice_no.alias("slice_no"), *values))

    if slices <= _MAX_SLICES_AS_COLUMNS:
        partials = (
            build_partial(F.lit(i), F.col("slice_no") == i) for i in range(slices)
        )
        return sliced_df.groupBy(*keys).agg(
            F.array_compact(F.array(*partials)).alias("partials")
        )
    return (
        sliced_df.groupBy(*keys, "slice_no")
        .agg(build_partial(F.col("slice_no"), F.lit(True)).alias("partial"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("partial")).alias("partials"))
    )


def _merge_partials(
    partials: Column, initial: Column, fold: Fold, df: DataFrame
) -> Column:
    """Merge partials in order, casting each step back to one type because decimal sums widen."""
    dtype = fold.accumulator_type(df)
    return F.aggregate(
        partials, initial.cast(dtype), lambda acc, x: fold.across(acc, x).cast(dtype)
    )


def _seed_column(seed: object) -> Column:
    """Return the seed as a literal, casting integers to bigint to avoid 32-bit overflow."""
    return F.lit(seed).cast("bigint") if type(seed) is int else F.lit(seed)
