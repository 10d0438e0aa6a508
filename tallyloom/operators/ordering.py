"""Row indexes, running totals, medians, slices and top-N rows of ordered data.

An unpartitioned window, or a window over a hot key, runs in a single task. These operators
range-partition the data into blocks of similar size instead. Each block is processed by its own
task and gets its starting offset from a small table of block totals. Blocks are either checkpointed
or have their bounds as literals in the plan, so block assignment is stable across task retries.

An ``order`` is ascending with nulls first, and must be unique within each key.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.functions.columns import ColumnOrName, as_column, projection_barrier
from tallyloom.operators.keys import null_safe_join
from tallyloom.operators.reuse import checkpoint
from tallyloom.session import MIN_TASK_ROWS, get_parallelism, get_task_count_for_rows

# Caps the number of range bounds and block totals, regardless of input size. It is also below
# 100,000, beyond which part files no longer sort correctly by name.
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 64
# Caps the size of each histogram collected to the driver while searching for slice starts.
_MAX_BINS = 1 << 17
# Range predicates are evaluated sequentially, so a set lookup is cheaper for many bins.
_MAX_RANGES = 16


def get_top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, which may be descending, with a 1-based ``place``.

    Each task keeps only its local top ``n`` rows, and only the final ``n`` are ranked.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), *df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, which may be descending, with a ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit
    before the shuffle as well, so a hot key shuffles only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    keys: Sequence[str] = (),
    min_block_rows: int = MIN_TASK_ROWS,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in ``totals``.

    Sums reset for each key, and nulls count as zero. The rows are shuffled once. ``df`` is
    scanned more than once, so it should be a stored table or a checkpoint.
    """
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys) if keys else F.lit(0))
    sort_key = F.struct(
        "_key_hash",
        *(as_column(column).alias(f"order_{i}") for i, column in enumerate(order)),
    )
    bounds = _compute_range_bounds(hashed_df, sort_key, min_block_rows)
    bucketed_df = _with_range_bucket(hashed_df, sort_key, bounds, "_block")
    block = F.col("_block")

    # A key spans blocks only if a bound falls within its rows, so this is two rows per bound.
    boundary_hashes = ", ".join(
        {str(json.loads(bound)["_key_hash"]) for bound in bounds}
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(F.sum(name).over(offset_window).alias(name) for name in totals)
    )
    offsets_df = (
        bucketed_df.filter(f"_key_hash IN ({boundary_hashes or 'NULL'})")
        .groupBy(block, *keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(block, *keys, offsets.alias("_before"))
    )

    running_window = (
        Window.partitionBy(*keys, block)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_sums = {
        f"_own_{name}": F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    block_sums_df = bucketed_df.repartitionById(len(bounds) + 1, block).withColumns(
        block_sums
    )
    running_totals = (
        (F.zeroifnull(f"_own_{name}") + F.zeroifnull(f"_before.{name}")).alias(name)
        for name in totals
    )
    joined_df = null_safe_join(
        block_sums_df, F.broadcast(offsets_df), ["_block", *keys], "left"
    )
    return joined_df.select(*df.columns, *running_totals)


def compute_median_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_block_rows: int = MIN_TASK_ROWS,
) -> DataFrame:
    """Return the exact ``median`` of each key's non-null values, omitting keys that have none.

    Spark's built-in median holds all distinct values of a key in one task. This instead computes a
    running balance in blocks: the row count up to a value minus the row count after it. The
    balance crosses zero at the median.
    """
    # A key's subtotal row has a null value, so it sorts first and initializes the balance.
    delta = F.when(F.grouping(value_col) == 1, -1).otherwise(2) * F.count("*")
    deltas_df = checkpoint(
        df.filter(F.col(value_col).isNotNull())
        .groupingSets([[*keys, value_col], list(keys)], *keys, value_col)
        .agg(delta.alias("_step"))
    )
    return (
        with_running_totals(
            deltas_df, [value_col], {"_balance": "_step"}, keys, min_block_rows
        )
        .filter(F.col("_balance").between(0, F.col("_step")))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def with_row_index(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows by ``order`` and add a zero-based row index as ``place``.

    The result reads a checkpoint with one partition per sorted block, so it can be reused and is
    written out in order. The checkpoint also keeps the indexes stable across retries.
    """
    num_blocks = min(get_parallelism(df.sparkSession), _MAX_BLOCKS)
    # Without an explicit partition count, Spark coalesces small adjacent range partitions.
    partition_args = [num_blocks] if num_blocks == _MAX_BLOCKS else []
    # IDs are consecutive within a block, with gaps between blocks.
    indexed_df = checkpoint(
        df.repartitionByRange(*partition_args, *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_block": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, preceding_rows = [0] * num_blocks, 0
    block_stats_df = indexed_df.groupBy("_block").agg(F.min("_id"), F.count("*"))
    for block, first_id, row_count in sorted(block_stats_df.collect()):
        offsets[block] = preceding_rows - first_id
        preceding_rows += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_block")
    return indexed_df.select(*df.columns, (F.col("_id") + offset).alias("place"))


def with_slice_index(df: DataFrame, position_col: str, slices: int) -> DataFrame:
    """Add ``slice_no``, assigning each row to one of ``slices`` contiguous, near-equal slices.

    The integer column ``position_col`` defines the order; it may have gaps but no nulls or
    duplicates. For L rows, slice i starts at the zero-based row index ``i * L // slices``. Start
    positions are found with histograms, and rows are then labelled without a sort or a shuffle.
    """
    if slices < 1:
        raise ValueError(f"slices must be positive, got {slices}")
    position = F.col(position_col).cast("bigint")
    slice_starts = _find_slice_starts(df, position, slices) if slices > 1 else []
    return _with_range_bucket(df, position, list(map(str, slice_starts)), "slice_no")


def _with_range_bucket(
    df: DataFrame, value: Column, bounds: list[str], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of sorted, JSON-encoded ``bounds`` at or below ``value``.

    This is a binary search in generated code. Each step embeds only the bounds it can reach, so
    each bound appears once in the plan sent to every task.
    """
    search_df = df.withColumns({"_sought": value, "_passed": F.lit(0)})
    array_type = ArrayType(search_df.schema["_sought"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        candidates = ",".join(bounds[(1 << bit) - 1 :: 2 << bit])
        # Catalyst constant-folds the parsing. Separate literals would cost one JVM call per bound.
        bound = F.get(F.from_json(F.lit(f"[{candidates}]"), array_type), "_passed")
        bucket_bit = F.zeroifnull((bound <= F.col("_sought")).cast("int"))
        search_df = search_df.withColumn(
            "_passed", F.shiftleft("_passed", 1) + bucket_bit
        )
    return search_df.select(
        *df.columns, projection_barrier(**{output_col: F.col("_passed")})
    )


def _compute_range_bounds(
    df: DataFrame, sort_key: Column, min_block_rows: int
) -> list[str]:
    """Sample bounds for similarly sized blocks. They affect load balancing, never results."""
    row_count = df.count()
    num_blocks = min(
        get_task_count_for_rows(df.sparkSession, row_count, min_block_rows), _MAX_BLOCKS
    )
    if num_blocks == 1:
        return []
    stride = min(row_count // num_blocks, _SAMPLES_PER_BLOCK)
    sample_df = df.select(sort_key.alias("key")).sample(
        fraction=num_blocks * stride / row_count, seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("key"))
    bounds = F.filter(sorted_keys, lambda _, index: (index > 0) & (index % stride == 0))
    return sample_df.agg(F.transform(bounds, lambda bound: F.to_json(bound))).first()[0]


def _find_slice_starts(df: DataFrame, position: Column, slices: int) -> list[int]:
    """Return the start position of every slice after the first.

    A histogram of the positions' leading bits identifies the bins that contain the starts. Each
    further pass refines only those bins, until a bin is a single position. Two or three passes are
    usually enough.
    """
    row_count, min_position, max_position = df.agg(
        F.count("*"), F.min(position), F.max(position)
    ).first()
    if row_count == 0:
        return []
    start_ranks = np.array([index * row_count // slices for index in range(1, slices)])
    bits_per_pass = max(
        1, min(4 * math.isqrt(row_count), _MAX_BINS // slices).bit_length() - 1
    )
    shift = (max_position - min_position).bit_length()
    candidates_df = df
    while True:
        shift = max(0, shift - bits_per_pass)
        histogram = (
            candidates_df.groupBy(F.shiftright(position, shift).alias("bin"))
            .count()
            .toArrow()
        )
        bins, counts = (
            column.to_numpy() for column in histogram.sort_by("bin").columns
        )
        bin_indexes = np.searchsorted(counts.cumsum(), start_ranks, side="right")
        if shift == 0:
            return bins[bin_indexes].tolist()

        is_candidate = np.isin(bins, bins[bin_indexes])
        candidates_df = df.filter(
            _in_bins(position, bins[is_candidate].tolist(), shift)
        )
        start_ranks -= np.where(is_candidate, 0, counts).cumsum()[bin_indexes]
        if counts[bin_indexes].max() <= 1 << bits_per_pass:
            # Few enough rows remain to use one bin per position.
            shift = 0


def _in_bins(position: Column, bins: list[int], shift: int) -> Column:
    """Test whether ``position`` is in ``bins``. Range predicates let the scan skip row groups."""
    if len(bins) > _MAX_RANGES:
        return F.shiftright(position, shift).isin(bins)
    predicates = (
        position.between(bin_id << shift, ((bin_id + 1) << shift) - 1)
        for bin_id in bins
    )
    return reduce(operator.or_, predicates)
