"""Skew-aware joins and intersection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyloom.operators.keys import HOT_KEY_ROWS, MAX_HOT_KEYS, null_safe_join
from tallyloom.session import get_parallelism

JOIN_TYPES = ("inner", "left", "right", "full")
BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_TYPICAL_COMPRESSION_RATIO = 4
# Spark does not split a file below this size.
_SINGLE_TASK_BYTES = 4 * 1024 * 1024
# Fraction of rows sampled to detect hot keys. It affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
# Salt buckets of different keys can land on the same task; smaller buckets even out the load.
_SALT_BUCKETS_PER_TASK = 4


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join two DataFrames on ``keys`` using null-safe equality.

    A side whose measured size is at most ``broadcast_bytes`` is broadcast. Otherwise both are
    shuffled, and each hot key is salted into a grid of cells joined by different tasks. Spark's
    built-in skew handling cannot split a full join or the null-supplying side of an outer join.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, got {how!r}")
    if how in ("inner", "left") and fits_in_bytes(right, broadcast_bytes):
        return null_safe_join(
            _repartition_if_small(left), F.broadcast(right), keys, how
        )
    if how in ("inner", "right") and fits_in_bytes(left, broadcast_bytes):
        return null_safe_join(
            F.broadcast(left), _repartition_if_small(right), keys, how
        )

    hot_keys = _find_hot_keys(left, right, keys, hot_rows)
    if hot_keys.num_rows == 0:
        return null_safe_join(left.hint("merge"), right, keys, how)
    num_tasks = get_parallelism(left.sparkSession)
    grids = left.sparkSession.createDataFrame(
        _plan_salt_grids(hot_keys, hot_rows, num_tasks)
    )
    return _salted_join(left, right, keys, how, grids, num_tasks)


def union_with_side_flag(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, flagging each row's source in ``is_left``.

    Aggregating the union compares two inputs in one map-side combined shuffle, without a join.
    """
    return left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows common to both inputs, deduplicating before the only shuffle."""
    return (
        union_with_side_flag(left, right)
        .groupBy(*left.columns)
        .agg((F.max("is_left") & ~F.min("is_left")).alias("_in_both"))
        .filter("_in_both")
        .drop("_in_both")
    )


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the uncompressed size of ``df`` is at most ``max_bytes``.

    Spark's estimate rules out large inputs without a scan. It reflects compressed file size,
    though, so an input that looks small is then measured.
    """
    if _estimate_size_bytes(df) * _TYPICAL_COMPRESSION_RATIO > max_bytes:
        return False
    variable_sizes = (
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(
        variable_sizes, F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a single-task input across all cores, since its join output may be large."""
    if _estimate_size_bytes(df) > _SINGLE_TASK_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which PySpark does not expose."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int
) -> pa.Table:
    """Find keys producing over ``hot_rows`` joined rows, with ``_left`` and ``_right`` row counts.

    Counts are estimated from a sample, and are 1 for a side where the key is rare or absent. The
    keys are collected once so that both sides of the join are salted consistently.
    """

    def estimate_rows(is_on_side: Column) -> Column:
        # A key sampled only once is most likely rare, so don't extrapolate it to a hundred rows.
        return F.greatest((F.count_if(is_on_side) - 1) / _SAMPLE_FRACTION, F.lit(1.0))

    is_left = F.col("is_left")
    output_rows = F.col("_left") * F.col("_right")
    return (
        union_with_side_flag(left.select(*keys), right.select(*keys))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(
            estimate_rows(is_left).alias("_left"),
            estimate_rows(~is_left).alias("_right"),
        )
        .filter(output_rows > hot_rows)
        .orderBy(output_rows.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def _plan_salt_grids(hot_keys: pa.Table, hot_rows: int, num_tasks: int) -> pa.Table:
    """Replace each hot key's row counts with the number of salt buckets for each side.

    Grid cells are allocated in proportion to the key's share of hot-key input or output rows, and
    the grid is shaped to minimize replication. A side is split only if the key was sampled there.
    """
    left_rows = hot_keys["_left"].to_numpy()
    right_rows = hot_keys["_right"].to_numpy()
    input_rows = left_rows + right_rows
    output_rows = left_rows * right_rows
    share = np.maximum(input_rows / input_rows.sum(), output_rows / output_rows.sum())
    num_cells = np.ceil(
        np.minimum(share * num_tasks * _SALT_BUCKETS_PER_TASK, output_rows / hot_rows)
    )
    left_buckets = np.ceil(np.sqrt(num_cells * left_rows / right_rows)).clip(
        max=num_cells
    )
    right_buckets = np.ceil(num_cells / left_buckets)
    return (
        hot_keys.drop_columns(["_left", "_right"])
        .append_column(
            "_left", pa.array(left_buckets.clip(max=left_rows).astype(np.int32))
        )
        .append_column(
            "_right", pa.array(right_buckets.clip(max=right_rows).astype(np.int32))
        )
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    grids: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Join on key and salt grid cell. Each pair of matching rows shares exactly one cell."""
    # Cast to the grids' key types, which are common to both sides, so equal keys hash identically.
    first_task = (
        F.hash(*(F.col(key).cast(grids.schema[key].dataType) for key in keys))
        % num_tasks
    )
    # Make the cell and task IDs non-nullable so that the join preserves the partitioning by task.
    cell_id = F.zeroifnull(F.col("_left_part") * F.col("_right") + F.col("_right_part"))
    task_id = F.zeroifnull(F.pmod(first_task + cell_id, num_tasks).cast("int"))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Salt each row into one bucket of its side and replicate it across the other side's."""
        max_other_salt = F.zeroifnull(F.col(other_side) - 1)
        return (
            null_safe_join(_repartition_if_small(df), F.broadcast(grids), keys, "left")
            .select(
                "*",
                F.pmod(_deterministic_salt(df), side).alias(f"{side}_part"),
                F.explode(F.sequence(F.lit(0), max_other_salt)).alias(
                    f"{other_side}_part"
                ),
            )
            .select(
                *df.columns,
                cell_id.alias("_cell"),
                task_id.alias("_task"),
                (max_other_salt > 0).alias(f"{side}_copied"),
            )
            .repartitionById(num_tasks, "_task")
        )

    joined = null_safe_join(
        salt_and_replicate(left, "_left", "_right").hint("merge"),
        salt_and_replicate(right, "_right", "_left"),
        [*keys, "_cell", "_task"],
        how,
    )
    # Rows are replicated only if their key exists on the other side. An unmatched replica
    # therefore has matches in other cells, and must not be emitted as an unmatched outer row.
    is_matched = F.col("_left_copied").isNotNull() & F.col("_right_copied").isNotNull()
    return joined.filter(
        is_matched | ~F.coalesce("_left_copied", "_right_copied")
    ).drop("_cell", "_task", "_left_copied", "_right_copied")


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a retry-stable salt. The partition ID is included to spread duplicate rows."""
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id()
