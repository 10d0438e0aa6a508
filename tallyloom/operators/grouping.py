"""Collect the values of each key into sorted arrays, from one or more inputs.

Duplicate values are counted map-side, shuffled once as a run-length encoded (value, copies) pair,
and expanded only in the final step. Arrays are sorted ascending with nulls first and retain
duplicates. Non-orderable values, such as maps, are returned in arbitrary order.

Each group is a single row, and Spark limits a row to 2 GB. :func:`cogroup_in_pages` returns the
same values for groups of any size. If the values will only be reduced, aggregate them directly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reuse import checkpoint

# A run may span more pages than fit in an array, so page numbers are generated in buckets.
_PAGES_PER_BUCKET = 4096


def group_values(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    output_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per key, with its values collected into the array ``output_col``."""
    return cogroup({output_col: df}, keys, value, partitions)


def group_rows(df: DataFrame, key: Column, key_col: str, output_col: str) -> DataFrame:
    """Group by the ``key`` expression and collect entire rows into the array ``output_col``."""
    return group_values(
        key_rows_by(df, key, key_col, output_col), [key_col], output_col, output_col
    )


def key_rows_by(df: DataFrame, key: Column, key_col: str, output_col: str) -> DataFrame:
    """Return each row's computed ``key`` and the original row as the struct ``output_col``."""
    return df.select(key.alias(key_col), F.struct("*").alias(output_col))


def cogroup(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    value: ColumnOrName,
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per key in any input, with an array of values named after each input.

    An input without the key yields an empty array. Value types may differ between inputs, and a
    DataFrame passed twice is read once. ``partitions`` sets the number of output partitions.
    """
    sources, source_indices = _deduplicate_inputs(inputs)
    return _expand_runs(
        _count_value_runs(sources, keys, value), keys, source_indices, partitions
    )


def cogroup_in_pages(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    value: ColumnOrName,
    page_size: int,
) -> DataFrame:
    """Like :func:`cogroup`, but return one row per key and zero-based ``page_no``.

    Each array has at most ``page_size`` values, and concatenating a key's pages in order gives its
    full arrays. The pages of a hot key are built by different tasks.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    sources, source_indices = _deduplicate_inputs(inputs)
    counts = checkpoint(_count_value_runs(sources, keys, value))
    sort_cols = [
        column if _is_orderable(counts, column) else F.to_json(F.struct(column))
        for column in _get_value_column_names(len(sources))
    ]
    runs = with_running_totals(
        counts, sort_cols, {"_end": "_copies"}, keys=[*keys, "_source"]
    )
    start = F.col("_end") - F.col("_copies")
    end = F.col("_end")
    first_page, last_page = (
        F.call_function("div", offset, F.lit(page_size)) for offset in (start, end - 1)
    )
    page_start = F.col("page_no") * page_size
    bucket_starts = F.sequence(first_page, last_page, F.lit(_PAGES_PER_BUCKET))
    page_numbers = F.sequence(
        "_lot", F.least(last_page, F.col("_lot") + _PAGES_PER_BUCKET - 1)
    )
    paged_runs = (
        runs.withColumn("_lot", F.explode(bucket_starts))
        .withColumn("page_no", F.explode(page_numbers))
        .withColumn(
            "_copies",
            F.least(end, page_start + page_size) - F.greatest(start, page_start),
        )
    )
    return _expand_runs(paged_runs, [*keys, "page_no"], source_indices)


def _deduplicate_inputs(
    inputs: Mapping[str, DataFrame],
) -> tuple[list[DataFrame], dict[str, int]]:
    """Return the DataFrames deduplicated by identity, and each input name's index in that list."""
    if not inputs:
        raise ValueError("at least one input is needed")
    dfs_by_id = {id(df): df for df in inputs.values()}
    source_indices = {
        name: list(dfs_by_id).index(id(df)) for name, df in inputs.items()
    }
    return list(dfs_by_id.values()), source_indices


def _get_value_column_names(num_sources: int) -> list[str]:
    return [f"_value_{i}" for i in range(num_sources)]


def _count_value_runs(
    sources: Sequence[DataFrame], keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Count rows per key, source and value as ``_copies``. Each source has its own value column."""
    value_cols = _get_value_column_names(len(sources))
    tagged_dfs = (
        df.select(
            *keys, F.lit(i).alias("_source"), as_column(value).alias(value_cols[i])
        )
        for i, df in enumerate(sources)
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.groupBy(*keys, "_source", *value_cols).agg(
        F.count("*").alias("_copies")
    )


def _expand_runs(
    runs: DataFrame,
    keys: Sequence[str],
    source_indices: Mapping[str, int],
    partitions: int | None = None,
) -> DataFrame:
    value_cols = _get_value_column_names(len(set(source_indices.values())))
    # Runs are already distinct, so they are cheaper to shuffle as rows than as partial lists.
    by_key = (
        runs.repartition(*keys)
        if partitions is None
        else runs.repartition(partitions, *keys)
    )
    grouped = by_key.groupBy(*keys).agg(
        *(
            _expand_source_values(runs, i, column).alias(column)
            for i, column in enumerate(value_cols)
        )
    )
    return grouped.select(
        *keys, *(F.col(value_cols[i]).alias(name) for name, i in source_indices.items())
    )


def _is_orderable(df: DataFrame, column: str) -> bool:
    return not re.search(
        r"\bmap<|\bvariant\b(?!:)", df.schema[column].dataType.simpleString()
    )


def _expand_source_values(runs: DataFrame, source_index: int, column: str) -> Column:
    overflow_error = F.raise_error(
        F.lit("a group does not fit in one row; use cogroup_in_pages")
    )
    run_length = F.coalesce(F.col("_copies").try_cast("int"), overflow_error)
    run = F.struct(F.col(column).alias("value"), run_length.alias("copies"))
    source_runs = F.collect_list(F.when(F.col("_source") == source_index, run))
    if _is_orderable(runs, column):
        source_runs = F.sort_array(source_runs)
    return F.flatten(
        F.transform(source_runs, lambda run: F.array_repeat(run.value, run.copies))
    )
