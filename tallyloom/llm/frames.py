"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import OutputPathTracker, checkpoint_root, new_work_path
from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.operators.joins import fits_in_bytes, join_on_key
from tallyloom.operators.keys import HOT_KEY_ROWS
from tallyloom.operators.reuse import checkpoint

Save = Callable[[DataFrame, str], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 16 * 1024 * 1024


def sanitize_text(column: ColumnOrName) -> Column:
    """Prepare text for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(as_column(text), F.lit(WORD_PATTERN))).cast(
        "bigint"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it matches no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "_fields")
    extended_df = df.withColumn(temp_name, struct)
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is at most ``BROADCAST_BYTES``.

    A larger one is shuffled without salting. For skewed join keys, use ``join_materialized``.
    """
    return (
        F.broadcast(materialized_df)
        if fits_in_bytes(materialized_df, BROADCAST_BYTES)
        else materialized_df
    )


def join_materialized(
    rows: DataFrame,
    materialized_df: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``rows`` to ``materialized_df`` on a non-null, possibly skewed ``key``.

    ``materialized_df`` is broadcast if its measured size is at most ``BROADCAST_BYTES``. Otherwise,
    keys that produce more than ``hot_rows`` rows are salted to spread them across tasks.
    """
    if fits_in_bytes(materialized_df, BROADCAST_BYTES):
        return rows.join(F.broadcast(materialized_df), key, how)
    return join_on_key(
        rows, materialized_df, [key], how, broadcast_bytes=0, hot_rows=hot_rows
    )


def with_lookup_struct(
    rows: DataFrame,
    key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the ``lookup_df`` row whose ``lookup_key`` equals ``key`` as the struct ``output_col``.

    This is a null-safe ``join_materialized`` that supports arbitrary column names on both sides.
    """

    def pack_rows(df: DataFrame, key_col: str, struct_name: str) -> DataFrame:
        null_safe_key = F.struct(F.col(key_col).alias("value"))
        return df.select(null_safe_key.alias("key"), F.struct("*").alias(struct_name))

    joined_df = join_materialized(
        pack_rows(rows, key, "row"),
        pack_rows(lookup_df, lookup_key, "entry"),
        "key",
        how,
    )
    return joined_df.select("row.*", F.col("entry").alias(output_col))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint directory and read it back."""
    return checkpoint(df, new_work_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a checkpoint function like ``saved`` whose tables are deleted on exit."""
    root = checkpoint_root(spark)
    tracker = OutputPathTracker(spark, root)
    try:
        yield lambda df, label: checkpoint(df, f"{root}/{tracker.new_name(label)}")
    finally:
        tracker.remove_all_but(set())
