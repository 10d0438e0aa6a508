"""Jobs that read a list from Parquet and write it, or its aggregates, as text to a new directory.

``source`` is a Parquet file or directory with the schema of the job's input table. Aggregation jobs
return a checkpointed result, so reusing it does not rescan the source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import validate_output_paths
from tallyloom.operators.folds import ADD, Fold, Merge, Rule, aggregate_by_key
from tallyloom.operators.ordering import with_row_index, with_slice_index
from tallyloom.operators.reuse import checkpoint
from tallyloom.plans.numbers import scale_numbers
from tallyloom.plans.words import count_words
from tallyloom.sources.tables import read_with_table_schema
from tallyloom.sources.text import (
    NULL_TEXT,
    read_numbered_files,
    write_lines,
    write_tuples,
)


def save_token_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count each ``word`` in a token list and write the counts as ``(word,n)`` lines."""
    validate_output_paths(spark, output)
    counts = checkpoint(
        count_words(read_with_table_schema(spark, source, "token_list"))
    )
    write_tuples(counts, output)
    return counts


def save_token_groups(
    spark: SparkSession, source: str, output: str, partitions: int = 4
) -> DataFrame:
    """Write each ``word`` with a 1 per occurrence, as ``(word,[1,1])``, one file per partition.

    Only the counts are shuffled and checkpointed. They are expanded into groups on write or read.
    """
    validate_output_paths(spark, output)
    counts = count_words(read_with_table_schema(spark, source, "token_list"))
    repartitioned = checkpoint(counts.repartition(partitions, "word"))
    overflow_error = F.raise_error(
        F.lit("a group does not fit in one row; use cogroup_in_pages")
    )
    group_size = F.coalesce(F.col("n").try_cast("int"), overflow_error)
    group_text = F.concat(
        F.lit("[1"), F.repeat(F.lit(",1"), group_size - 1), F.lit("]")
    )
    write_tuples(repartitioned.select("word", group_text.alias("ones")), output)
    return repartitioned.select(
        "word", F.array_repeat(F.lit(1), group_size).alias("ones")
    )


def save_key_totals(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = 10,
    slices: int = 3,
    within: Rule = ADD,
    across: Merge = ADD,
    *,
    also: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Aggregate ordered key-value pairs by key and write ``(key,total)`` lines.

    The input is split into ``slices`` slices. ``seed`` is a key's initial value in each slice that
    contains it. ``within`` aggregates the amounts in a slice, and ``across`` merges the partial
    aggregates. Extra folds in ``also`` are computed in the same pass and returned, but not written
    to ``output``.
    """
    validate_output_paths(spark, output)
    sliced = with_slice_index(
        read_with_table_schema(spark, source, "left_pairs"), "pos", slices
    )
    folds = {"total": Fold("amount", seed, within, across), **(also or {})}
    totals = checkpoint(aggregate_by_key(sliced, ["pair_key"], folds, slices))
    write_tuples(totals.select("pair_key", "total"), output)
    return totals


def save_repartitioned(
    spark: SparkSession, source: str, output: str, partitions: int = 3
) -> DataFrame:
    """Repartition numbers evenly across text files and return them with their ``file_no``.

    Partitioning is round-robin rather than by value, so repeated values cannot skew file sizes.
    """
    numbers = read_with_table_schema(spark, source, "other_numbers")
    return _save_numbers(numbers.repartition(partitions), output)


def save_coalesced(
    spark: SparkSession, source: str, output: str, partitions: int = 2
) -> DataFrame:
    """Coalesce a list into at most ``partitions`` text files, without a shuffle."""
    numbers = read_with_table_schema(spark, source, "other_numbers")
    return _save_numbers(numbers.coalesce(partitions), output)


def export_in_order(
    spark: SparkSession, source: str, output: str, factor: int = 10
) -> DataFrame:
    """Scale an ordered list of numbers by ``factor`` and write it to files ordered by name.

    The result includes each value's row index, ``place``, computed from the same sort as the files.
    """
    validate_output_paths(spark, output)
    sorted_df = with_row_index(
        scale_numbers(read_with_table_schema(spark, source, "number_list"), factor),
        ["pos"],
    )
    write_lines(sorted_df.select("scaled"), output)
    return sorted_df.select("place", "scaled")


def _save_numbers(numbers: DataFrame, output: str) -> DataFrame:
    spark = numbers.sparkSession
    validate_output_paths(spark, output)
    write_lines(numbers, output)
    number = F.nullif("line", F.lit(NULL_TEXT)).cast("int")
    return read_numbered_files(spark, output).select("file_no", number.alias("num"))
