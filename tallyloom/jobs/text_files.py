"""Jobs that read and write text files. Output paths must not already exist."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import validate_output_paths
from tallyloom.operators.reuse import checkpoint, kept
from tallyloom.plans.lines import SHORT_LINE_CHARS, filter_long_lines
from tallyloom.plans.words import compare_counts, count_words, explode_tokens
from tallyloom.sources.text import (
    read_lines,
    read_saved_counts,
    write_lines,
    write_tuples,
)


def copy_folder(
    spark: SparkSession, source: str, output: str, min_partitions: int = 5
) -> DataFrame:
    """Copy all lines from a directory of text files to a new directory and read them back."""
    validate_output_paths(spark, output)
    write_lines(read_lines(spark, source, min_partitions), output)
    return read_lines(spark, output)


def count_words_cached(
    spark: SparkSession, wildcard: str, first: str, second: str, third: str
) -> DataFrame:
    """Write word counts twice while cached, then unpersist them and write them again.

    The first two writes share one computation, and the third recomputes the counts. The returned
    counts are read back from the third directory.
    """
    validate_output_paths(spark, first, second, third)
    counts = count_words(explode_tokens(read_lines(spark, wildcard)))
    with kept(counts):
        write_tuples(counts, first)
        write_tuples(counts, second)
    write_tuples(counts, third)
    return read_saved_counts(spark, third)


def count_words_on_disk(
    spark: SparkSession, wildcard: str, first: str, second: str
) -> DataFrame:
    """Compute word counts once, persist them with ``DISK_ONLY`` and write them twice."""
    validate_output_paths(spark, first, second)
    counts = count_words(explode_tokens(read_lines(spark, wildcard)))
    with kept(counts, StorageLevel.DISK_ONLY):
        write_tuples(counts, first)
        write_tuples(counts, second)
    return read_saved_counts(spark, second)


def merge_saved_counts(
    spark: SparkSession, old: str, new: str, output: str
) -> DataFrame:
    """Sum the ``(word,n)`` counts from two directories into a third, failing on malformed lines.

    The result also includes each input's counts as ``old_n`` and ``new_n``.
    """
    validate_output_paths(spark, output)
    comparison = compare_counts(
        read_saved_counts(spark, old), read_saved_counts(spark, new), "old_n", "new_n"
    )
    merged = checkpoint(comparison.withColumn("n", F.col("old_n") + F.col("new_n")))
    write_tuples(merged.select("word", "n"), output)
    return merged


def save_long_lines(
    spark: SparkSession,
    source: str,
    first: str,
    second: str,
    checkpoint_folder: str | None = None,
    longer_than: int = SHORT_LINE_CHARS,
) -> DataFrame:
    """Checkpoint a log's long lines and write them twice, scanning the log only once.

    ``checkpoint_folder`` defaults to a path in the session's shared checkpoint directory.
    """
    validate_output_paths(spark, first, second, checkpoint_folder)
    lines = checkpoint(
        filter_long_lines(read_lines(spark, source), longer_than), checkpoint_folder
    )
    write_lines(lines, first)
    write_lines(lines, second)
    return lines
