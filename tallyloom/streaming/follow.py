"""Entry points for the streaming jobs, which read from a file source and write to a job directory.

``source`` is a directory or glob pattern. If ``every`` gives a trigger interval such as
``"1 minute"``, the job runs until stopped. Otherwise it processes all available files and returns
its stored result. In both cases, the next run with the same ``folder`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_with_table_schema
from tallyloom.streaming.activity import keep_daily_users, keep_user_streaks
from tallyloom.streaming.counts import (
    keep_daily_visits,
    keep_teacher_visits,
    keep_word_counts,
)
from tallyloom.streaming.rows import keep_long_lines, start_lookup_join
from tallyloom.streaming.runs import read_text_stream, read_parquet_stream


def words(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain word counts from a stream of text files."""
    return keep_word_counts(read_text_stream(spark, source), folder, every).finish()


def visits(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain visit counts per course and teacher from a stream of text URL logs."""
    return keep_teacher_visits(read_text_stream(spark, source), folder, every).finish()


def daily_visits(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain daily visit counts per course from a Parquet stream of ``visit_lines``."""
    return keep_daily_visits(
        read_parquet_stream(spark, source, "visit_lines"), folder, every
    ).finish()


def long_lines(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Append long lines from a stream of text files to a text directory, exactly once."""
    return keep_long_lines(read_text_stream(spark, source), folder, every).finish()


def daily_users(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain daily active user counts from a stream of text user logs."""
    return keep_daily_users(read_text_stream(spark, source), folder, every).finish()


def streaks(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain each user's latest and longest streak from a stream of text user logs."""
    return keep_user_streaks(read_text_stream(spark, source), folder, every).finish()


def pairs(
    spark: SparkSession, source: str, lookup: str, folder: str, every: str | None = None
) -> DataFrame:
    """Left join streaming Parquet ``left_pairs`` to static ``right_pairs`` and append the rows."""
    stream_df = read_parquet_stream(spark, source, "left_pairs").withColumnRenamed(
        "amount", "left_amount"
    )
    lookup_df = read_with_table_schema(spark, lookup, "right_pairs").withColumnRenamed(
        "amount", "right_amount"
    )
    joined_df = start_lookup_join(
        stream_df, lookup_df, ["pair_key"], folder, every
    ).finish()
    return joined_df.select("pos", "pair_key", "left_amount", "right_amount")
