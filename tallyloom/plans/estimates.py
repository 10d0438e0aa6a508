"""Approximate counts of words, users and visits, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.operators.sketches import (
    distinct_in_sketches,
    distinct_sketch,
    frequent_values,
)


def estimate_vocabulary_sizes(lines_df: DataFrame) -> DataFrame:
    """Return ``n_words`` and estimated ``distinct_words`` per file, followed by a total row.

    Only sketches are shuffled. The total row has a null ``file_name`` and merges the per-file
    sketches.
    """
    file_sketches_df = (
        lines_df.select("file_name", F.explode_outer(words("line")).alias("word"))
        .groupBy("file_name")
        .agg(F.count("word").alias("n_words"), distinct_sketch("word").alias("sketch"))
    )
    per_file_df = file_sketches_df.select(
        "file_name", "n_words", F.hll_sketch_estimate("sketch")
    )
    total_df = file_sketches_df.agg(
        F.lit(None).cast("string"),
        F.zeroifnull(F.sum("n_words")),
        distinct_in_sketches("sketch"),
    )
    return per_file_df.union(total_df).toDF("file_name", "n_words", "distinct_words")


def build_daily_user_sketches(user_days_df: DataFrame) -> DataFrame:
    """Return one row per ``active_day``, with a distinct-user ``sketch`` of at most 16 KB."""
    return user_days_df.groupBy("active_day").agg(
        distinct_sketch("user_id").alias("sketch")
    )


def estimate_monthly_active_users(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate each month's distinct users from daily sketches, allowing several per day."""
    return daily_sketches_df.groupBy(
        F.trunc("active_day", "month").alias("month_start")
    ).agg(
        F.size(F.collect_set("active_day")).alias("n_days"),
        distinct_in_sketches("sketch").alias("active_users"),
    )


def estimate_frequent_teachers(visits_df: DataFrame, min_share: float) -> DataFrame:
    """Estimate visit counts for course-teacher pairs with at least ``min_share`` of all visits."""
    # The log is slash-delimited, so neither name can contain a slash.
    frequent_pairs_df = frequent_values(
        visits_df, F.concat_ws("/", "course", "teacher"), min_share
    )
    return frequent_pairs_df.select(
        F.substring_index("value", "/", 1).alias("course"),
        F.substring_index("value", "/", -1).alias("teacher"),
        F.col("n").alias("visits"),
    )
