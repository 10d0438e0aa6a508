"""Streaming user activity metrics. ``lines`` is a streaming DataFrame of the user log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.jobs.user_log import merge_user_states, user_state_table
from tallyloom.plans.activity import parse_user_days
from tallyloom.sources.stored_tables import KeyedTable
from tallyloom.streaming.runs import (
    BATCHES_TO_RETAIN,
    StreamJob,
    get_count_table,
    start_foreach_batch,
)

_SEEN_USER_DAYS_SCHEMA = (
    "active_day date, user_id string, first_batch string, day_no int"
)


def keep_daily_users(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain an exact count of distinct users per day.

    Previously seen (day, user) pairs are stored partitioned by day, so each micro-batch scans only
    the partitions for its own days, regardless of history size. Only unseen pairs are counted.
    """
    spark = lines.sparkSession
    count_table = get_count_table(spark, folder, "active_day date", "active_users")
    seen_table = KeyedTable(
        spark,
        f"{folder}/seen",
        _SEEN_USER_DAYS_SCHEMA,
        remember=BATCHES_TO_RETAIN,
        # Rebalance so that small day partitions are written as one file and large ones are split.
        arrange=lambda df: df.hint("rebalance", "day_no"),
        partition_by=["day_no"],
    )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        day_filter = _matches_batch_days(batch_df)
        unseen_df = batch_df.distinct().join(
            seen_table.read().filter(day_filter), batch_df.columns, "left_anti"
        )
        metadata_cols = {
            "first_batch": F.lit(batch_id),
            "day_no": F.unix_date("active_day"),
        }
        seen_table.merge(batch_id, unseen_df.withColumns(metadata_cols))
        # Count from the committed rows so that a failure between the two merges loses no data.
        inserted_df = seen_table.read().filter(
            day_filter & (F.col("first_batch") == batch_id)
        )
        count_table.merge(
            batch_id,
            inserted_df.groupBy("active_day").agg(F.count("*").alias("active_users")),
        )

    user_days = parse_user_days(lines).select("active_day", "user_id")
    return StreamJob(
        start_foreach_batch(user_days, process_batch, folder, every), count_table.read
    )


def keep_user_streaks(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each user's last active day, latest streak and longest streak."""
    state_table = user_state_table(
        lines.sparkSession, f"{folder}/users", BATCHES_TO_RETAIN
    )
    query = start_foreach_batch(
        lines.select("line"), partial(merge_user_states, state_table), folder, every
    )
    columns = ["user_id", "last_day", "latest_streak", "longest_streak"]
    return StreamJob(query, lambda: state_table.read().select(*columns))


def _matches_batch_days(batch_df: DataFrame) -> Column:
    """Build a partition filter for the days in ``batch_df``, collecting only one row per day."""
    # Use epoch day numbers because dates before 1583 do not round-trip as filter literals.
    days = batch_df.select(F.unix_date("active_day")).distinct().collect()
    return F.expr(
        f"day_no IN ({', '.join(str(day_no) for (day_no,) in days) or 'NULL'})"
    )
