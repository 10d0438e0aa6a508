"""Jobs that load the user log into persistent tables.

``source`` is a Parquet file or directory with the ``user_day_lines`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.activity import (
    build_user_calendars,
    get_invalid_lines,
    parse_user_days,
    with_activity_metrics,
)
from tallyloom.plans.estimates import (
    build_daily_user_sketches,
    estimate_monthly_active_users,
)
from tallyloom.sources.stored_tables import KeyedTable
from tallyloom.sources.tables import LOG_LINES_SCHEMA, read_with_table_schema

_USER_DAY_SCHEMA = (
    "user_id string, active_day date, n_lines bigint, first_landed timestamp_ntz"
)
_USER_STATE_SCHEMA = (
    "user_id string, days array<date>, first_day date, last_day date, active_days int, "
    "latest_streak int, longest_streak int, longest_gap int"
)
_DAILY_SKETCH_SCHEMA = "active_day date, sketch binary"


def user_day_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct user days, with line counts and earliest ``landed_at``."""
    return KeyedTable(spark, path, _USER_DAY_SCHEMA)


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of raw invalid lines, with their file names and line numbers."""
    return KeyedTable(spark, path, LOG_LINES_SCHEMA)


def load_user_days(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> DataFrame:
    """Load the log as typed, deduplicated user days and quarantine invalid lines.

    Each run overwrites both tables, so the job is idempotent.
    """
    lines = read_with_table_schema(spark, source, "user_day_lines")
    quarantine_table(spark, quarantine).replace(get_invalid_lines(lines))
    user_days = user_day_table(spark, table)
    user_days.replace(
        parse_user_days(lines)
        .groupBy("user_id", "active_day")
        .agg(F.count("*").alias("n_lines"), F.min("landed_at").alias("first_landed"))
    )
    return user_days.read()


def user_state_table(
    spark: SparkSession, path: str, retention: int | None = None
) -> KeyedTable:
    """Return the table of per-user activity metrics.

    Each row also stores the user's active days, because late-arriving data can merge two streaks
    anywhere in the history.
    """
    return KeyedTable(spark, path, _USER_STATE_SCHEMA, _merge_user_states, retention)


def merge_user_states(table: KeyedTable, batch_id: str, lines: DataFrame) -> bool:
    """Merge a batch of log lines into a user state table. Return False if already merged."""
    return table.merge(
        batch_id, with_activity_metrics(build_user_calendars(parse_user_days(lines)))
    )


def upsert_user_states(
    spark: SparkSession, source: str, table: str, batch_id: str
) -> DataFrame:
    """Upsert one Parquet batch of the user log into the user state table and return all states."""
    states = user_state_table(spark, table)
    merge_user_states(
        states, batch_id, read_with_table_schema(spark, source, "user_day_lines")
    )
    return states.read().drop("days")


def store_daily_sketches(spark: SparkSession, source: str, sketches: str) -> None:
    """Append a distinct-user sketch for each date in the log to the ``sketches`` directory.

    Merging sketches acts as a set union, so late or duplicate lines need no special handling.
    """
    user_days = parse_user_days(read_with_table_schema(spark, source, "user_day_lines"))
    build_daily_user_sketches(user_days).write.mode("append").parquet(sketches)


def estimate_monthly_users(spark: SparkSession, sketches: str) -> DataFrame:
    """Estimate monthly active users using only the stored daily sketches."""
    return estimate_monthly_active_users(
        spark.read.schema(_DAILY_SKETCH_SCHEMA).parquet(sketches)
    )


def _merge_user_states(states: DataFrame) -> DataFrame:
    """Merge each user's state rows into one. Each table part has at most one row per user."""
    days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
    return with_activity_metrics(states.groupBy("user_id").agg(days.alias("days")))
