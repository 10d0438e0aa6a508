"""Queries that run a streaming job over a table's files and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import new_work_path
from tallyloom.functions.text import matches_wildcard
from tallyloom.queries.users import STREAKS_CTE, USER_DAYS_CTE
from tallyloom.queries.visits import URL_FIELDS_CTE, VISITS_CTE
from tallyloom.queries.words import TOKENS_CTE
from tallyloom.sources.tables import get_table_path
from tallyloom.streaming import follow
from tallyloom.streaming.activity import keep_daily_users, keep_user_streaks
from tallyloom.streaming.counts import (
    keep_daily_visits,
    keep_teacher_visits,
    keep_word_counts,
)
from tallyloom.streaming.rows import keep_long_lines
from tallyloom.streaming.runs import read_parquet_stream


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running token counts for the text files matching ``word*.txt``."""
    lines = _read_table_stream(spark, tables_dir, "word_lines")
    matching_lines = lines.filter(matches_wildcard("file_name", "word*.txt"))
    return keep_word_counts(
        matching_lines, new_work_path(spark, "word-counts")
    ).finish()


WILDCARD_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n FROM token_rows WHERE file_name LIKE 'word%.txt' GROUP BY word
"""


def stream_course_teacher_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running visit counts per course and teacher. Malformed lines are quarantined."""
    lines = _read_table_stream(spark, tables_dir, "visit_lines")
    return keep_teacher_visits(lines, new_work_path(spark, "teacher-visits")).finish()


COURSE_TEACHER_COUNTS_SQL = f"""
WITH {URL_FIELDS_CTE}
SELECT course, teacher, count(*) AS visits
FROM url_fields WHERE course IS NOT NULL GROUP BY course, teacher
"""


def stream_course_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running visit counts per course and ingestion date (``landed_day``)."""
    lines = _read_table_stream(spark, tables_dir, "visit_lines")
    return keep_daily_visits(lines, new_work_path(spark, "daily-visits")).finish()


COURSE_DAILY_VISITS_SQL = f"""
WITH {VISITS_CTE}
SELECT course, landed_at::DATE AS landed_day, count(*) AS visits
FROM visit_rows GROUP BY course, landed_day
"""


def stream_long_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append user log lines longer than five characters to a text sink, and return them."""
    lines = _read_table_stream(spark, tables_dir, "user_day_lines")
    return keep_long_lines(lines, new_work_path(spark, "long-lines")).finish()


LONG_LINES_SQL = "SELECT line FROM user_day_lines WHERE length(line) > 5"


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running count of distinct users per day, including all late-arriving data."""
    lines = _read_table_stream(spark, tables_dir, "user_day_lines")
    return keep_daily_users(lines, new_work_path(spark, "daily-users")).finish()


USERS_PER_DAY_SQL = f"""
WITH {USER_DAYS_CTE} SELECT active_day, count(*) AS active_users FROM user_days GROUP BY active_day
"""


def stream_user_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each user's last active day, latest streak and longest streak so far."""
    lines = _read_table_stream(spark, tables_dir, "user_day_lines")
    return keep_user_streaks(lines, new_work_path(spark, "user-streaks")).finish()


CURRENT_STREAKS_SQL = f"""
WITH {STREAKS_CTE}
SELECT user_id, max(last_day) AS last_day, arg_max(n_days, first_day) AS latest_streak,
       max(n_days) AS longest_streak
FROM streaks GROUP BY user_id
"""


def stream_pair_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join the ``left_pairs`` stream to the static ``right_pairs`` table on ``pair_key``."""
    source_path = get_table_path(tables_dir, "left_pairs")
    lookup_path = get_table_path(tables_dir, "right_pairs")
    return follow.pairs(
        spark, source_path, lookup_path, new_work_path(spark, "pair-lookup")
    )


PAIR_LOOKUP_SQL = """
SELECT pos, l.pair_key, l.amount AS left_amount, r.amount AS right_amount
FROM left_pairs l LEFT JOIN right_pairs r ON l.pair_key IS NOT DISTINCT FROM r.pair_key
"""


def _read_table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, get_table_path(tables_dir, table), table)
