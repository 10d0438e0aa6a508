"""Queries on ``user_day_lines``, the daily user activity log.

A valid line is exactly a user id, a comma and a valid ``yyyy-MM-dd`` date. Others are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import new_work_path
from tallyloom.jobs.user_log import (
    estimate_monthly_users,
    load_user_days,
    store_daily_sketches,
)
from tallyloom.plans import activity
from tallyloom.plans.return_model import predict_return_probability
from tallyloom.plans.segments import segment_users_by_weekday
from tallyloom.sources.tables import read_table, get_table_path

USER_DAYS_CTE = """
cut_lines AS (
    SELECT split_part(line, ',', 1) AS user_id, try_cast(right(line, 10) AS DATE) AS active_day,
           landed_at
    FROM user_day_lines
    WHERE regexp_full_match(line, '[^,]+,[0-9]{4}-[0-9]{2}-[0-9]{2}') AND line NOT LIKE '%,0000-%'
),
valid_lines AS (SELECT * FROM cut_lines WHERE active_day IS NOT NULL),
user_days AS (SELECT DISTINCT user_id, active_day FROM valid_lines)"""

STREAKS_CTE = f"""{USER_DAYS_CTE},
numbered_days AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY active_day)::INT AS day_no
    FROM user_days
), streaks AS (
    SELECT user_id, min(active_day) AS first_day, max(active_day) AS last_day,
           count(*)::INT AS n_days
    FROM numbered_days GROUP BY user_id, active_day - day_no
)"""


def user_days_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a typed table of deduplicated user days, quarantining invalid lines."""
    work_dir = new_work_path(spark, "user-days")
    source_path = get_table_path(tables_dir, "user_day_lines")
    return load_user_days(
        spark, source_path, f"{work_dir}/table", f"{work_dir}/quarantine"
    )


USER_DAYS_SQL = f"""
WITH {USER_DAYS_CTE}
SELECT user_id, active_day, count(*) AS n_lines, min(landed_at) AS first_landed
FROM valid_lines GROUP BY user_id, active_day
"""


def user_log_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count invalid lines by file and error type, with the line number of the first occurrence."""
    return activity.count_errors_by_file(
        read_table(spark, tables_dir, "user_day_lines")
    )


USER_LOG_ERRORS_SQL = """
WITH cut AS (SELECT *, string_split(line, ',') AS fields FROM user_day_lines)
SELECT file_name,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 2 THEN 'not two fields'
            WHEN fields[1] = '' THEN 'no user'
            WHEN fields[2] NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN 'other date format'
            WHEN fields[2] LIKE '0000%' OR try_cast(fields[2] AS DATE) IS NULL
                THEN 'impossible date' END AS fault,
       count(*) AS n_lines, min(line_no) AS first_line
FROM cut WHERE fault IS NOT NULL GROUP BY ALL
"""


def user_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days."""
    return activity.compute_streaks(_load_user_calendars(spark, tables_dir))


USER_STREAKS_SQL = f"WITH {STREAKS_CTE} SELECT * FROM streaks"


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's first and last day, active day count, longest streak and longest gap."""
    metrics = activity.with_activity_metrics(_load_user_calendars(spark, tables_dir))
    return metrics.drop("days", "latest_streak")


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {STREAKS_CTE}, spaced AS (
    SELECT *, first_day - lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day) - 1 AS gap
    FROM streaks
)
SELECT user_id, min(first_day) AS first_day, max(last_day) AS last_day,
       sum(n_days)::INT AS active_days, max(n_days) AS longest_streak,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM spaced GROUP BY user_id
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each day's active users, new users and users who return the next day."""
    return activity.count_daily_active_users(_load_user_calendars(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {USER_DAYS_CTE}, neighboured AS (
    SELECT active_day, lag(active_day) OVER days AS previous_day,
           lead(active_day) OVER days AS next_day
    FROM user_days WINDOW days AS (PARTITION BY user_id ORDER BY active_day)
)
SELECT active_day, count(*) AS active_users, count(*) FILTER (previous_day IS NULL) AS new_users,
       count(*) FILTER (next_day = active_day + 1) AS back_next_day
FROM neighboured GROUP BY active_day
"""


def rolling_weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling seven-day active users and stickiness (DAU/WAU) for each day."""
    weekly = activity.count_rolling_active_users(
        _load_user_calendars(spark, tables_dir), window_days=7
    )
    return weekly.withColumnRenamed("window_users", "weekly_users")


ROLLING_WEEKLY_ACTIVE_USERS_SQL = f"""
WITH {USER_DAYS_CTE}, daily AS (SELECT active_day, count(*) AS n FROM user_days GROUP BY active_day)
SELECT d.active_day, count(DISTINCT user_id) AS weekly_users, n / weekly_users AS stickiness
FROM daily d JOIN user_days u ON u.active_day BETWEEN d.active_day - 6 AND d.active_day
GROUP BY d.active_day, n
"""


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return activity.compute_cohort_retention(_load_user_calendars(spark, tables_dir))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {USER_DAYS_CTE}, user_weeks AS (
    SELECT DISTINCT user_id, active_day - (isodow(active_day) - 1)::INT AS monday FROM user_days
), cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM user_weeks GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM user_weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, monday, cohort_size
"""


def late_user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid lines by arrival delay in days, with the cumulative share at each delay."""
    lines = read_table(spark, tables_dir, "user_day_lines")
    return activity.compute_arrival_delays(activity.parse_user_days(lines))


LATE_USER_DAYS_SQL = f"""
WITH {USER_DAYS_CTE}, delays AS (
    SELECT (landed_at::DATE - active_day)::INT AS delay_days, count(*) AS n_lines
    FROM valid_lines GROUP BY delay_days
)
SELECT *, sum(n_lines) OVER (ORDER BY delay_days) / sum(n_lines) OVER () AS arrived_share
FROM delays
"""


def user_lifetime_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier user survival curve, treating over 14 inactive days as churn."""
    return activity.compute_survival_curve(
        read_table(spark, tables_dir, "user_day_lines"), 14
    )


USER_LIFETIME_CURVE_SQL = f"""
WITH {USER_DAYS_CTE}, users AS (
    SELECT (max(active_day) - min(active_day))::INT AS lifetime_days,
           max(active_day) < (SELECT max(landed_at)::DATE - 14 FROM user_day_lines) AS is_lost
    FROM user_days GROUP BY user_id
), lifetimes AS (
    SELECT lifetime_days, sum(count(*)) OVER (ORDER BY lifetime_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (is_lost) AS lost_users
    FROM users GROUP BY lifetime_days
)
SELECT *, product(1 - lost_users / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM lifetimes
"""


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily user sketches and estimate monthly active users from the sketches alone."""
    sketches_path = new_work_path(spark, "daily-sketches")
    store_daily_sketches(
        spark, get_table_path(tables_dir, "user_day_lines"), sketches_path
    )
    return estimate_monthly_users(spark, sketches_path)


def user_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's predicted return probability and label for the log's last two weeks."""
    return predict_return_probability(
        read_table(spark, tables_dir, "user_day_lines"), horizon_days=14
    )


def user_weekday_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each user's activity by day of week and cluster the users into four segments."""
    return segment_users_by_weekday(_load_user_calendars(spark, tables_dir), segments=4)


def _load_user_calendars(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "user_day_lines")
    return activity.build_user_calendars(activity.parse_user_days(lines))
