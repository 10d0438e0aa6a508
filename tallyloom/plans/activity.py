"""Reports on the daily user activity log.

``lines_df`` is the raw log, with a column ``line``. Most reports start from ``calendars_df``, the
output of :func:`build_user_calendars`, which is the only large shuffle they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import element_or_null, adjacent_pairs
from tallyloom.functions.columns import projection_barrier
from tallyloom.functions.days import (
    parse_day,
    validation_error,
    longest_gap,
    streaks,
    parse_user_id,
    week_start,
)


def parse_user_days(lines_df: DataFrame) -> DataFrame:
    """Filter to valid lines and replace ``line`` with ``user_id`` and ``active_day``."""
    fields = projection_barrier(
        user_id=parse_user_id("line"), active_day=parse_day("line")
    )
    return (
        lines_df.select("*", fields)
        .filter(F.col("active_day").isNotNull())
        .drop("line")
    )


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_user_days` rejects, unchanged."""
    return lines_df.filter(parse_day("line").isNull())


def count_errors_by_file(lines_df: DataFrame) -> DataFrame:
    """Count invalid lines per file and ``fault``, with the first occurrence as ``first_line``."""
    return (
        get_invalid_lines(lines_df)
        .groupBy("file_name", validation_error("line").alias("fault"))
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line"))
    )


def build_user_calendars(user_days_df: DataFrame) -> DataFrame:
    """Return one row per user, with a sorted array of their distinct active ``days``.

    Days are deduplicated map-side, before the shuffle. Array size is bounded by the date range
    rather than the log size: even the most active user has only 365 entries a year.
    """
    return user_days_df.groupBy("user_id").agg(
        F.sort_array(F.collect_set("active_day")).alias("days")
    )


def compute_streaks(calendars_df: DataFrame) -> DataFrame:
    """Return one row per user and streak of consecutive active days."""
    return calendars_df.select("user_id", F.inline(streaks("days")))


def with_activity_metrics(calendars_df: DataFrame) -> DataFrame:
    """Add the first and last day, active day count, latest and longest streak, and longest gap."""
    streak_lengths = streaks("days")["n_days"]
    return calendars_df.withColumn("_lengths", streak_lengths).select(
        *calendars_df.columns,
        element_or_null("days", 1).alias("first_day"),
        element_or_null("days", -1).alias("last_day"),
        F.size("days").alias("active_days"),
        element_or_null("_lengths", -1).alias("latest_streak"),
        F.array_max("_lengths").alias("longest_streak"),
        longest_gap("days").alias("longest_gap"),
    )


def count_daily_active_users(calendars_df: DataFrame) -> DataFrame:
    """Count each day's active users, new users and users who return the next day."""
    return (
        _explode_active_days(calendars_df)
        .groupBy("active_day")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("day_no") == 0).alias("new_users"),
            F.count_if(F.col("days_to_next") == 1).alias("back_next_day"),
        )
    )


def count_rolling_active_users(calendars_df: DataFrame, window_days: int) -> DataFrame:
    """Count the distinct ``window_users`` in the trailing window ending on each active day.

    An active day counts its user until it leaves the window or the user is active again. A user's
    spans never overlap, so they can be aggregated first and exploded into days afterwards.
    """
    span = F.least("days_to_next", F.lit(window_days)).alias("span")
    span_counts_df = (
        _explode_active_days(calendars_df).groupBy("active_day", span).count()
    )
    return (
        span_counts_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("active_day", "age").alias("active_day"))
        .agg(
            F.sum("count").alias("window_users"),
            (F.sum(F.when(F.col("age") == 0, F.col("count"))) / F.sum("count")).alias(
                "stickiness"
            ),
        )
        .filter(F.col("stickiness").isNotNull())
    )


def compute_cohort_retention(calendars_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    active_weeks = F.array_distinct(F.transform("days", lambda day: week_start(day)))
    user_weeks_df = calendars_df.select(
        week_start(element_or_null("days", 1)).alias("cohort_week"),
        active_weeks.alias("weeks"),
    ).select("cohort_week", F.explode("weeks").alias("week"))
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        user_weeks_df.groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        # The window has one row per week. All users are active in week 0, so the max is the size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def compute_arrival_delays(user_days_df: DataFrame) -> DataFrame:
    """Count lines by days from ``active_day`` to ``landed_at``, with the cumulative share."""
    delay = F.datediff(F.col("landed_at").cast("date"), "active_day").alias(
        "delay_days"
    )
    delays_df = user_days_df.groupBy(delay).agg(F.count("*").alias("n_lines"))
    # The unpartitioned window has one row per delay, so the date range bounds its size.
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_count = F.sum("n_lines")
    return delays_df.withColumn(
        "arrived_share", line_count.over(running_window) / line_count.over(full_window)
    )


def compute_survival_curve(lines_df: DataFrame, churn_after_days: int) -> DataFrame:
    """Compute Kaplan-Meier ``survival`` by user lifetime, from first to last active day.

    A user has churned if their last day is over ``churn_after_days`` before the latest
    ``landed_at``. Other users are right-censored: they count as at risk up to their observed
    lifetime, but never as churned.
    """
    as_of_date = lines_df.agg(F.max("landed_at").cast("date")).scalar()
    users_df = (
        parse_user_days(lines_df)
        .groupBy("user_id")
        .agg(
            F.min("active_day").alias("first_day"),
            F.max("active_day").alias("last_day"),
        )
        .withColumn("is_lost", F.datediff(as_of_date, "last_day") > churn_after_days)
    )
    lifetimes_df = users_df.groupBy(
        F.datediff("last_day", "first_day").alias("lifetime_days")
    ).agg(F.count("*").alias("users"), F.count_if("is_lost").alias("lost_users"))
    # The unpartitioned windows have one row per lifetime, so the date range bounds their size.
    at_risk = (
        F.sum("users").over(Window.orderBy(F.desc("lifetime_days"))).alias("at_risk")
    )
    survival = F.product(1 - F.col("lost_users") / F.col("at_risk"))
    return lifetimes_df.select("lifetime_days", at_risk, "lost_users").withColumn(
        "survival", survival.over(Window.orderBy("lifetime_days"))
    )


def _explode_active_days(calendars_df: DataFrame) -> DataFrame:
    """Return (day_no, active_day, days_to_next) for each user and active day.

    ``days_to_next`` is null on a user's last day.
    """
    day_pairs = adjacent_pairs("days", "day", "next")
    return calendars_df.select(F.posexplode(day_pairs).alias("day_no", "pair")).select(
        "day_no",
        F.col("pair.day").alias("active_day"),
        F.datediff("pair.next", "pair.day").alias("days_to_next"),
    )
