"""Reports on the URL log of a teaching site.

``lines`` is the raw log, with a ``line`` column, and ``counts`` is the output of
:func:`visit_counts`. Lines are parsed before aggregation, so shuffle size scales with the number of
teachers rather than the number of distinct URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, projection_barrier
from tallyloom.functions.text import (
    consists_of,
    normalize_text,
    split_fields,
    trim_trailing,
)
from tallyloom.operators.ordering import get_top_n_per_key, with_running_totals
from tallyloom.operators.reuse import checkpoint


def split_urls(lines: DataFrame) -> DataFrame:
    """Add ``course`` and ``teacher`` to lines such as ``http://<course>.<site>/<teacher>``.

    Each line is split on slashes, and trailing empty fields are dropped. The teacher is the last
    field. The course is the second-to-last field up to its first dot, so for deeper paths it is a
    path segment. The course is null for malformed lines: those with fewer than two fields or only
    dots in the second-to-last. Values are not trimmed, decoded or case-folded.
    """
    only_dots = F.col("_tail").startswith(".") & F.col("_tail").rlike(r"\A\.++/")
    course = F.substring_index(F.substring_index("_tail", ".", 1), "/", 1)
    fields = projection_barrier(
        course=F.when(F.col("_path").contains("/") & ~only_dots, course),
        teacher=F.when(~consists_of("line", "/"), F.substring_index("_tail", "/", -1)),
    )
    return (
        lines.withColumn("_path", trim_trailing("line", "/"))
        .withColumn("_tail", F.substring_index("_path", "/", -2))
        .select(*lines.columns, fields)
    )


def get_malformed_urls(lines: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`split_urls` finds malformed. Only candidates are parsed."""
    is_candidate = ~trim_trailing("line", "/").contains("/") | F.col("line").contains(
        "./"
    )
    return (
        split_urls(lines.filter(is_candidate))
        .filter(F.col("course").isNull())
        .select(lines.columns)
    )


def extract_url_fields(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its ``n_fields``, ``course`` and ``teacher``."""
    return split_urls(
        lines.withColumn("n_fields", F.size(split_fields("line", "/")))
    ).drop("line")


def parse_visits(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``course`` and ``teacher``, keeping rows with a non-empty course."""
    return split_urls(lines).filter(F.col("course") != "").drop("line")


def count_parsed_visits(
    parsed_lines: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Count parsed lines as ``visits``, grouped by course, teacher and ``group_cols``."""
    return parsed_lines.groupBy("course", "teacher", *group_cols).agg(
        F.count("*").alias("visits")
    )


def visit_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Parse raw lines and count ``visits`` by course, teacher and ``group_cols``."""
    return count_parsed_visits(parse_visits(lines), *group_cols)


def count_normalized_visits(lines: DataFrame) -> DataFrame:
    """Count the ``visits`` and distinct URL variants (``spellings``) of each teacher's page.

    Normalization ignores surrounding spaces, ASCII case, the scheme, ``www.``, the query string,
    the fragment and trailing slashes. The course is the first label of the host, regardless of path
    depth. A last field with a dot, such as ``favicon.ico``, is treated as a file and excluded.
    """
    base_url = F.substring_index(F.substring_index("line", "?", 1), "#", 1)
    # Query strings can be thousands of characters long; a hash is enough to distinguish variants.
    variant_hash = F.when(base_url != F.col("line"), F.unhex(F.sha2("line", 256)))
    normalized_url = F.regexp_replace(
        normalize_text("address"), r"\A(https?://)?(www\.)?", ""
    )
    path = F.col("path")
    host = F.substring_index(path, "/", 1)
    teacher = F.substring_index(path, "/", -1)
    course = F.substring_index(host, ".", 1)
    return (
        lines.groupBy(base_url.alias("address"), variant_hash)
        .agg(F.count("*").alias("visits"))
        .select("visits", normalized_url.alias("bare"))
        .select("visits", projection_barrier(path=trim_trailing("bare", "/")))
        .filter(
            path.contains("/")
            & host.contains(".")
            & (course != "")
            & ~teacher.contains(".")
        )
        .groupBy(course.alias("course"), teacher.alias("teacher"))
        .agg(F.sum("visits").alias("visits"), F.count("*").alias("spellings"))
    )


def get_top_teachers(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most visited teachers per course, breaking ties by ascending name."""
    ranked = get_top_n_per_key(counts, ["course"], [F.desc("visits"), "teacher"], n)
    return ranked.select("course", "place", "teacher", "visits")


def rank_teachers(counts: DataFrame) -> DataFrame:
    """Add each teacher's 1-based rank per course as ``place``, splitting large courses into blocks.

    ``counts`` is scanned more than once, so it should be a stored table or a checkpoint.
    """
    sort_order = [-F.col("visits"), "teacher"]
    return with_running_totals(counts, sort_order, {"place": F.lit(1)}, keys=["course"])


def summarize_courses(counts: DataFrame) -> DataFrame:
    """Return each course's visits, teacher count, share of site visits and top teacher's share."""
    site_visits = counts.agg(F.sum("visits")).scalar()
    return counts.groupBy("course").agg(
        F.sum("visits").alias("visits"),
        F.count("*").alias("teachers"),
        (F.sum("visits") / site_visits).alias("site_share"),
        (F.max("visits") / F.sum("visits")).alias("top_teacher_share"),
    )


def compute_daily_metrics(parsed_lines: DataFrame) -> DataFrame:
    """Count files, lines, visits and distinct pages per ``landed_day``."""
    return parsed_lines.groupBy("landed_day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count("course").alias("visits"),
        F.count_distinct("course", "teacher").alias("n_pages"),
    )


def compute_monthly_change(lines: DataFrame) -> DataFrame:
    """Compute the month-over-month change in visits per course and teacher, using ``landed_at``.

    Each monthly count is exploded into its own month and the next, which produces rows for
    teachers who are new or have dropped to zero without a calendar join.
    """
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    monthly_counts = checkpoint(visit_counts(lines.withColumn("month", month), "month"))
    current_and_next_month = F.array("month", F.add_months("month", 1))
    is_current_month = F.col("month_start") == F.col("month")
    return (
        monthly_counts.withColumn("month_start", F.explode(current_and_next_month))
        .filter(F.col("month_start") <= monthly_counts.agg(F.max("month")).scalar())
        .groupBy("course", "teacher", "month_start")
        .agg(
            F.sum(F.when(is_current_month, F.col("visits")).otherwise(0)).alias(
                "visits"
            ),
            F.sum(F.when(~is_current_month, F.col("visits")).otherwise(0)).alias(
                "previous_visits"
            ),
        )
        .withColumn("difference", F.col("visits") - F.col("previous_visits"))
    )


def fit_visit_trend(lines: DataFrame) -> DataFrame:
    """Fit a least-squares line to each course's daily visits and forecast the next day.

    The date range spans the earliest to the latest ``landed_at`` across all lines, and days without
    visits count as 0. Those days contribute nothing to the two sums the fit needs, so they are
    never generated. The numerators are exact integers, so a flat trend has a slope of exactly 0.
    """
    day = F.unix_date(F.col("landed_at").cast("date"))
    first_day, last_day = lines.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    days = last_day - first_day + 1

    total = F.count("*").cast("decimal(20,0)")
    weighted_sum = F.sum(day - first_day).cast("decimal(20,0)")
    intercept = (2 * (2 * days - 1) * total - 6 * weighted_sum).cast("double") / (
        days * (days + 1)
    )
    if days == 1:
        slope, forecast = F.lit(0.0), intercept
    else:
        slope = (12 * weighted_sum - 6 * (days - 1) * total).cast("double") / float(
            days**3 - days
        )
        forecast = (6 * weighted_sum - 2 * (days - 1) * total).cast("double") / (
            days * (days - 1)
        )
    return (
        parse_visits(lines)
        .groupBy("course")
        .agg(
            slope.alias("slope"),
            intercept.alias("intercept"),
            forecast.alias("forecast"),
        )
    )
