"""Queries on ``visit_lines``, the URL log of a teaching site.

A visit is a line that contains a course; see ``plans.visits.split_urls`` for the parsing rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import new_work_path
from tallyloom.jobs.visit_archive import archive_visits, read_archive
from tallyloom.jobs.visit_log import save_course_ranking, save_course_reports
from tallyloom.operators.custom import Aggregator, combine_by_key, map_rows
from tallyloom.plans import course_links, visits
from tallyloom.plans.estimates import estimate_frequent_teachers
from tallyloom.sources.tables import read_table, get_table_path

URL_FIELDS_CTE = """
cut_urls AS (
    SELECT *, CASE WHEN regexp_full_match(line, '/+') THEN []
                   ELSE string_split(rtrim(line, '/'), '/') END AS fields
    FROM visit_lines
), url_fields AS (
    SELECT file_name, line_no, landed_at, len(fields)::INT AS n_fields, fields[-1] AS teacher,
           CASE WHEN NOT regexp_full_match(fields[-2], '[.]+')
                THEN string_split(fields[-2], '.')[1] END AS course
    FROM cut_urls
)"""

VISITS_CTE = f"""{URL_FIELDS_CTE},
visit_rows AS (SELECT * FROM url_fields WHERE course <> ''),
counts AS (SELECT course, teacher, count(*) AS visits FROM visit_rows GROUP BY course, teacher)"""


def url_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each line's field count, course and teacher. Malformed lines have no course."""
    return visits.extract_url_fields(
        read_table(spark, tables_dir, "visit_lines").drop("landed_at")
    )


URL_FIELDS_SQL = f"""
WITH {URL_FIELDS_CTE} SELECT file_name, line_no, n_fields, course, teacher FROM url_fields
"""


def custom_row_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each visit's course and teacher using a Python predicate and mapping function."""

    def parse_course_and_teacher(line: str) -> tuple[str, str]:
        prefix, _, teacher = line.rstrip("/").rpartition("/")
        return prefix.rpartition("/")[2].partition(".")[0], teacher

    def is_visit(line: str) -> bool:
        return parse_course_and_teacher(line)[0] != ""

    return map_rows(
        read_table(spark, tables_dir, "visit_lines"),
        "line",
        mapping=parse_course_and_teacher,
        schema="course string, teacher string",
        test=is_visit,
        keep=["file_name", "line_no"],
    )


VISIT_ROWS_SQL = (
    f"WITH {VISITS_CTE} SELECT file_name, line_no, course, teacher FROM visit_rows"
)


def flatten_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count visits by a (course, teacher) struct key, then flatten the key into columns."""
    key = F.struct("course", "teacher").alias("key")
    parsed_visits = visits.parse_visits(read_table(spark, tables_dir, "visit_lines"))
    counts = parsed_visits.groupBy(key).agg(F.count("*").alias("visits"))
    return counts.select("key.*", "visits")


TEACHER_VISITS_SQL = f"WITH {VISITS_CTE} SELECT * FROM counts"


def custom_aggregate_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute visits and the peak day per (course, teacher) struct key with a Python aggregator."""

    # Accumulators are pickled for the shuffle, and ordinals are far cheaper to pickle than dates.
    def update(acc: dict, day: date | None) -> dict:
        ordinal = day and day.toordinal()
        acc[ordinal] = acc.get(ordinal, 0) + 1
        return acc

    def merge(acc: dict, other: dict) -> dict:
        for ordinal, count in other.items():
            acc[ordinal] = acc.get(ordinal, 0) + count
        return acc

    def finalize(acc: dict) -> tuple:
        peak_day = max(sorted(acc), key=acc.get)
        return (
            sum(acc.values()),
            len(acc),
            peak_day and date.fromordinal(peak_day),
            acc[peak_day],
        )

    schema = "visits bigint, n_days int, peak_day date, peak_visits bigint"
    visit_days = visits.parse_visits(
        read_table(spark, tables_dir, "visit_lines")
    ).select(
        F.struct("course", "teacher").alias("key"),
        F.col("landed_at").cast("date").alias("day"),
    )
    stats = combine_by_key(
        visit_days, ["key"], "day", Aggregator({}, update, merge, finalize, schema)
    )
    return stats.select("key.*", *stats.columns[1:])


BUSIEST_DAYS_SQL = f"""
WITH {VISITS_CTE}, daily AS (
    SELECT course, teacher, landed_at::DATE AS day, count(*) AS n FROM visit_rows GROUP BY ALL
)
SELECT course, teacher, sum(n)::BIGINT AS visits, count(*)::INT AS n_days,
       first(day ORDER BY n DESC, day) AS peak_day, max(n) AS peak_visits
FROM daily GROUP BY course, teacher
"""


def visit_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the parsed log by day, reload the latest day and return daily metrics."""
    source = get_table_path(tables_dir, "visit_lines")
    archive = new_work_path(spark, "visit-archive")
    archive_visits(spark, source, archive)
    latest_day = (
        read_archive(spark, archive).agg(F.max("landed_day").cast("string")).first()[0]
    )
    if latest_day is not None:
        archive_visits(spark, source, archive, day=latest_day)
    return visits.compute_daily_metrics(read_archive(spark, archive))


DAILY_METRICS_SQL = f"""
WITH {URL_FIELDS_CTE}
SELECT landed_at::DATE AS landed_day, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       count(*) FILTER (course <> '') AS visits,
       count(DISTINCT (course, teacher)) FILTER (course <> '') AS n_pages
FROM url_fields GROUP BY landed_day
"""


def cleaned_teacher_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count visits to each teacher's page after normalizing URL variants."""
    return visits.count_normalized_visits(read_table(spark, tables_dir, "visit_lines"))


CLEANED_TEACHER_VISITS_SQL = """
WITH addresses AS (
    SELECT line, translate(trim(regexp_extract(line, '^[^?#]*'), ' '),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM visit_lines
), cut AS (
    SELECT line,
           string_split(rtrim(regexp_replace(address, '^(https?://)?(www[.])?', ''), '/'), '/') AS f
    FROM addresses
)
SELECT string_split(f[1], '.')[1] AS course, f[-1] AS teacher, count(*) AS visits,
       count(DISTINCT line) AS spellings
FROM cut WHERE len(f) > 1 AND strpos(f[1], '.') > 1 AND strpos(f[-1], '.') = 0 GROUP BY ALL
"""


def top_teachers_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most visited teachers for each course."""
    return visits.get_top_teachers(_load_visit_counts(spark, tables_dir), 3)


TEACHER_RANKING_SQL = f"""
WITH {VISITS_CTE}
SELECT *, row_number() OVER (PARTITION BY course ORDER BY visits DESC, teacher) AS place FROM counts
"""

TOP_TEACHERS_PER_COURSE_SQL = f"""
SELECT course, place::INT AS place, teacher, visits FROM ({TEACHER_RANKING_SQL}) WHERE place <= 3
"""


def course_reports_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return the full teacher ranking, keeping each course within a single file."""
    source_path = get_table_path(tables_dir, "visit_lines")
    return save_course_reports(
        spark, source_path, new_work_path(spark, "course-reports")
    )


def course_ranking_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return the full teacher ranking, in evenly sized files regardless of course skew."""
    source_path = get_table_path(tables_dir, "visit_lines")
    return save_course_ranking(
        spark, source_path, new_work_path(spark, "course-ranking")
    )


def course_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each course's visit and teacher counts, share of site visits and top teacher share."""
    return visits.summarize_courses(_load_visit_counts(spark, tables_dir))


COURSE_SUMMARY_SQL = f"""
WITH {VISITS_CTE}
SELECT course, sum(visits)::BIGINT AS visits, count(*) AS teachers,
       sum(visits) / (SELECT count(*) FROM visit_rows) AS site_share,
       max(visits) / sum(visits) AS top_teacher_share
FROM counts GROUP BY course
"""


def teacher_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the month-over-month change in visits for each course and teacher."""
    return visits.compute_monthly_change(read_table(spark, tables_dir, "visit_lines"))


TEACHER_MONTHLY_CHANGE_SQL = f"""
WITH {VISITS_CTE}, monthly AS (
    SELECT course, teacher, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS n
    FROM visit_rows GROUP BY ALL
), month_before AS (
    SELECT course, teacher, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, n AS n_before
    FROM monthly
)
SELECT course, teacher, month_start, coalesce(n, 0) AS visits,
       coalesce(n_before, 0) AS previous_visits, visits - previous_visits AS difference
FROM monthly FULL JOIN month_before USING (course, teacher, month_start)
WHERE month_start <= (SELECT max(month_start) FROM monthly)
"""


def course_visit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a least-squares trend line to each course's daily visits and forecast the next day."""
    return visits.fit_visit_trend(read_table(spark, tables_dir, "visit_lines"))


COURSE_VISIT_TREND_SQL = f"""
WITH {VISITS_CTE}, span AS (
    SELECT min(landed_at::DATE) AS first_day, max(landed_at::DATE) - first_day + 1 AS days
    FROM visit_lines
), grid AS (
    SELECT course, unnest(range((SELECT days FROM span))) AS x
    FROM (SELECT DISTINCT course FROM counts)
), daily AS (
    SELECT course, landed_at::DATE - (SELECT first_day FROM span) AS x, count(*) AS y
    FROM visit_rows GROUP BY course, landed_at::DATE
), sums AS (
    SELECT course, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy
    FROM grid LEFT JOIN daily USING (course, x) GROUP BY course
), fit AS (
    SELECT *, nullif(n * sxx - sx * sx, 0) AS spread, n * sxy - sx * sy AS rise,
           sy * sxx - sx * sxy AS height
    FROM sums
)
SELECT course, coalesce(rise / spread, 0) AS slope, coalesce(height / spread, sy) AS intercept,
       coalesce((height + rise * n) / spread, sy) AS forecast
FROM fit
"""


def courses_sharing_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return course pairs that share teachers, with the Jaccard index of their teacher sets."""
    return course_links.compute_course_overlaps(
        _load_visit_counts(spark, tables_dir).drop("visits")
    )


_STAFF_OVERLAPS_SQL = """
staff AS (
    SELECT course, teacher, count(*) OVER (PARTITION BY course) AS teachers FROM counts
)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS shared_teachers,
       count(*) / (a.teachers + b.teachers - count(*)) AS overlap
FROM staff a JOIN staff b ON a.teacher = b.teacher AND a.course < b.course
GROUP BY a.course, b.course, a.teachers, b.teachers
"""

COURSES_SHARING_TEACHERS_SQL = f"WITH {VISITS_CTE}, {_STAFF_OVERLAPS_SQL}"


def cleaned_course_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute course overlaps from normalized URLs, excluding static assets such as icons."""
    course_teachers = cleaned_teacher_visits(spark, tables_dir).select(
        "course", "teacher"
    )
    return course_links.compute_course_overlaps(course_teachers)


CLEANED_COURSE_OVERLAPS_SQL = (
    f"WITH counts AS ({CLEANED_TEACHER_VISITS_SQL}), {_STAFF_OVERLAPS_SQL}"
)


def linked_course_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group courses into connected components, where a shared teacher links two courses."""
    return course_links.group_connected_courses(
        _load_visit_counts(spark, tables_dir).drop("visits")
    )


LINKED_COURSE_GROUPS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, links AS MATERIALIZED (
    SELECT DISTINCT a.course AS course, b.course AS linked
    FROM counts a JOIN counts b USING (teacher)
), reached AS (
    SELECT course AS origin, course FROM links GROUP BY course HAVING course = min(linked)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (course) WHERE origin < linked
), grouped AS (
    SELECT course, min(origin) AS group_course FROM reached GROUP BY course
), sizes AS (
    SELECT group_course, count(DISTINCT course) AS n_courses, count(DISTINCT teacher) AS n_teachers
    FROM grouped JOIN counts USING (course) GROUP BY group_course
)
SELECT course, group_course, n_courses, n_teachers FROM grouped JOIN sizes USING (group_course)
"""


def approx_busiest_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use one sketch to estimate which (course, teacher) pairs have at least 0.5% of all visits."""
    lines = read_table(spark, tables_dir, "visit_lines")
    return estimate_frequent_teachers(visits.parse_visits(lines), min_share=0.005)


def _load_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_counts(read_table(spark, tables_dir, "visit_lines"))
