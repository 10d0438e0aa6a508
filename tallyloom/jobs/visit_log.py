"""URL log jobs that count visits, write reports and update stored counts incrementally."""

from __future__ import annotations

from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import validate_output_paths, new_work_path
from tallyloom.operators.reuse import checkpoint
from tallyloom.plans.visits import (
    parse_visits,
    split_urls,
    rank_teachers,
    count_parsed_visits,
    visit_counts,
)
from tallyloom.session import get_parallelism
from tallyloom.sources.stored_tables import KeyedTable
from tallyloom.sources.tables import read_with_table_schema
from tallyloom.sources.text import read_lines, write_lines, write_tuples

_VISIT_COUNT_SCHEMA = (
    "course string, teacher string, visits bigint, "
    "first_landed timestamp_ntz, last_landed timestamp_ntz"
)
# Duplicates of a malformed line are written in chunks of this size, distributed across tasks.
_COPIES_PER_CHUNK = 65_536


def count_visits(
    spark: SparkSession, source: str, malformed: str | None = None, strict: bool = False
) -> DataFrame:
    """Count the lines of a text URL log by course and teacher.

    Malformed lines are not counted. They are saved unchanged to the new folder ``malformed``, by
    default one in the shared checkpoint folder; with ``strict`` they fail the job instead. The log
    is read once for both results.
    """
    malformed = malformed or new_work_path(spark, "malformed-lines")
    validate_output_paths(spark, malformed)
    is_malformed = F.col("course").isNull()
    malformed_line = F.when(is_malformed, F.col("line")).alias("line")
    counts = checkpoint(
        count_parsed_visits(split_urls(read_lines(spark, source)), malformed_line)
    )
    if strict and (malformed_row := counts.filter(is_malformed).first()):
        raise PySparkValueError(f"malformed URL line: {malformed_row.line}")
    write_lines(_explode_line_counts(counts.filter(is_malformed)), malformed)
    return counts.filter(~is_malformed).drop("line")


def save_course_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``(course,teacher,visits)`` lines, each course in one file, by visits descending.

    ``source`` is Parquet with the ``visit_lines`` schema. Each file has a single writer, so one
    task sorts all of a course's rows (one per teacher), spilling to disk if needed. The returned
    report includes each row's rank within its course as ``place``.
    """
    validate_output_paths(spark, output)
    counts = checkpoint(
        visit_counts(read_with_table_schema(spark, source, "visit_lines"))
    )
    by_course = counts.repartition("course")
    write_tuples(
        by_course.sortWithinPartitions("course", F.desc("visits"), "teacher"), output
    )
    return rank_teachers(counts)


def save_course_ranking(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the same lines as ``save_course_reports``, globally sorted into evenly sized files.

    Read the files in name order. A large course spans several files, so no single task has to sort
    or write all of it.
    """
    validate_output_paths(spark, output)
    counts = checkpoint(
        visit_counts(read_with_table_schema(spark, source, "visit_lines"))
    )
    write_tuples(counts.orderBy("course", F.desc("visits"), "teacher"), output)
    return rank_teachers(counts)


def visit_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of visit counts by course and teacher, with first and last ``landed_at``."""
    return KeyedTable(spark, path, _VISIT_COUNT_SCHEMA, _aggregate_visits)


def merge_visits(table: KeyedTable, batch_id: str, lines: DataFrame) -> bool:
    """Merge a batch of log lines into a visit count table. Return False if already merged."""
    counts = (
        parse_visits(lines)
        .groupBy("course", "teacher")
        .agg(
            F.count("*").alias("visits"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return table.merge(batch_id, counts)


def upsert_visit_counts(
    spark: SparkSession, source: str, table: str, batch_id: str
) -> DataFrame:
    """Upsert one Parquet batch of the URL log into the visit count table and return all counts."""
    counts = visit_count_table(spark, table)
    merge_visits(counts, batch_id, read_with_table_schema(spark, source, "visit_lines"))
    return counts.read()


def _explode_line_counts(line_counts: DataFrame) -> DataFrame:
    """Repeat each ``line`` by its count, splitting frequent lines across tasks to avoid skew."""
    chunk_starts = F.sequence(F.lit(0), F.col("visits") - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(
        F.col("visits") - F.col("start"), F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    return (
        line_counts.select("line", "visits", F.explode(chunk_starts).alias("start"))
        .repartition(get_parallelism(line_counts.sparkSession), "line", "start")
        .select("line", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select("line")
    )


def _aggregate_visits(counts: DataFrame) -> DataFrame:
    return counts.groupBy("course", "teacher").agg(
        F.sum("visits").alias("visits"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
