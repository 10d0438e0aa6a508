"""Streaming word and visit counts. ``lines`` is a streaming DataFrame with a ``line`` column.

Each micro-batch is pre-aggregated map-side and then merged into the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.visits import (
    get_malformed_urls,
    parse_visits,
    split_urls,
    count_parsed_visits,
)
from tallyloom.plans.words import count_words, explode_tokens
from tallyloom.sources.stored_tables import AppendOnlyTable
from tallyloom.sources.tables import LOG_LINES_SCHEMA
from tallyloom.streaming.runs import (
    BATCHES_TO_RETAIN,
    StreamJob,
    get_count_table,
    start_foreach_batch,
)


def keep_word_counts(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain a running count ``n`` for each token."""
    count_table = get_count_table(lines.sparkSession, folder, "word string", "n")

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        count_table.merge(batch_id, count_words(explode_tokens(batch_df)))

    return StreamJob(
        start_foreach_batch(lines.select("line"), process_batch, folder, every),
        count_table.read,
    )


def keep_teacher_visits(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain visit counts per course and teacher, and quarantine malformed lines."""
    quarantine_table = get_quarantine_table(lines.sparkSession, folder)
    count_table = get_count_table(
        lines.sparkSession, folder, "course string, teacher string", "visits"
    )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        quarantine_table.append(batch_id, get_malformed_urls(batch_df))
        valid_df = split_urls(batch_df).filter(F.col("course").isNotNull())
        count_table.merge(batch_id, count_parsed_visits(valid_df))

    return StreamJob(
        start_foreach_batch(lines, process_batch, folder, every), count_table.read
    )


def get_quarantine_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of lines rejected by :func:`keep_teacher_visits`, with source if known."""
    return AppendOnlyTable(
        spark, f"{folder}/malformed", LOG_LINES_SCHEMA, remember=BATCHES_TO_RETAIN
    )


def keep_daily_visits(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain visit counts per course and ``landed_at`` date; late rows update their own date."""
    count_table = get_count_table(
        lines.sparkSession, folder, "course string, landed_day date", "visits"
    )
    landed_day = F.col("landed_at").cast("date").alias("landed_day")
    visits = parse_visits(lines).select("course", landed_day)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        counts = batch_df.groupBy("course", "landed_day").agg(
            F.count("*").alias("visits")
        )
        count_table.merge(batch_id, counts)

    return StreamJob(
        start_foreach_batch(visits, process_batch, folder, every), count_table.read
    )
