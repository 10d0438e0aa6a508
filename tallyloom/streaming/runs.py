"""File stream readers and helpers for running restartable streaming jobs.

Each job stores its checkpoint and result tables under a single ``folder``. On restart, Spark
replays the last unfinished micro-batch, and tables that already committed it skip it. The tables
are the only state, so no watermark is needed and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyloom.folders import is_file
from tallyloom.session import get_parallelism
from tallyloom.sources.stored_tables import KeyedTable
from tallyloom.sources.tables import SCHEMAS

# Only the latest micro-batch of a stream is ever replayed.
BATCHES_TO_RETAIN = 1

_BATCH_BYTES_PER_TASK = 512 * 1024 * 1024


@dataclass(frozen=True)
class StreamJob:
    """Handle for a started streaming ``query``; ``result()`` reads the output committed so far.

    ``kept`` is an optional DataFrame that stays persisted on the executors until the job finishes.
    """

    query: StreamingQuery
    result: Callable[[], DataFrame]
    kept: DataFrame | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the stored result."""
        try:
            self.query.awaitTermination()
        finally:
            if self.kept is not None:
                self.kept.unpersist()
        return self.result()


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the schema of ``table_name``."""
    if is_file(spark, path):
        # File streams require a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        _make_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a directory or glob pattern as one ``line`` per row."""
    return (
        _make_stream_reader(spark, files_per_batch)
        .text(path)
        .select(F.col("value").alias("line"))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[str, DataFrame], object],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_id, df)`` and checkpoints under ``folder``.

    If ``every`` gives a trigger interval such as ``"1 minute"``, the query keeps polling for new
    files. Otherwise it processes all available files and terminates.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(str(batch_id), df)
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def get_count_table(
    spark: SparkSession, folder: str, key_schema: str, count_col: str
) -> KeyedTable:
    """Return a job's table that sums ``count_col`` by the columns in the DDL ``key_schema``."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop(count_col).columns).agg(
            F.sum(count_col).alias(count_col)
        )

    schema = f"{key_schema}, {count_col} bigint"
    return KeyedTable(spark, f"{folder}/counts", schema, sum_counts, BATCHES_TO_RETAIN)


def _make_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    )
