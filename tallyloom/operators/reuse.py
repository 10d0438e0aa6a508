"""Caching and checkpointing helpers for reusing a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import OutputPathTracker, checkpoint_root

IN_MEMORY = StorageLevel.MEMORY_AND_DISK_DESER


@contextmanager
def kept(df: DataFrame, level: StorageLevel = IN_MEMORY) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context, with a blocking unpersist on exit.

    By default the rows are cached in memory and spill to disk if they do not fit. Lineage is
    preserved, so Spark recomputes the partitions of a lost executor.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def checkpoint(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to durable storage and return a DataFrame that reads it back.

    The rows are written to the session's shared checkpoint directory, or as Parquet to a new
    ``path``. Either way they survive executor loss, and the input is not read again.
    """
    spark = df.sparkSession
    if path is None:
        checkpoint_root(spark)
        return df.checkpoint()
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def make_rolling_checkpoint(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``checkpoint`` function for loops that deletes the previous one after each write.

    Iterations are written as tables, so size statistics are accurate and do not multiply with
    each join.
    """
    root = checkpoint_root(spark)
    path_tracker = OutputPathTracker(spark, root)

    def save_checkpoint(df: DataFrame) -> DataFrame:
        name = path_tracker.new_name(label)
        checkpointed_df = checkpoint(df, f"{root}/{name}")
        path_tracker.remove_all_but({name})
        return checkpointed_df

    return save_checkpoint
