"""SparkSession setup and parallelism helpers for the operators."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIN_TASK_ROWS = 10_000

_MAX_TASK_ROWS = 20_000_000


def get_job_session(app_name: str) -> SparkSession:
    """Return the session for a CLI job. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every column makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage, at least the cluster's default parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_TASK_ROWS
) -> int:
    """Return a task count for ``n_rows``, targeting full parallelism within per-task row limits."""
    return max(
        1,
        min(get_parallelism(spark), n_rows // min_rows),
        math.ceil(n_rows / _MAX_TASK_ROWS),
    )
