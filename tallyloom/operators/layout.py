"""Helpers for inspecting and adjusting DataFrame partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions. For a scan this reads no data."""
    return df.rdd.getNumPartitions()


def ensure_min_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition a scan to ``min_partitions`` if it has fewer. Large scans are never shuffled."""
    return (
        df.repartition(min_partitions)
        if get_partition_count(df) < min_partitions
        else df
    )
