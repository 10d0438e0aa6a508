"""Transformations on 32-bit integers in the column ``num``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.local_lists import from_list


def scale_numbers(numbers_df: DataFrame, factor: int) -> DataFrame:
    """Replace ``num`` with ``scaled``, its exact 64-bit product with ``factor``."""
    return numbers_df.withColumn("scaled", F.col("num").cast("bigint") * factor).drop(
        "num"
    )


def lookup_value_counts(
    numbers_df: DataFrame, values: Sequence[int], slices: int | None = None
) -> DataFrame:
    """Parallelize ``values`` into slices and add ``n``, each value's row count in ``numbers_df``.

    The values are pushed down to the scan as a filter, so only their counts are shuffled.
    """
    lookup_df = from_list(numbers_df.sparkSession, values, "num int", slices)
    counts_df = (
        numbers_df.filter(F.col("num").isin(list(values))).groupBy("num").count()
    )
    # Safe to broadcast: at most one row per lookup value.
    joined_df = lookup_df.join(F.broadcast(counts_df), "num", "left")
    return joined_df.select(*lookup_df.columns, F.zeroifnull("count").alias("n"))
