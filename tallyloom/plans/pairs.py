"""Comparisons of two keyed DataFrames, each with the columns ``pair_key`` and ``amount``.

The inputs are unioned and aggregated instead of joined, so a key with m left and n right rows costs
m + n rows of map-side work rather than m * n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_with_side_flag


def compute_join_totals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the inner join row count and exact sum of amount products for each shared key.

    The sum of all pairwise products of left and right amounts equals the product of the two sums.
    """
    is_left = F.col("is_left")

    def sum_amounts(condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition, F.col("amount").cast("decimal(18,0)")))
        )

    return (
        _union_pairs(left_df, right_df)
        .groupBy("pair_key")
        .agg(
            (F.count_if(is_left) * F.count_if(~is_left)).alias("joined_rows"),
            (sum_amounts(is_left) * sum_amounts(~is_left))
            .cast("decimal(38,0)")
            .alias("product_sum"),
        )
        .filter(F.col("joined_rows") > 0)
    )


def reconcile(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Match equal rows one-to-one and return each key's status and matched and unmatched counts."""
    is_left = F.col("is_left")
    amount_counts_df = (
        _union_pairs(left_df, right_df)
        .groupBy("pair_key", "amount")
        .agg(F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right"))
    )
    left_count = F.sum("left")
    right_count = F.sum("right")
    matched_count = F.sum(F.least("left", "right"))
    status = (
        F.when(right_count == 0, "left_only")
        .when(left_count == 0, "right_only")
        .when((left_count == matched_count) & (right_count == matched_count), "same")
        .otherwise("different")
    )
    return amount_counts_df.groupBy("pair_key").agg(
        status.alias("status"),
        matched_count.alias("matched"),
        (left_count - matched_count).alias("left_extra"),
        (right_count - matched_count).alias("right_extra"),
    )


def find_skewed_keys(
    left_df: DataFrame, right_df: DataFrame, min_share: float
) -> DataFrame:
    """Return the keys with at least ``min_share`` of the left, right or joined rows.

    Run this before a join or cogroup to estimate its cost. ``share`` is the largest of the key's
    three shares, and there are at most 3 / ``min_share`` such keys.
    """
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    metrics = {
        "left_rows": left_count,
        "right_rows": right_count,
        "joined_rows": left_count.cast("decimal(19,0)") * right_count,
    }
    key_counts_df = (
        _union_pairs(left_df, right_df)
        .groupBy("pair_key")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    totals = key_counts_df.agg(
        F.struct(*(F.sum(name).alias(name) for name in metrics))
    ).scalar()
    shares = (
        F.try_divide(F.col(name).cast("double"), f"totals.{name}") for name in metrics
    )
    return (
        key_counts_df.withColumn("totals", totals)
        .select(*key_counts_df.columns, F.greatest(*shares).alias("share"))
        .filter(F.col("share") >= min_share)
    )


def _union_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return union_with_side_flag(
        left_df.select("pair_key", "amount"), right_df.select("pair_key", "amount")
    )
