"""Null-safe joins and skew-aware per-key aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A single task easily handles a key with this many rows, so smaller keys are never salted.
HOT_KEY_ROWS = 50_000
# Maximum size of any broadcast list of hot keys. A key beyond this limit holds under 1/4096 of
# the rows and falls back to a regular shuffle, with the same result.
MAX_HOT_KEYS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Key columns appear once, before the others."""
    left_value_cols = [name for name in left.columns if name not in keys]
    right_value_cols = [name for name in right.columns if name not in keys]
    if duplicate_cols := sorted(set(left_value_cols) & set(right_value_cols)):
        raise ValueError(
            f"both sides have the columns {duplicate_cols}; rename them on one side"
        )

    aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality is equivalent for non-nullable keys and lets Spark reuse existing partitioning.
    join_conditions = [
        (
            F.equal_null(key, alias)
            if left.schema[key].nullable
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.select(*keys, *left_value_cols, *right_value_cols)


def with_key_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: str,
    hot_rows: int = HOT_KEY_ROWS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, like an unbounded window partitioned by ``keys``.

    A plain window would send all rows of a hot key to one task. Instead, hot-key aggregates are
    computed by a map-side combined ``groupBy`` and broadcast, while the rows are salted by
    ``spread_by``, a column that varies within a key. ``df`` is read twice, so it should be
    materialized or aggregated.

    If the hot keys are cheaper to get elsewhere, pass them as ``known``: a materialized DataFrame
    of at most ``MAX_HOT_KEYS`` distinct keys with their aggregates. Hot-key detection is then
    skipped, and the rows of those keys are not shuffled.
    """
    if known is not None:
        return _with_precomputed_aggregate(df, keys, aggregates, known)
    hot_keys = (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            F.struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
                "_hot"
            ),
        )
        .filter(F.col("_rows") > hot_rows)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    is_hot = F.col("_rows").isNotNull()
    salted_window = Window.partitionBy(*keys, F.when(is_hot, F.hash(spread_by)))
    return null_safe_join(df, F.broadcast(hot_keys), keys, "left").select(
        *df.columns,
        *(
            F.when(is_hot, F.col("_hot")[name])
            .otherwise(agg.over(salted_window))
            .alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _with_precomputed_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    known: DataFrame,
) -> DataFrame:
    """Look up the ``aggregates`` of the ``known`` keys, and shuffle only the remaining rows."""
    # Spark pushes semi and anti joins below a groupBy in ``df``, so each group is shuffled once.
    hot_keys = F.broadcast(known.select(*keys))
    hot_df, remaining_df = (
        null_safe_join(df, hot_keys, keys, how) for how in ("semi", "anti")
    )
    key_window = Window.partitionBy(*keys)
    window_aggs = {name: agg.over(key_window) for name, agg in aggregates.items()}
    return (
        null_safe_join(hot_df, F.broadcast(known), keys, "inner")
        .unionByName(remaining_df.withColumns(window_aggs))
        .select(*df.columns, *aggregates)
    )
