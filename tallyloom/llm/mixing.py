"""Resample corpus sources to target weights, using only built-in functions and no document sort.

Each source is repeated in full as many times as its target allows. The remainder is sampled from
the documents whose hash is below a threshold. That threshold is derived from a histogram of sizes
by hash bucket, refining only the bucket that contains the target. A document's hash does not
depend on the budget, so the mix for a smaller budget is a subset of the mix for a larger one.

Only histograms are shuffled, after map-side aggregation, so sources can be arbitrarily large. If
there are too many sources to broadcast, a shuffle join is used and the large sources are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.llm.frames import (
    Save,
    saved,
    scratch_tables,
    unique_column_name,
    with_lookup_struct,
    with_struct_fields,
)
from tallyloom.operators.keys import null_safe_join
from tallyloom.operators.ordering import with_row_index

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    weight = F.coalesce(
        *(
            F.when(F.equal_null("source", F.lit(name)), value)
            for name, value in weights.items()
        ),
        F.lit(default_weight),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, [F.col("source").isNull(), "source"])
        weight_index = (F.col("place") % len(weights)).cast("int")
        return indexed.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for copies per document. ``table`` has one row per source and share."""

    table: DataFrame
    source: str
    ticket: Column

    def with_copies(self, docs: DataFrame, share: float) -> DataFrame:
        """Add each document's ``copies``, and its source's ``source_size`` and ``target``."""
        joined, quota_col = self._with_quota(docs, share)
        return with_struct_fields(joined, F.col(quota_col)).drop(quota_col)

    def mixed(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the planned number of copies of each row of ``docs``, unchanged."""
        joined, quota_col = self._with_quota(docs, share)
        repeats = F.array_repeat(F.lit(0), F.col(quota_col)["copies"])
        return joined.withColumn(quota_col, F.explode(repeats)).drop(quota_col)

    def _with_quota(self, docs: DataFrame, share: float) -> tuple[DataFrame, str]:
        quota_col = unique_column_name(docs, "_quota")
        plans = self.table.filter(F.col("share") == share)
        if plans.isEmpty() and not self.table.isEmpty():
            raise ValueError(f"the mix was not planned for the share {share}")
        plan = F.col(quota_col)
        copies = F.zeroifnull(
            plan["passes"] + (self.ticket < plan["threshold"]).cast("int")
        )
        quota = F.struct(
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            copies.cast("int").alias("copies"),
        )
        return (
            with_lookup_struct(
                docs, self.source, plans, "source", quota_col
            ).withColumn(quota_col, quota),
            quota_col,
        )


def plan_mix(
    docs: DataFrame,
    size: ColumnOrName,
    weight_fn: Weights,
    shares: Sequence[float],
    max_repeats: int = 1,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per budget in ``shares``, each given as a multiple of the total ``size``.

    The budget is split across sources by the weights from ``weight_fn``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. Each source's
    sample is within half a document of its target and does not depend on partitioning.

    Null is treated as a regular source. A null or negative size or weight counts as 0. Rows with
    the same ``key_col``, including null, get the same number of copies and act as one document.
    """
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col(key_col)), 64 - _HASH_BITS
    )
    clamped_size = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    with scratch_tables(docs.sparkSession) as save:
        doc_sizes = save(
            docs.select(source_col, sample_hash, clamped_size).toDF(
                "source", "ticket", "size"
            ),
            "sizes",
        )
        totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        sources = save(weight_fn(totals).withColumn("weight", weight), "sources")

        target_size = F.round("target").cast("bigint")
        pass_size = F.greatest("source_size", F.lit(1))
        targets_by_share = (
            _with_target_sizes(sources, share, max_repeats)
            for share in sorted(set(shares))
        )
        targets = reduce(DataFrame.union, targets_by_share).withColumns(
            {
                "passes": F.call_function("div", target_size, pass_size),
                "rest": target_size % pass_size,
            }
        )
        thresholds = _compute_sampling_thresholds(doc_sizes, targets, save)
        table = null_safe_join(targets, thresholds, ["source", "share"], "left")
        return MixPlan(
            saved(table.fillna({"threshold": 0}).drop("rest"), "mix"),
            source_col,
            sample_hash,
        )


def _with_target_sizes(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add targets by water-filling: scale up uncapped sources until the budget is allocated."""
    weight = F.col("weight")
    max_size = F.col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        remaining_budget = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, max_size))
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = F.least(weight * scale, max_size)
            return sources.withColumns({"share": F.lit(float(share)), "target": target})
        scale = next_scale


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, save: Save
) -> DataFrame:
    """Return (source, share, threshold): the hash cutoff whose sample size is nearest ``rest``."""
    pending = targets.filter("rest > 0").selectExpr(
        "source", "share", "rest", "0 AS bucket"
    )
    non_empty_docs = doc_sizes.filter("size > 0")
    remainder = F.col("rest")
    bucket_size = F.col("mass")
    cumulative_window = Window.partitionBy("source", "share").orderBy("bucket")
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            with_lookup_struct(
                non_empty_docs, "source", pending, "source", "search", "inner"
            )
            .select("ticket", "size", "search.*")
            .filter(F.shiftright("ticket", shift + _BUCKET_BITS) == F.col("bucket"))
            .groupBy(
                "source", "share", "rest", F.shiftright("ticket", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("mass"),
                F.min("ticket").alias("first"),
                (F.min("ticket") == F.max("ticket")).alias("is_single"),
            )
        )
        boundaries = save(
            histogram.withColumn(
                "rest",
                remainder - (F.sum(bucket_size).over(cumulative_window) - bucket_size),
            )
            .filter((remainder >= 0) & (remainder < bucket_size))
            .withColumn(
                "threshold", F.col("first") + (2 * remainder >= bucket_size).cast("int")
            ),
            "boundaries",
        )
        thresholds.append(
            boundaries.filter("is_single").select("source", "share", "threshold")
        )
        pending = boundaries.filter(~F.col("is_single")).select(*pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, thresholds)
