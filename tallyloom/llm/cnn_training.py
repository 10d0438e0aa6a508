"""Distributed training of the character CNN, using parameter averaging across shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.char_cnn import (
    CharCnn,
    Snippet,
    stack_windows,
    steps_per_epoch,
    train_cnn,
)
from tallyloom.llm.frames import scratch_tables
from tallyloom.llm.workers import as_list, sliced_udf

SHARD_WINDOWS = 10_000

_INITIAL_STEPS = 600
_MIN_EPOCH_STEPS = 200
# The initial learning rate of each epoch, as a fraction of the base rate.
_LEARNING_RATE_FACTORS = (0.6, 0.4, 0.2)
# Weights are summed in fixed point with this unit, so the sum does not depend on shard order.
_WEIGHT_UNIT = 2.0**-24


def fit_cnn(
    findings: DataFrame,
    shared_examples: Sequence[tuple[Snippet, bool]],
    windows_per_shard: int = SHARD_WINDOWS,
) -> CharCnn:
    """Train a model on every row of ``findings`` (before, value, after, is_secret).

    Input windows are hash-partitioned into shards of about ``windows_per_shard``. Each epoch trains
    one model replica per shard and averages the replicas. The small set of ``shared_examples``
    trains the initial model and is added to every shard to prevent catastrophic forgetting on a
    large corpus. The result is independent of row order and partitioning.
    """

    def extract_windows(*columns: pa.Array) -> list[list[bytes]]:
        return [snippet.windows() for snippet in as_snippets(*columns)]

    labels = np.array([is_secret for _, is_secret in shared_examples], bool)
    model = train_cnn(
        [snippet for snippet, _ in shared_examples], labels, _INITIAL_STEPS
    )
    shared_windows = [
        (window, is_secret)
        for snippet, is_secret in shared_examples
        for window in snippet.windows()
    ]
    exploded_df = findings.select(
        F.xxhash64(*Snippet._fields).alias("finding"),
        sliced_udf(extract_windows, "array<binary>")("value", "before", "after").alias(
            "windows"
        ),
        "is_secret",
    ).select("finding", F.posexplode("windows").alias("place", "window"), "is_secret")
    with scratch_tables(findings.sparkSession) as save:
        windows_df = save(exploded_df, "secret-windows")
        if num_shards := math.ceil(windows_df.count() / windows_per_shard):
            # Hashing on content would send all identical windows of a long value to one shard.
            shard_id = F.pmod(F.xxhash64("finding", "place"), F.lit(num_shards))
            sharded_df = windows_df.select(
                shard_id.alias("shard"), "window", "is_secret"
            )
            # Shards are small but compute-heavy, so Spark must not coalesce them by size.
            sharded_df = sharded_df.repartition(num_shards, "shard")
            for epoch in range(len(_LEARNING_RATE_FACTORS)):
                model = _train_epoch(model, sharded_df, shared_windows, epoch)
    return model


def as_snippets(
    values: pa.Array, prefixes: pa.Array, suffixes: pa.Array
) -> list[Snippet]:
    """Build snippets from three columns. The value comes first because only it can be long."""
    return list(map(Snippet, as_list(prefixes), as_list(values), as_list(suffixes)))


def _train_epoch(
    model: CharCnn,
    sharded_df: DataFrame,
    shared_windows: list[tuple[bytes, bool]],
    epoch: int,
) -> CharCnn:
    """Train one replica of ``model`` per shard and return a model with their averaged weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_windows = zip(shard["window"].to_pylist(), shard["is_secret"].to_pylist())
        windows, labels = zip(*sorted(local_windows), *shared_windows)
        labels = np.array(labels)
        steps = max(steps_per_epoch(labels), _MIN_EPOCH_STEPS)
        rng = np.random.default_rng([epoch, shard["shard"][0].as_py()])
        weights = model.trained(
            stack_windows(windows), labels, steps, rng, _LEARNING_RATE_FACTORS[epoch]
        ).weights()
        fixed_point_weights = np.rint(weights / _WEIGHT_UNIT).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(fixed_point_weights)), "units": fixed_point_weights}
        )

    weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place bigint, units bigint"
    )
    means = (
        weights_df.groupBy("place")
        .agg(F.sum("units") / F.count("*") * _WEIGHT_UNIT)
        .collect()
    )
    return model.with_weights(np.array([mean for _, mean in sorted(means)]))
