"""Streaming jobs that filter or enrich rows and append them with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom import folders
from tallyloom.operators.joins import BROADCAST_BYTES, fits_in_bytes, join_on_key
from tallyloom.operators.keys import null_safe_join
from tallyloom.plans.lines import SHORT_LINE_CHARS, filter_long_lines
from tallyloom.session import get_parallelism
from tallyloom.sources.stored_tables import AppendOnlyTable
from tallyloom.sources.text import write_lines
from tallyloom.streaming.runs import BATCHES_TO_RETAIN, StreamJob, start_foreach_batch


def keep_long_lines(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    longer_than: int = SHORT_LINE_CHARS,
) -> StreamJob:
    """Append a stream's long lines as text to the ``lines`` subdirectory of ``folder``.

    Each micro-batch is written to a hidden staging directory and then renamed using its batch ID,
    so readers never see partial output and a committed batch is skipped if replayed on restart.
    """
    spark = lines.sparkSession
    output_dir = f"{folder}/lines"
    folders.make_folder(spark, output_dir)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        batch_dir = f"{output_dir}/batch-{batch_id:0>12}"
        if not folders.exists(spark, batch_dir):
            staging_dir = f"{output_dir}/{folders.unique_name('_draft')}"
            write_lines(batch_df, staging_dir)
            folders.rename(spark, staging_dir, batch_dir)

    query = start_foreach_batch(
        filter_long_lines(lines, longer_than).select("line"),
        process_batch,
        folder,
        every,
    )
    return StreamJob(
        query,
        lambda: spark.read.text(output_dir, recursiveFileLookup=True).toDF("line"),
    )


def start_lookup_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    folder: str,
    every: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> StreamJob:
    """Start a stream-static left join with ``lookup_df`` and append the joined rows.

    The lookup's size is checked once, and it is broadcast if it fits in ``broadcast_bytes``. A
    larger lookup is partitioned and sorted by key once. Each micro-batch then semi-joins it with
    the batch's distinct keys and joins the matching rows using ``join_on_key`` to split hot keys.
    """
    spark = stream_df.sparkSession
    schema = null_safe_join(stream_df, lookup_df, join_keys, "left").schema
    output_table = AppendOnlyTable(
        spark, f"{folder}/rows", schema.toDDL(), remember=BATCHES_TO_RETAIN
    )
    cached_df = (
        None
        if fits_in_bytes(lookup_df, broadcast_bytes)
        else persist_sorted_lookup(lookup_df, join_keys)
    )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        if cached_df is None:
            joined_df = null_safe_join(
                batch_df, F.broadcast(lookup_df), join_keys, "left"
            )
        else:
            joined_df = join_on_key(
                batch_df,
                filter_by_batch_keys(cached_df, batch_df, join_keys),
                join_keys,
                "left",
            )
        output_table.append(batch_id, joined_df)

    return StreamJob(
        start_foreach_batch(stream_df, process_batch, folder, every),
        output_table.read,
        cached_df,
    )


def persist_sorted_lookup(lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Persist ``lookup_df`` on executor disks, sorted by key. Spark recomputes lost partitions."""
    keyed_df = lookup_df.withColumn("_key", F.struct(*join_keys))
    partitioned_df = keyed_df.repartition(
        get_parallelism(lookup_df.sparkSession), "_key"
    )
    cached_df = partitioned_df.sortWithinPartitions("_key").persist(
        StorageLevel.DISK_ONLY
    )
    # Spark only uses the cache's partitioning and sort order once it has been materialized.
    cached_df.count()
    return cached_df


def filter_by_batch_keys(
    cached_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter a persisted lookup to the keys in ``batch_df``. The struct key makes it null-safe."""
    batch_keys = batch_df.select(F.struct(*join_keys).alias("_key")).distinct()
    return cached_df.join(batch_keys.hint("merge"), "_key", "left_semi").drop("_key")
