"""An idempotent partition sink that can be retried without duplicating rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.folders import make_folder, qualify_path, validate_output_paths
from tallyloom.operators.custom import Sink, to_batches


def make_partition_file_sink(
    spark: SparkSession, output_dir: str, schema: StructType
) -> Sink:
    """Create ``output_dir`` and return a sink that writes one Parquet file per partition to it.

    Each task attempt writes a unique hidden file and renames it by partition index on completion.
    Failed attempts are never visible to readers, and retries overwrite the same target file.
    Workers open the directory with Arrow's default settings for its URI scheme. For custom
    credentials, or a scheme that only Hadoop supports, use :func:`make_arrow_file_sink`.
    """
    validate_output_paths(spark, output_dir)
    make_folder(spark, output_dir)
    # Workers access the directory through Arrow, which uses s3:// instead of Hadoop's s3a://.
    uri = quote(qualify_path(spark, output_dir), safe="/:@").replace(
        "s3a://", "s3://", 1
    )
    return lambda index, rows: make_arrow_file_sink(*FileSystem.from_uri(uri), schema)(
        index, rows
    )


def make_arrow_file_sink(
    file_system: FileSystem, output_dir: str, schema: StructType
) -> Sink:
    """Return a partition file sink for an existing ``output_dir`` on an Arrow file system."""
    arrow_schema = to_arrow_schema(schema)

    def write_partition(index: int, rows: Iterator[tuple]) -> None:
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        with pq.ParquetWriter(
            temp_path, arrow_schema, filesystem=file_system
        ) as writer:
            for batch in to_batches(rows, arrow_schema):
                writer.write_batch(batch)
        file_system.move(temp_path, f"{output_dir}/part-{index:06d}.parquet")

    return write_partition
