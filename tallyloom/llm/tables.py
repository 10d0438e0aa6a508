"""Corpus tables, stored under one directory as Parquet files or directories named ``<table>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic, for a subset of the documents
- ``embeddings``: vec_id, embedding
- ``pages``: page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import is_file, get_size_bytes
from tallyloom.sources.tables import get_table_path

# A file of up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 1024 * 1024


def read_corpus(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``table``, repartitioning a single small file because text processing is CPU-heavy."""
    path = get_table_path(tables_dir, table)
    df = spark.read.parquet(path)
    if (
        is_file(spark, path)
        and 2 * _MIN_TASK_BYTES <= get_size_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            get_size_bytes(spark, path) // _MIN_TASK_BYTES,
        )
        return df.repartition(num_partitions)
    return df
