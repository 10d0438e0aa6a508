"""Persistent inverted index that maps each word to the files containing it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import folders
from tallyloom.operators.keys import HOT_KEY_ROWS
from tallyloom.operators.layout import get_partition_count
from tallyloom.plans.words import rank_files_bm25, build_postings
from tallyloom.session import get_parallelism
from tallyloom.sources.tables import read_with_table_schema

_POSTINGS_SCHEMA = "word string, file_name string, n bigint, first_line bigint"
_BUCKET_COUNT_FILE = "_buckets"


def build_index(
    spark: SparkSession, source: str, index: str, bucketed: bool = False
) -> DataFrame:
    """Write and return a new inverted index of Parquet ``word_lines``, one row per word and file.

    The table is sorted by word and file. A word that occurs in every file therefore spans many
    part files, and a lookup skips the part files that do not contain its word.

    A ``bucketed`` table has the same rows, but hashes each word to a single sorted bucket. This
    suits queries that collect each word's files anyway: grouping by word needs no shuffle, and a
    lookup reads one bucket. The session needs permission to create catalog tables. If there are so
    many files that one word could skew its bucket, the job falls back to the sorted layout.
    """
    folders.validate_output_paths(spark, index)
    lines = read_with_table_schema(spark, source, "word_lines")
    if bucketed and (buckets := _bucket_count(lines)):
        _write_buckets(build_postings(lines), index, buckets)
    else:
        build_postings(lines).orderBy("word", "file_name").write.parquet(index)
    return _read_index(spark, index)


def files_with_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """Return the indexed files containing ``word``, with its count and first line in each."""
    return _read_index(spark, index).filter(F.col("word") == word)


def search_files(
    spark: SparkSession, source: str, search: str, results: int = 10
) -> DataFrame:
    """Rank the files in Parquet ``word_lines`` by BM25 score for a query of one or more words."""
    return rank_files_bm25(
        read_with_table_schema(spark, source, "word_lines"), [search], results
    )


def _bucket_count(lines: DataFrame) -> int | None:
    """Return the bucket count for ``lines``, or None if a word in every file would be a hot key."""
    buckets = max(get_parallelism(lines.sparkSession), get_partition_count(lines))
    num_rows, num_files = lines.agg(
        F.count("*"), F.approx_count_distinct("file_name")
    ).first()
    return buckets if num_files <= max(HOT_KEY_ROWS, num_rows / buckets) else None


def _write_buckets(postings: DataFrame, index: str, buckets: int) -> None:
    spark = postings.sparkSession
    with _bucketed_table(spark, index, buckets) as table:
        # Partitioning and bucketing use the same hash, so each task writes exactly one file.
        postings.repartition(buckets, "word").write.insertInto(table)
    if folders.list_names(spark, index):
        folders.publish_small_file(spark, f"{index}/{_BUCKET_COUNT_FILE}", str(buckets))
    else:
        # Empty buckets produce no files, but other readers need one to infer the schema.
        postings.limit(0).write.mode("append").parquet(index)


def _read_index(spark: SparkSession, index: str) -> DataFrame:
    count_file = f"{index}/{_BUCKET_COUNT_FILE}"
    if not folders.exists(spark, count_file):
        return spark.read.schema(_POSTINGS_SCHEMA).parquet(index)
    with _bucketed_table(
        spark, index, int(folders.read_small_file(spark, count_file))
    ) as table:
        return spark.table(table)


@contextmanager
def _bucketed_table(spark: SparkSession, index: str, buckets: int) -> Iterator[str]:
    """Temporarily register the index in the catalog, Spark's only source of bucketing metadata.

    The table is external, so its files and any DataFrames reading them stay valid once it is
    dropped.
    """
    table = f"word_index_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} ({_POSTINGS_SCHEMA}) USING parquet LOCATION :index "
        f"CLUSTERED BY (word) SORTED BY (word, file_name) INTO {buckets} BUCKETS",
        args={"index": folders.qualify_path(spark, index)},
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
