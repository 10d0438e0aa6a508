"""Archive of the parsed URL log, partitioned by ingestion date.

Each load is a numbered directory with one partition per day. Readers take each day from the latest
load that contains it, so reloading a day replaces it atomically without overwriting any files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import list_names, rename, unique_name
from tallyloom.plans.visits import split_urls
from tallyloom.sources.tables import LOG_LINES_SCHEMA, read_with_table_schema

_ARCHIVE_SCHEMA = (
    f"{LOG_LINES_SCHEMA}, course string, teacher string, load int, landed_day date"
)


def archive_visits(
    spark: SparkSession, source: str, archive: str, day: str | None = None
) -> None:
    """Load Parquet ``visit_lines`` into the archive, optionally for one ``day`` (yyyy-MM-dd) only.

    Lines that are not visits are also archived, with a null course and teacher.
    """
    lines = read_with_table_schema(spark, source, "visit_lines")
    dated = lines.withColumn("landed_day", F.col("landed_at").cast("date"))
    filtered = (
        dated
        if day is None
        else dated.filter(F.col("landed_day") == F.lit(day).cast("date"))
    )
    visit_cols = {
        name: F.when(F.col("course") != "", F.col(name))
        for name in ("course", "teacher")
    }

    staging_path = f"{archive}/{unique_name('_draft')}"
    # Rebalance so that small partitions get a single file and large ones are split.
    parsed = (
        split_urls(filtered).withColumns(visit_cols).hint("rebalance", "landed_day")
    )
    parsed.write.partitionBy("landed_day").parquet(staging_path)
    last_load = max(
        (int(name.partition("=")[2]) for name in list_names(spark, archive)), default=0
    )
    rename(spark, staging_path, f"{archive}/load={last_load + 1:09d}")


def read_archive(
    spark: SparkSession, archive: str, day: str | None = None
) -> DataFrame:
    """Read the archived lines, scanning only the partition for ``day`` if one is given."""
    latest_paths = {
        name.partition("=")[2]: f"{archive}/{load}/{name}"
        for load in list_names(spark, archive)
        for name in list_names(spark, f"{archive}/{load}")
    }
    paths = [
        path
        for partition_day, path in latest_paths.items()
        if day in (None, partition_day)
    ]
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .option("basePath", archive)
        .parquet(*paths)
        .drop("load")
    )
