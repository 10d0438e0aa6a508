"""Input tables, stored as Parquet files or directories at ``<tables_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, line string"
)

SCHEMAS = {
    "visit_lines": LOG_LINES_SCHEMA,
    "user_day_lines": LOG_LINES_SCHEMA,
    "word_lines": "file_name string, line_no bigint, line string",
    "token_list": "word string",
    "number_list": "pos bigint, num int",
    "other_numbers": "num int",
    "left_pairs": "pos bigint, pair_key string, amount int",
    "right_pairs": "pair_key string, amount int",
}


def get_table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``tables_dir``."""
    return f"{tables_dir}/{table_name}.parquet"


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet at ``path`` with the schema of ``table_name``, avoiding an inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``tables_dir``."""
    return read_with_table_schema(
        spark, get_table_path(tables_dir, table_name), table_name
    )
