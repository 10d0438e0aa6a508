"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom import folders
from tallyloom.sources.tables import SCHEMAS, get_table_path

DEFAULT_LANDED_AT = datetime(2024, 3, 1, 2, 0)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(tables_dir: Path, **rows: list[tuple]) -> str:
    """Write all tables to ``tables_dir``; tables omitted from ``rows`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            Path(get_table_path(str(tables_dir), table_name)),
            table_name,
            rows.get(table_name, []),
        )
    return str(tables_dir)


def make_log_rows(
    lines: list[str], file_name: str = "a.log", landed: datetime = DEFAULT_LANDED_AT
) -> list[tuple]:
    """Build the rows for a single log file, with line numbers starting at 1."""
    return [
        (file_name, line_number, landed, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, converting arrays and structs to tuples too."""
    return to_multiset(df.collect())


def to_multiset(rows) -> Counter:
    """Return a multiset of rows, converting nested lists and dicts to hashable tuples."""
    return Counter(map(_to_hashable, rows))


def read_part_files(directory) -> list[list[str]]:
    """Return the lines of each text part file in a directory, ordered by file name."""
    parts = sorted(Path(str(directory).removeprefix("file:")).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def read_sorted_lines(directory) -> list[str]:
    """Return the sorted lines from all text part files in a directory."""
    return sorted(line for lines in read_part_files(directory) for line in lines)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_max_partition_fraction(df: DataFrame, where: Column | None = None) -> float:
    """Return the largest fraction of rows (matching ``where``, if given) in any one partition."""
    predicate = F.lit(True) if where is None else where
    tagged_df = df.withColumns({"_task": F.spark_partition_id(), "_picked": predicate})
    with settings(df.sparkSession, NO_COALESCE_CONF):
        partition_sizes = Counter(
            row["_task"] for row in tagged_df.toArrow().to_pylist() if row["_picked"]
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Inject a failure into the n-th table commit, after its rows have been written."""
    original_publish = folders.publish_small_file
    commit_counter = count(1)

    def publish_or_fail(*args) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped by the test")
        original_publish(*args)

    with patch.object(folders, "publish_small_file", publish_or_fail):
        yield


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, within a float tolerance."""
    expected = run_sql(sql, tables_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()

    actual_rows, expected_rows = (
        sorted(map(_to_hashable, table.to_pylist()), key=_non_float_sort_key)
        for table in (df.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
