"""Create DataFrames from Python lists."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from local tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def from_list(
    spark: SparkSession, values: Sequence, column_ddl: str, slices: int | None = None
) -> DataFrame:
    """Distribute a list in contiguous slices of near-equal size, one partition per slice.

    ``column_ddl`` gives the column name and type, e.g. ``"num int"``. The result also has each
    element's zero-based index (``place``) and ``slice_no``. The default is one slice per core.
    """
    slices = spark.sparkContext.defaultParallelism if slices is None else slices
    if slices < 1:
        raise ValueError(f"slices must be positive, got {slices}")
    rows = [
        (index, (slices * (index + 1) - 1) // len(values), value)
        for index, value in enumerate(values)
    ]
    df = from_rows(spark, rows, f"place int, slice_no int, {column_ddl}")
    return df.repartitionById(slices, "slice_no").sortWithinPartitions("place")
