"""Read and write text directories of plain lines or rows formatted as ``(key,value)`` tuples.

Writers produce one file per non-empty partition and fail if the output directory exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from tallyloom.folders import list_names
from tallyloom.functions.columns import projection_barrier
from tallyloom.operators.layout import ensure_min_partitions
from tallyloom.sources.local_lists import from_rows

NULL_TEXT = "null"

_BYTE_ORDER_MARK = "\ufeff"
_SAVED_COUNT_PATTERN = r"(?s)\A\(.*,([0-9]+)\)\z"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def read_lines(
    spark: SparkSession, path: str, min_partitions: int | None = None
) -> DataFrame:
    """Read a file, directory or glob pattern as one ``line`` per row."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return (
        lines
        if min_partitions is None
        else ensure_min_partitions(lines, min_partitions)
    )


def read_numbered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory as (file_no, line), numbering its files from 0 in name order."""
    numbered_names = list(enumerate(list_names(spark, folder)))
    files = from_rows(spark, numbered_names, "file_no int, file_name string")
    lines = spark.read.text(folder).select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    # Safe to broadcast: one row per file, the same listing Spark already holds to plan the scan.
    return lines.join(F.broadcast(files), "file_name").select("file_no", "line")


def read_saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,n)`` lines into (word, n) rows, failing on any malformed line.

    Lines are split at the last comma because a word may contain commas and parentheses.
    """
    digits = projection_barrier(
        digits=F.regexp_extract("line", _SAVED_COUNT_PATTERN, 1)
    )
    word = F.substring("line", 2, F.length("line") - F.length("digits") - len("(,)"))
    parsed = (
        read_lines(spark, path)
        .select("line", digits)
        .select(
            "line", word.alias("word"), F.col("digits").try_cast("bigint").alias("n")
        )
    )
    parse_error = F.raise_error(F.concat(F.lit("not a saved pair: "), "line"))
    return parsed.filter(F.when(F.col("n").isNull(), parse_error).otherwise(True)).drop(
        "line"
    )


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as one value per line, with nulls written as ``null``.

    Readers strip one byte order mark (BOM) from the start of a file. If a file's first line starts
    with a BOM, a second one is prepended so that the line round-trips unchanged.
    """
    if len(df.columns) != 1:
        raise ValueError(f"expected one column, got {df.columns}")
    line = _format_value(df[0], df.schema[0].dataType)
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    needs_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    _write(
        df,
        F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line),
        path,
    )


def write_tuples(df: DataFrame, path: str) -> None:
    """Write rows as ``(a,b,...)``, arrays as ``[1,2]`` and nulls as ``null``, without escaping."""
    line = _format_tuple(
        [_format_value(df[field.name], field.dataType) for field in df.schema]
    )
    _write(df, line, path)


def _write(df: DataFrame, line: Column, path: str) -> None:
    df.select(line).write.option("maxRecordsPerFile", 0).text(path)


def _format_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        text = _format_tuple(
            [_format_value(value[field.name], field.dataType) for field in data_type]
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        # Fast path: the cast uses one buffer, while the general case builds a string per element.
        text = F.replace(value.cast("string"), F.lit(" "), F.lit(""))
    elif isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: _format_value(item, data_type.elementType)
        )
        text = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    else:
        text = value.cast("string")
    return F.when(value.isNull(), NULL_TEXT).otherwise(text)


def _format_tuple(fields: list[Column]) -> Column:
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
