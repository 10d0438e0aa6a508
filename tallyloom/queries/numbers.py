"""Queries on the number tables: ``number_list``, ordered by ``pos``, and ``other_numbers``."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import new_work_path
from tallyloom.jobs.lists import export_in_order, save_coalesced, save_repartitioned
from tallyloom.operators import custom, sketches
from tallyloom.operators.folds import ADD, SUBTRACT, Fold, aggregate_all, fold_all
from tallyloom.operators.joins import intersect_distinct
from tallyloom.operators.ordering import get_top_n, with_slice_index
from tallyloom.plans.numbers import lookup_value_counts, scale_numbers
from tallyloom.sources.partition_files import make_partition_file_sink
from tallyloom.sources.tables import read_with_table_schema, read_table, get_table_path


def map_times_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply each number by ten using 64-bit arithmetic."""
    return scale_numbers(read_table(spark, tables_dir, "number_list"), 10)


MAP_TIMES_TEN_SQL = "SELECT pos, num::BIGINT * 10 AS scaled FROM number_list"


def filter_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows with an even number."""
    return read_table(spark, tables_dir, "number_list").filter(F.col("num") % 2 == 0)


def map_partitions_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows with an even number by applying a Python filter to each partition."""

    def filter_even_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (row for row in rows if row.num is not None and row.num % 2 == 0)

    numbers = read_table(spark, tables_dir, "number_list")
    return custom.map_partitions(numbers, filter_even_rows, "pos bigint, num int")


EVEN_NUMBERS_SQL = "SELECT pos, num FROM number_list WHERE num % 2 = 0"


def map_partitions_with_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each row with its input partition index, for inspecting the partition layout."""

    def add_partition_index(index: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((index, *row) for row in rows)

    numbers = read_table(spark, tables_dir, "number_list")
    schema = "partition_no int, pos bigint, num int"
    return custom.map_partitions_with_index(numbers, add_partition_index, schema)


def integer_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply exact arithmetic and comparisons to each number. Remainders keep the number's sign."""
    num = F.col("num")
    num_bigint = num.cast("bigint")
    return read_table(spark, tables_dir, "number_list").select(
        "pos",
        (num_bigint * 10).alias("times_ten"),
        (num_bigint + 100).alias("plus_hundred"),
        (100 - num_bigint).alias("from_hundred"),
        (num % 2).alias("remainder"),
        (num % 2 == 0).alias("is_even"),
        (num > 5).alias("above_five"),
    )


INTEGER_MATH_SQL = """
SELECT pos, num::BIGINT * 10 AS times_ten, num::BIGINT + 100 AS plus_hundred,
       100 - num::BIGINT AS from_hundred, num % 2 AS remainder, num % 2 = 0 AS is_even,
       num > 5 AS above_five
FROM number_list
"""


def distinct_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct numbers, including null."""
    return read_table(spark, tables_dir, "number_list").select("num").distinct()


DISTINCT_NUMBERS_SQL = "SELECT DISTINCT num FROM number_list"


def intersect_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct numbers present in both tables, including null."""
    return intersect_distinct(
        read_table(spark, tables_dir, "number_list").select("num"),
        read_table(spark, tables_dir, "other_numbers"),
    )


INTERSECT_NUMBERS_SQL = (
    "SELECT num FROM number_list INTERSECT SELECT num FROM other_numbers"
)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in ``number_list``."""
    return read_table(spark, tables_dir, "number_list").agg(F.count("*").alias("n"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM number_list"


def reduce_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the numbers. There is no seed, so empty or all-null input yields null."""
    return read_table(spark, tables_dir, "number_list").agg(F.sum("num").alias("total"))


REDUCE_SUM_SQL = "SELECT sum(num)::BIGINT AS total FROM number_list"


def custom_aggregate_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, exact sums, mean and variance with a custom Python aggregator."""

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1], left[2] + right[2]

    def update(acc: tuple, num: int | None) -> tuple:
        return acc if num is None else merge(acc, (1, num, num * num))

    def finish(acc: tuple) -> tuple:
        n, total, square_sum = acc
        moments = (total / n, (n * square_sum - total**2) / n**2) if n else (None, None)
        return n, total, Decimal(square_sum), *moments

    schema = (
        "n bigint, total bigint, square_sum decimal(38,0), mean double, variance double"
    )
    aggregator = custom.Aggregator((0, 0, 0), update, merge, finish, schema)
    return custom.combine_all(
        read_table(spark, tables_dir, "number_list"), "num", aggregator
    )


LIST_SUMMARY_SQL = """
SELECT n, total::BIGINT AS total, squares::DECIMAL(38, 0) AS square_sum,
       total / nullif(n, 0) AS mean, (n * squares - total * total) / nullif(n * n, 0) AS variance
FROM (SELECT count(num) AS n, coalesce(sum(num), 0) AS total,
             coalesce(sum(num::HUGEINT * num), 0) AS squares FROM number_list)
"""


def fold_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the numbers with a seed of 100, applied in each of the 2 slices and again on merge."""
    return fold_all(
        read_table(spark, tables_dir, "number_list"), "num", seed=100, slices=2
    )


FOLD_SEEDED_SQL = (
    "SELECT (300 + coalesce(sum(num), 0))::BIGINT AS total FROM number_list"
)


def aggregate_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each of 2 slices with a seed of 100, then subtract both partial sums from the seed."""
    n_slices = 2
    sliced = with_slice_index(
        read_table(spark, tables_dir, "number_list"), "pos", n_slices
    )
    return aggregate_all(
        sliced, Fold("num", seed=100, within=ADD, across=SUBTRACT), n_slices
    )


AGGREGATE_SEEDED_SQL = """
WITH sliced AS (
    SELECT num, (2 * row_number() OVER (ORDER BY pos) - 1) // count(*) OVER () AS slice_no
    FROM number_list
), halves AS (
    SELECT (100 + coalesce(sum(num) FILTER (slice_no = 0), 0))::BIGINT AS front,
           (100 + coalesce(sum(num) FILTER (slice_no = 1), 0))::BIGINT AS back
    FROM sliced
)
SELECT [front, back] AS partials, 100 - front - back AS total FROM halves
"""


def tag_slice_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the rows into 4 contiguous slices by ``pos`` and tag each row with its slice index."""
    sliced = with_slice_index(
        read_table(spark, tables_dir, "number_list"), "pos", slices=4
    )
    return sliced.select("pos", "slice_no", "num")


TAG_SLICE_INDEX_SQL = """
SELECT pos, ((4 * row_number() OVER (ORDER BY pos) - 1) // count(*) OVER ())::INT AS slice_no, num
FROM number_list
"""


def take_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first two rows ordered by ``pos``."""
    return get_top_n(read_table(spark, tables_dir, "number_list"), ["pos"], 2)


TAKE_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY pos)::INT AS place, pos, num FROM number_list QUALIFY place <= 2
"""


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the two largest numbers, which may be equal."""
    numbers = read_table(spark, tables_dir, "number_list").select("num")
    return get_top_n(numbers.filter(F.col("num").isNotNull()), [F.desc("num")], 2)


TOP_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY num DESC)::INT AS place, num
FROM number_list WHERE num IS NOT NULL QUALIFY place <= 2
"""


def ordered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the numbers times ten in ``pos`` order, and return each with its output position."""
    source_path = get_table_path(tables_dir, "number_list")
    return export_in_order(
        spark, source_path, new_work_path(spark, "ordered-export"), factor=10
    )


ORDERED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY pos) - 1 AS place, num::BIGINT * 10 AS scaled FROM number_list
"""


def local_list_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribute nine local numbers over 2 slices, and count each one in ``number_list``."""
    numbers = read_table(spark, tables_dir, "number_list")
    return lookup_value_counts(numbers, [5, 7, 8, 6, 9, 1, 2, 3, 4], slices=2)


LOCAL_LIST_LOOKUP_SQL = """
WITH wanted AS (SELECT unnest(range(9))::INT AS place, unnest([5, 7, 8, 6, 9, 1, 2, 3, 4]) AS num)
SELECT place, (place >= 4)::INT AS slice_no, num, count(pos) AS n
FROM wanted LEFT JOIN number_list USING (num) GROUP BY place, num
"""


def foreach_partition_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each partition to a directory through a Python sink, and read the rows back."""
    numbers = read_table(spark, tables_dir, "number_list")
    output_dir = new_work_path(spark, "partition-sink")
    custom.foreach_partition(
        numbers, make_partition_file_sink(spark, output_dir, numbers.schema)
    )
    return read_with_table_schema(spark, output_dir, "number_list")


ALL_NUMBERS_SQL = "SELECT pos, num FROM number_list"


def repartition_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repartition the numbers evenly into three text files, and read them back tagged by file."""
    source_path = get_table_path(tables_dir, "number_list")
    return save_repartitioned(
        spark, source_path, new_work_path(spark, "repartitioned"), partitions=3
    )


def coalesce_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coalesce ``other_numbers`` into at most two text files, and read them back."""
    source_path = get_table_path(tables_dir, "other_numbers")
    return save_coalesced(
        spark, source_path, new_work_path(spark, "coalesced"), partitions=2
    )


def approx_number_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate seven percentiles of the numbers, each within 0.01% of its true rank."""
    numbers = read_table(spark, tables_dir, "number_list")
    return sketches.percentiles(numbers, "num", [1, 5, 25, 50, 75, 95, 99])


def approx_intersection_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of each table, their union and their intersection."""
    return sketches.distinct_overlap(
        read_table(spark, tables_dir, "number_list"),
        read_table(spark, tables_dir, "other_numbers"),
        "num",
    )
