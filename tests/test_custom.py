"""Test the operators that run user-defined Python functions."""

from __future__ import annotations

import operator
from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyloom.operators import custom
from tallyloom.queries.numbers import ALL_NUMBERS_SQL, map_partitions_with_index
from tallyloom.sources.local_lists import from_list, from_rows
from tallyloom.sources.partition_files import make_partition_file_sink
from tests.support import assert_matches_sql, to_multiset, collect_multiset, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}


def test_map_rows_applies_predicate_before_mapping(spark):
    df = from_rows(spark, [(1, 0), (2, 4), (3, None)], "id int, num int")
    result = custom.map_rows(
        df, "num", lambda n: (1 / n,), "inverse double", bool, keep=["id"]
    )
    assert result.collect() == [(2, 0.25)]


def test_single_row_can_expand_to_multiple_batches(spark):
    df = from_rows(spark, [(0,), (25_000,), (2,)], "size int").coalesce(1)
    result = custom.expand_rows(
        df, "size", lambda n: zip(range(n)), "i int", keep=["size"]
    )
    assert collect_multiset(result) == Counter(
        (size, i) for size in (25_000, 2) for i in range(size)
    )


def test_partition_function_runs_once_per_partition_regardless_of_batch_size(spark):
    def summarize_partition(index, rows):
        yield index, [row.id for row in rows]

    df = spark.range(0, 30, 1, 3).filter(~F.col("id").between(10, 19))
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        result = custom.map_partitions_with_index(
            df, summarize_partition, "index int, ids array<bigint>"
        )
        assert result.collect() == [(0, [*range(10)]), (1, []), (2, [*range(20, 30)])]


def test_values_round_trip_through_python_unchanged(spark):
    schema = "big bigint, text string, day date, ratio double, items array<int>"
    rows = [(2**63 - 1, "\U0001f34b", date(1, 1, 1), 0.5, [1, None]), (None,) * 5]
    df = from_rows(spark, rows, schema).coalesce(1)
    assert collect_multiset(
        custom.map_partitions(df, lambda rows: rows, schema)
    ) == to_multiset(rows)


def test_from_list_creates_one_partition_per_slice(spark):
    df = from_list(spark, [1, 2, 3, 4, 5], "num int", slices=2)
    tagged_df = custom.map_partitions_with_index(
        df,
        lambda index, rows: ((index, *row) for row in rows),
        "i int, p int, s int, n int",
    )
    expected = [(0, 0, 0, 1), (0, 1, 0, 2), (1, 2, 1, 3), (1, 3, 1, 4), (1, 4, 1, 5)]
    assert tagged_df.collect() == expected


def test_adding_partition_index_preserves_all_rows(spark, tables):
    tagged_df = map_partitions_with_index(spark, tables)
    assert tagged_df.filter(F.col("partition_no") != F.spark_partition_id()).isEmpty()
    assert_matches_sql(tagged_df.drop("partition_no"), ALL_NUMBERS_SQL, tables)


def test_partition_sink_is_idempotent_on_task_retry(spark, tmp_path):
    df = spark.range(0, 90, 1, 3)
    output_dir = str(tmp_path / "with space")
    sink = make_partition_file_sink(spark, output_dir, df.schema)

    def fail_after_first_row(rows):
        yield next(rows)
        raise OSError("lost while writing")

    def flaky_sink(index, rows):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        sink(
            index,
            fail_after_first_row(rows) if is_first_attempt and index == 0 else rows,
        )
        if is_first_attempt and index == 1:
            raise OSError("lost after writing")

    custom.foreach_partition(df, flaky_sink)
    assert collect_multiset(spark.read.parquet(output_dir)) == collect_multiset(df)
    with pytest.raises(FileExistsError):
        make_partition_file_sink(spark, output_dir, df.schema)


@pytest.mark.parametrize("partitions, max_open_states", [(1, 100), (5, 100), (2, 1)])
def test_mutable_state_is_not_shared_between_keys(spark, partitions, max_open_states):
    def update(counts, value):
        counts[value] += 1
        return counts

    aggregator = custom.Aggregator(
        start=Counter(),
        update=update,
        merge=lambda left, right: left + right,
        finish=lambda counts: (len(counts), counts.total()),
        schema="kinds int, n int",
    )
    rows = [
        (None, 1, None),
        (None, 1, 5),
        ("", 1, 5),
        *(("a", n % 2, n % 3) for n in range(40)),
    ]
    df = from_rows(spark, rows, "key string, side int, value int").repartition(
        partitions
    )
    combined_df = custom.combine_by_key(
        df, ["key", "side"], "value", aggregator, max_open_states
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        result = collect_multiset(combined_df)
    assert result == Counter(
        [(None, 1, 2, 2), ("", 1, 1, 1), ("a", 0, 3, 20), ("a", 1, 3, 20)]
    )


COUNT_AGGREGATOR = custom.Aggregator(
    0, lambda n, _: n + 1, operator.add, lambda n: (n,), "count long"
)


@pytest.mark.parametrize("key", ["x", "struct(x, 'a' AS y)", "array(x, NULL)"])
def test_nan_and_nested_key_grouping_matches_spark(spark, key):
    double_expr = "array(double('NaN'), 0.0d, -0.0d, NULL, 1.5d)[id % 5] AS x"
    df = (
        spark.range(0, 40, 1, 3)
        .selectExpr("id", double_expr)
        .selectExpr("id", f"{key} AS key")
    )
    counts_df = custom.combine_by_key(
        df, ["key"], "id", COUNT_AGGREGATOR, max_open_states=3
    )
    assert counts_df.count() == 4
    assert counts_df.exceptAll(df.groupBy("key").count()).isEmpty()


def measure_peak_state_count(spark, key_expr: str) -> int:
    """Aggregate 3,000 interleaved keys in one task and return the peak number of live states."""

    class InstanceTracker:
        alive = 0

        def __init__(self):
            type(self).alive += 1

        def __del__(self):
            type(self).alive -= 1

        def __reduce__(self):
            return bool, ()

    def update(state, _):
        tracker, n, peak = state
        return tracker or InstanceTracker(), n + 1, max(peak, InstanceTracker.alive)

    def merge(left, right):
        return None, left[1] + right[1], max(left[2], right[2])

    aggregator = custom.Aggregator(
        (None, 0, 0), update, merge, lambda s: s[1:], "n int, most int"
    )
    df = spark.range(0, 12_000, 1, 1).selectExpr("id", "id % 3000 AS k")
    keyed_df = df.selectExpr("id", f"{key_expr} AS key")
    result = custom.combine_by_key(keyed_df, ["key"], "id", aggregator).collect()
    assert [row.n for row in result] == [4] * 3000
    return max(row.most for row in result)


def test_state_count_is_bounded_for_nested_keys(spark):
    assert (
        measure_peak_state_count(spark, "struct(string(k % 7) AS a, string(k) AS b)")
        <= 3
    )


def test_state_count_is_bounded_for_string_keys(spark):
    assert measure_peak_state_count(spark, "nullif(string(k), '0')") <= 3


def test_hash_collisions_do_not_merge_distinct_keys(spark):
    keys = [("a", None), (None, "a"), (None, None), None]
    schema = "key struct<x: string, y: string>, v int"
    df = from_rows(spark, [(key, 1) for key in keys] * 5, schema)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        counts = custom.combine_by_key(
            df.coalesce(1), ["key"], "v", COUNT_AGGREGATOR
        ).collect()
    assert Counter(counts) == Counter((key, 5) for key in keys)


def test_keys_are_not_reconverted_for_each_row(spark, monkeypatch):
    conversion_count = spark.sparkContext.accumulator(0)
    original_to_values = custom._to_values

    def to_values_spy(column):
        conversion_count.add(len(column) if column.type == "string" else 0)
        return original_to_values(column)

    monkeypatch.setattr(custom, "_to_values", to_values_spy)
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "id", "struct(string(id % 3) AS a, 'b') AS key"
    )
    counts_df = custom.combine_by_key(df, ["key"], "id", COUNT_AGGREGATOR)
    assert collect_multiset(counts_df) == Counter(((a, "b"), 2000) for a in "012")
    assert 0 < conversion_count.value < 100


def test_duplicate_dates_are_converted_once_per_batch(spark):
    def count_date_objects(rows):
        days = [row.day for row in rows]
        yield len(days), len(set(map(id, days)))

    df = spark.range(0, 600, 1, 1).selectExpr("date_from_unix_date(int(id % 3)) AS day")
    assert custom.map_partitions(
        df, count_date_objects, "rows int, objects int"
    ).collect() == [(600, 3)]


@pytest.mark.parametrize(
    "key",
    [
        "if(id % 7 = 0, NULL, struct(text, number))",
        "struct(text, if(id % 7 = 0, NULL, struct(number)) AS inner)",
        "struct(array(text) AS texts, binary(text) AS bytes, decimal(number) AS exact)",
        "struct(day, timestamp_seconds(number) AS moment, number > 0 AS flag)",
    ],
)
@pytest.mark.parametrize("size", [0, 300])
def test_aggregation_matches_spark_with_null_keys_null_dates_and_duplicates(
    spark, key, size
):
    aggregator = custom.Aggregator(
        start=[],
        update=lambda days, day: [*days, day],
        merge=operator.add,
        finish=lambda days: (
            len(days),
            days.count(None),
            min(filter(None, days), default=None),
        ),
        schema="n bigint, undated bigint, first_day date",
    )
    source_df = spark.range(0, size, 1, 3).selectExpr(
        "id",
        "array('a', 'A', '', NULL)[id % 4] AS text",
        "array(0, 1, NULL)[id % 3] AS number",
        "array(date'0001-01-01', date'1969-12-31', date'9999-12-31', NULL, NULL)[id % 5] AS day",
    )
    keyed_df = source_df.selectExpr(f"{key} AS key", "day")
    expected = keyed_df.groupBy("key").agg(
        F.count("*"), F.count_if(F.isnull("day")), F.min("day")
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert collect_multiset(
            custom.combine_by_key(keyed_df, ["key"], "day", aggregator)
        ) == collect_multiset(expected)


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_combine_all_returns_exactly_one_row(spark, rows):
    assert custom.combine_all(
        spark.range(0, rows, 1, 7), "id", COUNT_AGGREGATOR
    ).collect() == [(rows,)]
