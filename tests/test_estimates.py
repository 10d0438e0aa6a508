"""Test approximate queries against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest
from tallyloom.queries import numbers, users, visits, words
from tests.support import run_sql


def query_exact_rows(sql: str, tables_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist()]


def test_approx_percentiles_are_within_rank_tolerance(spark, tables):
    values = [
        num
        for (num,) in query_exact_rows(
            "SELECT num FROM number_list WHERE num IS NOT NULL", tables
        )
    ]
    values.sort()
    result = numbers.approx_number_percentiles(spark, tables)
    assert result.schema.simpleString() == "struct<pct:int,num:int>"
    percentiles = sorted(result.collect())
    assert [pct for pct, _ in percentiles] == (
        [1, 5, 25, 50, 75, 95, 99] if values else []
    )
    for pct, num in percentiles:
        rank = pct * len(values) / 100
        tolerance = len(values) / 1000 + 1
        assert num in values
        assert (
            bisect_left(values, num) - tolerance
            <= rank
            <= bisect_right(values, num) + tolerance
        )


def test_approx_intersection_size_is_within_tolerance(spark, tables):
    left, right = (
        set(query_exact_rows(f"SELECT num FROM {table} WHERE num IS NOT NULL", tables))
        for table in ("number_list", "other_numbers")
    )
    expected = tuple(map(len, (left, right, left | right, left & right)))
    (estimates,) = numbers.approx_intersection_size(spark, tables).collect()
    assert tuple(estimates) == pytest.approx(expected, rel=0.03)


def test_approx_vocabulary_per_file_and_overall_is_within_tolerance(spark, tables):
    sql = f"""
        WITH {words.WORDS_CTE}
        SELECT file_name, count(word), count(DISTINCT word)
        FROM (SELECT DISTINCT file_name FROM word_lines) LEFT JOIN word_rows USING (file_name)
        GROUP BY ROLLUP (file_name)"""
    estimates = words.approx_vocabulary_per_file(spark, tables).collect()
    assert {name: (n, distinct) for name, n, distinct in estimates} == {
        name: (n, pytest.approx(distinct, rel=0.05))
        for name, n, distinct in query_exact_rows(sql, tables)
    }


def test_approx_monthly_active_users_are_within_tolerance(spark, tables):
    sql = f"""
        WITH {users.USER_DAYS_CTE}
        SELECT date_trunc('month', active_day)::DATE, count(DISTINCT active_day),
               count(DISTINCT user_id)
        FROM user_days GROUP BY 1"""
    estimates = users.approx_monthly_active_users(spark, tables).collect()
    assert {month: (days, n) for month, days, n in estimates} == {
        month: (days, pytest.approx(n, rel=0.05))
        for month, days, n in query_exact_rows(sql, tables)
    }


def assert_frequency_bounds(
    estimates: dict, exact_counts: dict, min_support: float
) -> None:
    min_count = min_support * sum(exact_counts.values())
    assert {value for value, n in exact_counts.items() if n >= min_count} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert min_count <= estimate
        assert exact_counts[value] <= estimate <= exact_counts[value] + min_count / 10


def test_approx_busiest_teachers_are_within_frequency_bounds(spark, tables):
    exact_counts = query_exact_rows(
        f"WITH {visits.VISITS_CTE} SELECT * FROM counts", tables
    )
    result = visits.approx_busiest_teachers(spark, tables)
    assert (
        result.schema.simpleString()
        == "struct<course:string,teacher:string,visits:bigint>"
    )
    estimates = {row[:2]: row.visits for row in result.collect()}
    assert_frequency_bounds(estimates, {row[:2]: row[2] for row in exact_counts}, 0.005)
