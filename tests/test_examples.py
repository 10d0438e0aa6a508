"""Run the predefined queries on small example datasets with known results."""

from __future__ import annotations

import pytest

from tallyloom.jobs.lists import save_key_totals
from tallyloom.jobs.visit_log import count_visits
from tallyloom.queries import numbers, pairs, words
from tests.support import (
    to_multiset,
    collect_multiset,
    read_sorted_lines,
    write_table,
    write_tables,
)

# Input tokens and their expected counts for the counting and grouping queries.
TOKENS = """
    spark hadoop hive spark
    spark spark flink hbase
    kafka kafka kafka kafka
    hadoop flink hive flink
""".split()
TOKEN_COUNTS = {"spark": 4, "hadoop": 2, "hive": 2, "flink": 3, "hbase": 1, "kafka": 4}

# Key-value pairs to aggregate with a seed of 10. Each line is one slice.
SEEDED_PAIRS = [
    *[("spark", 1), ("hadoop", 2), ("scala", 2)],
    *[("hive", 3), ("spark", 3), ("hadoop", 1)],
    *[("scala", 11), ("hive", 2), ("hive", 1)],
]

# Join inputs with a duplicate key on the right and an unmatched key on each side.
LEFT_PAIRS = [("scala", 2), ("hadoop", 3), ("hive", 1)]
RIGHT_PAIRS = [("scala", 4), ("hadoop", 2), ("spark", 5), ("hadoop", 4)]
EXPECTED_INNER_JOIN = [("scala", 2, 4), ("hadoop", 3, 2), ("hadoop", 3, 4)]


def add_positions(rows: list[tuple]) -> list[tuple]:
    return [(pos, *row) for pos, row in enumerate(rows)]


@pytest.mark.parametrize(
    "query, values, expected",
    [
        (numbers.map_times_ten, [1, 2, 3, 4], [(0, 10), (1, 20), (2, 30), (3, 40)]),
        (numbers.ordered_export, [1, 2, 3, 4], [(0, 10), (1, 20), (2, 30), (3, 40)]),
        (numbers.filter_even, [1, 2, 3, 4], [(1, 2), (3, 4)]),
        (numbers.map_partitions_even, [1, 2, 3, 4], [(1, 2), (3, 4)]),
        (numbers.count_rows, [1, 2, 3, 4], [(4,)]),
        (numbers.reduce_sum, [1, 2, 3, 4], [(10,)]),
        (numbers.fold_seeded, [1, 2, 3, 4], [(310,)]),
        (numbers.aggregate_seeded, [1, 2, 3, 4], [([103, 107], -110)]),
        (numbers.distinct_numbers, [1, 2, 3, 4, 2, 4], [(1,), (2,), (3,), (4,)]),
        (numbers.take_first, [5, 7, 8, 6, 9, 1, 2, 3, 4], [(1, 0, 5), (2, 1, 7)]),
        (numbers.top_values, [5, 7, 8, 6, 9, 1, 2, 3, 4], [(1, 9), (2, 8)]),
        (numbers.intersect_numbers, [1, 2, 3, 5, 7], [(2,), (5,)]),
    ],
)
def test_number_queries(spark, tmp_path, query, values, expected):
    other_rows = [(2,), (5,), (6,), (8,), (10,)]
    tables = write_tables(
        tmp_path, number_list=list(enumerate(values)), other_numbers=other_rows
    )
    assert collect_multiset(query(spark, tables)) == to_multiset(expected)


def test_tokens_are_counted_and_grouped(spark, tmp_path):
    tables = write_tables(tmp_path, token_list=[(token,) for token in TOKENS])
    assert dict(words.token_counts_saved(spark, tables).collect()) == TOKEN_COUNTS
    groups = dict(words.token_groups_saved(spark, tables).collect())
    assert groups == {word: [1] * n for word, n in TOKEN_COUNTS.items()}


def test_seeded_totals_are_saved(spark, tmp_path):
    source = write_table(tmp_path / "pairs", "left_pairs", add_positions(SEEDED_PAIRS))
    save_key_totals(spark, source, f"{tmp_path}/out", seed=10, slices=3)
    assert read_sorted_lines(tmp_path / "out") == [
        "(hadoop,23)",
        "(hive,26)",
        "(scala,33)",
        "(spark,24)",
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        (pairs.join_inner, EXPECTED_INNER_JOIN),
        (pairs.join_left, [*EXPECTED_INNER_JOIN, ("hive", 1, None)]),
        (pairs.join_right, [*EXPECTED_INNER_JOIN, ("spark", None, 5)]),
        (
            pairs.join_full,
            [*EXPECTED_INNER_JOIN, ("hive", 1, None), ("spark", None, 5)],
        ),
        (
            pairs.cogroup_two,
            [
                ("scala", [2], [4]),
                ("hadoop", [3], [2, 4]),
                ("hive", [1], []),
                ("spark", [], [5]),
            ],
        ),
    ],
)
def test_joins(spark, tmp_path, query, expected):
    tables = write_tables(
        tmp_path, left_pairs=add_positions(LEFT_PAIRS), right_pairs=RIGHT_PAIRS
    )
    assert collect_multiset(query(spark, tables)) == to_multiset(expected)


def test_visits_are_counted(spark, tmp_path):
    # Synthetic visit counts by course and teacher.
    expected = [
        ("java", "zs", 2),
        ("java", "ls", 5),
        ("php", "ww", 3),
        ("php", "zl", 5),
    ]
    lines = (
        f"http://{course}.site.example/{teacher}\n" * n
        for course, teacher, n in expected
    )
    (tmp_path / "log").write_text("".join(lines))
    assert collect_multiset(
        count_visits(spark, f"{tmp_path}/log", strict=True)
    ) == to_multiset(expected)
