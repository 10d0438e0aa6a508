"""Test queries and jobs on small inputs against hand-calculated results."""

from __future__ import annotations

import math
import pickle
from datetime import date, datetime
from unittest.mock import patch

import pytest

from tallyloom.jobs.visit_archive import archive_visits, read_archive
from tallyloom.jobs.visit_log import save_course_ranking
from tallyloom.queries import numbers, pairs, users, visits, words
from tallyloom.sources.text import read_lines
from tests.support import (
    NO_COALESCE_CONF,
    to_multiset,
    make_log_rows,
    collect_multiset,
    settings,
    read_part_files,
    write_table,
    write_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LAST_OF_JANUARY = date(2024, 1, 31)
SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)
NEXT_SUNDAY = date(2024, 1, 14)
INT_MAX = 2**31 - 1

INPUT_ROWS = {
    "visit_lines": make_log_rows(
        ["art.x/bo", "art.x/al/", "junk"], "a", datetime(2024, 1, 31, 23)
    )
    + make_log_rows(
        ["art.x/bo", "art.x/di", "art.x/cy", "law.x/al", "/x"],
        "b",
        datetime(2024, 2, 2),
    ),
    "user_day_lines": make_log_rows(
        [
            "a,2024-01-07",
            "a,2024-01-07",
            "a,2024-01-08",
            "b,2024-01-07",
            "c,2024-01-14",
            "junk",
        ],
        landed=datetime(2024, 1, 22, 3),
    ),
    "word_lines": [("f", 1, "b  a b "), ("g", 1, "a vomoja"), ("h", 1, " ")],
    "token_list": [("a",), ("c",), ("",), (None,)],
    "number_list": [(1, INT_MAX), (2, -INT_MAX), (3, None)],
    "left_pairs": [(1, "k", INT_MAX), (2, "k", INT_MAX), (3, None, 2), (4, "n", None)],
    "right_pairs": [("k", INT_MAX), (None, None), ("r", -1)],
}

EXPECTED_RESULTS = {
    visits.flatten_key: [
        ("art", "bo", 2),
        *(("art", teacher, 1) for teacher in ("al", "cy", "di")),
        ("law", "al", 1),
    ],
    visits.top_teachers_per_course: [
        ("art", 1, "bo", 2),
        ("art", 2, "al", 1),
        ("art", 3, "cy", 1),
        ("law", 1, "al", 1),
    ],
    visits.course_summary: [("art", 5, 4, 5 / 6, 0.4), ("law", 1, 1, 1 / 6, 1.0)],
    visits.course_visit_trend: [
        ("art", 0.5, 7 / 6, 8 / 3),
        ("law", 0.5, -1 / 6, 4 / 3),
    ],
    visits.teacher_monthly_change: [
        ("art", "bo", JANUARY, 1, 0, 1),
        ("art", "al", JANUARY, 1, 0, 1),
        ("art", "bo", FEBRUARY, 1, 1, 0),
        ("art", "al", FEBRUARY, 0, 1, -1),
        ("art", "cy", FEBRUARY, 1, 0, 1),
        ("art", "di", FEBRUARY, 1, 0, 1),
        ("law", "al", FEBRUARY, 1, 0, 1),
    ],
    visits.custom_row_function: [
        ("a", 1, "art", "bo"),
        ("a", 2, "art", "al"),
        ("b", 1, "art", "bo"),
        ("b", 2, "art", "di"),
        ("b", 3, "art", "cy"),
        ("b", 4, "law", "al"),
    ],
    visits.custom_aggregate_composite_key: [
        ("art", "bo", 2, 2, LAST_OF_JANUARY, 1),
        ("art", "al", 1, 1, LAST_OF_JANUARY, 1),
        ("art", "cy", 1, 1, date(2024, 2, 2), 1),
        ("art", "di", 1, 1, date(2024, 2, 2), 1),
        ("law", "al", 1, 1, date(2024, 2, 2), 1),
    ],
    visits.visit_log_archive: [
        (LAST_OF_JANUARY, 1, 3, 2, 2),
        (date(2024, 2, 2), 1, 5, 4, 4),
    ],
    users.daily_active_users: [
        (SUNDAY, 2, 2, 1),
        (MONDAY, 1, 0, 0),
        (NEXT_SUNDAY, 1, 1, 0),
    ],
    users.rolling_weekly_active_users: [
        (SUNDAY, 2, 1.0),
        (MONDAY, 2, 0.5),
        (NEXT_SUNDAY, 2, 0.5),
    ],
    users.weekly_cohort_retention: [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
    ],
    users.late_user_days: [(8, 1, 0.2), (14, 1, 0.4), (15, 3, 1.0)],
    users.user_lifetime_curve: [(0, 3, 1, 2 / 3), (1, 1, 0, 2 / 3)],
    words.top_words: [(1, "a", 2), (2, "b", 2), (3, "vomoja", 1)],
    words.word_frequency_ranking: [
        ("a", 2, 1, 0.4),
        ("b", 2, 2, 0.8),
        ("vomoja", 1, 3, 1.0),
    ],
    words.next_word_counts: [
        ("b", "a", 1, 1.0),
        ("a", "b", 1, 0.5),
        ("a", "vomoja", 1, 0.5),
    ],
    words.file_keywords: [
        ("f", 1, "b", 2, 2 * math.log(3)),
        ("f", 2, "a", 1, math.log(1.5)),
        ("g", 1, "vomoja", 1, math.log(3)),
        ("g", 2, "a", 1, math.log(1.5)),
    ],
    words.ranked_file_search: [("vomoja", 1, "g", math.log(8 / 3) * 2.2 / 2.38)],
    words.vocabulary_compare: [("a", 2, 1), ("b", 2, 0), ("vomoja", 1, 0), ("c", 0, 1)],
    words.map_to_pair: [("a", 1), ("c", 1), ("", 1), (None, 1)],
    words.line_token_profile: [
        ("f", 1, 7, 4, "b", "a", "b", "b,,a,b"),
        ("g", 1, 8, 2, "a", "a", "vomoja", "a,vomoja"),
        ("h", 1, 1, 0, None, None, None, ""),
    ],
    words.custom_row_expander: [
        ("f", 1, 0, "b"),
        ("f", 1, 3, "a"),
        ("f", 1, 5, "b"),
        ("g", 1, 0, "a"),
        ("g", 1, 2, "vomoja"),
    ],
    numbers.custom_aggregate_all: [(2, 0, 2 * INT_MAX**2, 0.0, float(INT_MAX**2))],
    numbers.integer_math: [
        (1, 10 * INT_MAX, INT_MAX + 100, 100 - INT_MAX, 1, False, True),
        (2, -10 * INT_MAX, 100 - INT_MAX, INT_MAX + 100, -1, False, False),
        (3, *[None] * 6),
    ],
    pairs.reconcile_pairs: [
        ("k", "different", 1, 1, 0),
        (None, "different", 0, 1, 1),
        ("n", "left_only", 0, 1, 0),
        ("r", "right_only", 0, 0, 1),
    ],
    pairs.heavy_pair_keys: [
        ("k", 2, 1, 2, 2 / 3),
        (None, 1, 1, 1, 1 / 3),
        ("n", 1, 0, 0, 1 / 4),
        ("r", 0, 1, 0, 1 / 3),
    ],
    pairs.map_values: [("k", 10 * INT_MAX), (None, None), ("r", -10)],
    pairs.reduce_by_key: [("k", 2 * INT_MAX), (None, 2), ("n", None)],
    pairs.join_totals_by_key: [("k", 2, 2 * INT_MAX**2), (None, 1, 0)],
    pairs.custom_aggregate_by_key: [
        ("k", 2, 2 * INT_MAX, INT_MAX, INT_MAX, INT_MAX),
        (None, 1, 2, 2, 2, 2.0),
        ("n", 0, 0, None, None, None),
    ],
}


def to_rounded_multiset(rows):
    return to_multiset(
        [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
    )


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("few"), **INPUT_ROWS)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_result(spark, few_rows, query):
    assert to_rounded_multiset(query(spark, few_rows).collect()) == to_rounded_multiset(
        EXPECTED_RESULTS[query]
    )


def test_glob_skips_non_matching_file_names(spark, tmp_path):
    for (
        name
    ) in "word.txt word1.txt Word2.txt word1.txt.bak keyword1.txt word1xtxt".split():
        (tmp_path / name).write_text(name)
    assert collect_multiset(read_lines(spark, f"{tmp_path}/word*.txt")) == to_multiset(
        [["word.txt"], ["word1.txt"]]
    )


def test_reloading_day_overwrites_only_its_partition(spark, few_rows, tmp_path):
    archive_path = str(tmp_path / "archive")
    archive_visits(spark, f"{few_rows}/visit_lines.parquet", archive_path)
    first_day_files = read_archive(spark, archive_path, "2024-01-31").inputFiles()
    corrected_rows = (
        make_log_rows(["new.x/ed"], "c", datetime(2024, 2, 2))
        + INPUT_ROWS["visit_lines"][:1]
    )
    source_path = write_table(tmp_path / "mended", "visit_lines", corrected_rows)
    archive_visits(spark, source_path, archive_path, day="2024-02-02")

    assert collect_multiset(
        read_archive(spark, archive_path).select("line", "teacher")
    ) == to_multiset(
        [("art.x/bo", "bo"), ("art.x/al/", "al"), ("junk", None), ("new.x/ed", "ed")]
    )
    assert (
        read_archive(spark, archive_path, "2024-01-31").inputFiles() == first_day_files
    )
    assert len(first_day_files) == 1


def test_skewed_course_spans_multiple_files_and_overlaps_ignore_favicons(
    spark, tmp_path
):
    lines = [f"hot.x/t{n:04}" for n in range(2000)] + ["z.x/t0007"]
    favicon_urls = [f"c{n:03}.x/favicon.ico" for n in range(100)]
    tables_dir = write_tables(
        tmp_path / "tables", visit_lines=make_log_rows(lines + favicon_urls)
    )
    with settings(spark, NO_COALESCE_CONF):
        save_course_ranking(
            spark, f"{tables_dir}/visit_lines.parquet", str(tmp_path / "out")
        )
    files = read_part_files(tmp_path / "out")
    expected = [f"({line.replace('.x/', ',')},1)" for line in favicon_urls + lines]
    assert [line for file in files for line in file] == expected
    assert max(map(len, files)) < 500
    assert visits.cleaned_course_overlaps(spark, tables_dir).collect() == [
        ("hot", "z", 1, 1 / 2000)
    ]


def test_busiest_days_with_ties_duplicates_and_extreme_or_null_dates(spark, tmp_path):
    # The URLs are synthetic.
    rows = [
        *make_log_rows(
            ["art.x/al", "art.x/bo", "art.x/bo"], "last", datetime(9999, 12, 31)
        ),
        *make_log_rows(["art.x/al", "art.x/bo", "", None], "first", datetime(1, 1, 1)),
        *make_log_rows(["art.x/cy"], "undated", None) * 2,
    ]
    tables_dir = write_tables(tmp_path, visit_lines=rows)
    assert sorted(
        visits.custom_aggregate_composite_key(spark, tables_dir).collect()
    ) == [
        ("art", "al", 2, 2, date.min, 1),
        ("art", "bo", 3, 2, date.max, 2),
        ("art", "cy", 2, 1, None, 2),
    ]


def test_daily_count_buffer_is_pickled_without_date_objects(spark, empty_tables):
    with patch.object(
        visits, "combine_by_key", wraps=visits.combine_by_key
    ) as combine_spy:
        visits.custom_aggregate_composite_key(spark, empty_tables)
    aggregator = combine_spy.call_args.args[-1]
    buffer = aggregator.update({}, JANUARY)
    assert b"datetime" not in pickle.dumps(buffer)
    assert aggregator.finish(buffer) == (1, 1, JANUARY, 1)
