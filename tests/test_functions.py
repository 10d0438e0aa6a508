"""Test column expressions against plain Python reference results."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_sum, element_or_null, adjacent_pairs
from tallyloom.functions.columns import projection_barrier
from tallyloom.functions.days import parse_day, longest_gap, streaks, week_start
from tallyloom.functions.text import (
    matches_wildcard,
    normalize_text,
    split_fields,
    words,
)
from tallyloom.sources.local_lists import from_rows
from tests.support import get_physical_plan


def evaluate(spark, expression, values, data_type="string") -> list:
    df = from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def split_dropping_trailing_empty(text: str, delimiter: str) -> list[str]:
    fields = text.split(delimiter)
    while text and fields and fields[-1] == "":
        fields.pop()
    return fields


@pytest.mark.parametrize("delimiter", [" ", "/", ".", "|", "\\"])
def test_split_fields_matches_reference_on_short_strings(spark, delimiter):
    alphabet = ["a", "\n", delimiter]
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    expected = [split_dropping_trailing_empty(text, delimiter) for text in texts]
    assert evaluate(spark, split_fields("x", delimiter), texts) == expected


def test_split_fields_examples(spark):
    texts = ["a b ", " a  b", "", " ", None]
    expected = [["a", "b"], ["", "a", "", "b"], [""], [], None]
    assert evaluate(spark, split_fields("x", " "), texts) == expected


def test_split_fields_rejects_multi_character_delimiters(spark):
    with pytest.raises(ValueError, match="single character"):
        split_fields("x", "::")


def test_words_splits_on_ascii_spaces_only(spark):
    lines = ["  a\tb  c\u3000d, ", "", "  "]
    assert evaluate(spark, words("x"), lines) == [["a\tb", "c\u3000d,"], [], []]


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    keys = ["  AbZ ", "\xc9\t", "A B", None]
    assert evaluate(spark, normalize_text("x"), keys) == ["abz", "\xc9\t", "a b", None]


def test_wildcard_requires_full_match(spark):
    matching = ["word.txt", "word1.txt", "word.txt.txt"]
    non_matching = ["Word1.txt", "word1.txt.bak", "keyword1.txt", "word1_txt"]
    results = evaluate(
        spark, matches_wildcard("x", "word*.txt"), matching + non_matching
    )
    assert results == [True] * len(matching) + [False] * len(non_matching)
    assert evaluate(spark, matches_wildcard("x", "a_%*"), ["a_%b", "axxb"]) == [
        True,
        False,
    ]


def test_array_helpers(spark):
    arrays = [[], [None], [2**31 - 1, None, 1]]
    assert evaluate(spark, array_sum("x"), arrays, "array<int>") == [0, 0, 2**31]
    assert evaluate(spark, element_or_null("x", -3), arrays, "array<int>") == [
        None,
        None,
        2**31 - 1,
    ]
    pairs = evaluate(
        spark, adjacent_pairs("x", "a", "b"), [[], [1], [1, 2, 3]], "array<int>"
    )
    assert pairs == [[], [(1, None)], [(1, 2), (2, 3), (3, None)]]


def test_parse_day_accepts_only_valid_dates(spark):
    def date_or_none(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = list(
        product([0, 1, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33))
    )
    lines = [f"u,{year:04d}-{month:02d}-{day:02d}" for year, month, day in date_parts]
    assert evaluate(spark, parse_day("x"), lines) == [
        date_or_none(*ymd) for ymd in date_parts
    ]


def test_parse_day_returns_null_for_malformed_lines(spark):
    lines = [
        ",2024-01-02",
        "u,v,2024-01-02",
        "u,2024-01-02 ",
        "u,2024-1-02",
        "u,2024-01-02\n",
        "",
    ]
    assert evaluate(spark, parse_day("x"), lines) == [None] * len(lines)


def test_week_starts_on_monday(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(-8, 9)] + [
        date(1, 1, 3)
    ]
    expected = [day - timedelta(day.weekday()) for day in days]
    assert evaluate(spark, week_start("x"), days, "date") == expected


def test_streaks_and_gaps(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 5)]
    date_arrays = [days, days[:1], []]
    assert evaluate(spark, streaks("x"), date_arrays, "array<date>") == [
        [(days[0], days[2], 3), (days[3], days[3], 1)],
        [(days[0], days[0], 1)],
        [],
    ]
    assert evaluate(spark, longest_gap("x"), date_arrays, "array<date>") == [3, 0, 0]


def test_projection_barrier_prevents_inlining_into_filter(spark):
    digests_df = spark.range(9).select(
        projection_barrier(digest=F.md5(F.col("id").cast("string")))
    )
    assert (
        get_physical_plan(digests_df.filter(F.col("digest") > "8")).count("md5(") == 1
    )
