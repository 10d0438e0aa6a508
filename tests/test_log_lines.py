"""Test parsing of the visit and user activity logs. All URLs and users are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product

from tallyloom.functions.days import validation_error
from tallyloom.plans.visits import (
    count_normalized_visits,
    get_malformed_urls,
    split_urls,
)
from tallyloom.sources.local_lists import from_rows
from tests.support import collect_multiset

SHORT_URLS = [
    "".join(chars) for length in range(8) for chars in product("a./", repeat=length)
]


def make_lines_df(spark, lines):
    return from_rows(spark, [(line,) for line in lines], "line string")


def parse_course_and_teacher(line: str) -> tuple[str | None, str | None]:
    fields = [] if set(line) == {"/"} else line.rstrip("/").split("/")
    is_malformed = len(fields) < 2 or set(fields[-2]) == {"."}
    return None if is_malformed else fields[-2].split(".")[0], (
        fields[-1] if fields else None
    )


def test_split_urls_matches_reference_parser(spark):
    expected = Counter((url, *parse_course_and_teacher(url)) for url in SHORT_URLS)
    assert collect_multiset(split_urls(make_lines_df(spark, SHORT_URLS))) == expected


def test_detects_all_malformed_urls(spark):
    expected = Counter(
        (url,) for url in SHORT_URLS if parse_course_and_teacher(url)[0] is None
    )
    assert (
        collect_multiset(get_malformed_urls(make_lines_df(spark, SHORT_URLS)))
        == expected
    )


def test_url_variants_are_normalized_before_counting(spark):
    url_variants = [
        "http://art.site.example/ann",
        "HTTPS://WWW.ART.SITE.EXAMPLE/Ann/ ",
        "art.site.example//ann#top",
        "http://art.site.example/staff/../ann/?next=/a.b/c",
    ]
    ignored_urls = [
        "http://art.site.example/",
        "art.site.example/favicon.ico",
        "/health",
        "./x",
        "",
    ]
    counts_df = count_normalized_visits(
        make_lines_df(spark, url_variants * 2 + ignored_urls)
    )
    assert counts_df.collect() == [("art", "ann", 8, 4)]


def test_classifies_user_log_validation_errors(spark):
    expected_errors = {
        "u,2024-02-29": None,
        "  ": "blank",
        "u;2024-02-29": "not two fields",
        "u,2024-02-29,": "not two fields",
        ",2024-02-29": "no user",
        "u,2024/02/29": "other date format",
        "u,2023-02-29": "impossible date",
        "u,0000-01-01": "impossible date",
    }
    assert (
        dict(
            make_lines_df(spark, expected_errors)
            .select("line", validation_error("line"))
            .collect()
        )
        == expected_errors
    )
