"""Small edge-case tables. All URLs, users and texts are synthetic test data."""

from __future__ import annotations

from datetime import datetime
from itertools import cycle, islice

from tests.support import make_log_rows

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

URLS = [
    "\ufeffhttp://art.site.example/ann",
    "http://art.site.example/ann",
    "http://art.site.example/ann",
    "http://art.site.example/ann///",
    "http://art.site.example/ann ",
    "http://art.site.example/Ann",
    "http://art.site.example/bo?next=/a.b/c",
    "http://art.site.example/\uff76",
    "http://art.site.example/\U0001f34b",
    "https://law.site.example/ann",
    "https://law.site.example/cy",
    "math.site.example/cy",
    "http://\uff76.site.example/di",
    "http://\U0001f34b.site.example/di",
    "http://solo.site.example/(e,d)",
    "http://art.site.example/staff/fay",
    "http://art.site.example//gus",
    "http://art.site.example/../gus",
    "http://art.site.example/./gus",
    "http://art.site.example/.hidden/gus",
    "http://art.site.example/",
    "http://",
    "/gus",
    "gus",
    "///",
    "/",
    " / ",
    "",
    "",
]

USER_DAYS = [
    "\N{ZERO WIDTH NO-BREAK SPACE}marked,2024-02-27",
    "u1,2024-02-27",
    "u1,2024-02-28",
    "u1,2024-02-28",
    "u1,2024-03-01",
    "u1,2023-12-31",
    "u1,2024-01-01",
    "U1,2024-02-28",
    " u1,2024-02-28",
    "u\u2028\U0001f34b,2024-02-28",
    "old,0001-01-01",
    "old,1582-10-10",
    "old,1970-01-01",
    "old,9999-12-31",
    "null,2024-03-20",
    "u2,2023-02-29",
    "u2,1900-02-29",
    "u2,2024-13-01",
    "u2,2024-04-31",
    "u2,0000-01-01",
    "u2,2024-2-3",
    "u2,2024-02-03 ",
    "u2,2024-02-03\u2028",
    "u2,2024-02-03\x85",
    "u2, 2024-02-03",
    "u2,2024-02-03T00",
    "u2,\u0662\u0660\u0662\u0664-02-03",
    "u2,x,2024-02-03",
    "u2,2024-02-03,app",
    ",2024-02-03",
    "user_id,day",
    "12345",
    "123456",
    "\U0001f34b" * 5,
    "      ",
    "",
]

TEXTS = {
    "word1.txt": ["\ufeffa b a", " a  b ", "", "   ", "a\tb a\xa0b", "b b b", "end"],
    "word.txt": [
        "x,1) (x,1 ,",
        "null \xe9 e\u0301",
        "\U0001f34b \uff76 a\u2028b a\x85",
    ],
    "word %_ (2).txt": ["a b a", "a b a"],
    "word-blank.txt": ["", " "],
    "Word1.txt": ["a only-here", "x,1)"],
    "word1.txt.bak": ["b a"],
    "word1_txt": ["c"],
}

KEYS = [
    None,
    "",
    "null",
    "k",
    "K",
    " k ",
    "k\xa0",
    "\xc9",
    "\xe9",
    "e\u0301",
    "(a,b)",
    "k",
]
NUMBERS = [None, 0, -3, INT_MAX, INT_MAX, INT_MIN, 5, 6, 7, 7, -4, 1, None]


def _cycle_values(values: list, count: int) -> list:
    return list(islice(cycle(values), count))


def _make_positions(count: int) -> list[int]:
    """Return distinct, unsorted, unevenly spaced positions that span the full 64-bit range."""
    return [LONG_MAX, LONG_MIN, *((n * 37 % 101 - 50) ** 3 for n in range(count - 2))]


EDGE_CASE_ROWS = {
    "visit_lines": [
        *make_log_rows(URLS, "a.log", datetime(2023, 12, 31, 23, 59, 59, 999999)),
        *make_log_rows(URLS[::2], "b.log", datetime(2024, 1, 1)),
        *make_log_rows(URLS[::3], "c.log", datetime(2024, 3, 31, 2, 30)),
        *make_log_rows(["junk"], "d.log", datetime(2024, 5, 1)),
    ],
    "user_day_lines": [
        *make_log_rows(USER_DAYS, "a.txt", datetime(2024, 3, 1)),
        *make_log_rows(USER_DAYS[::2], "b.txt", datetime(2024, 3, 10, 2, 30)),
        *make_log_rows(["u1,2024-02-29"], "c.txt", datetime(2024, 3, 14, 23, 59)),
    ],
    "word_lines": [
        (file_name, 10 * line_no, line)
        for file_name, lines in TEXTS.items()
        for line_no, line in enumerate(lines)
    ],
    "token_list": [
        (word,) for word in [None, None, "", " ", "null", "a", "a", "A", "a,", "a b"]
    ],
    "number_list": list(
        zip(_make_positions(31), _cycle_values(NUMBERS, 31), strict=True)
    ),
    "other_numbers": [(num,) for num in [None, None, 7, 7, INT_MIN, 99]],
    "left_pairs": [
        *zip(
            _make_positions(70),
            _cycle_values(KEYS, 70),
            _cycle_values(NUMBERS, 70),
            strict=True,
        ),
        (900_001, "only nulls", None),
        (900_002, "left only", 1),
        (900_003, "same", None),
        (900_004, "same", 2),
        *((900_010 + n, "huge", INT_MAX) for n in range(4)),
    ],
    "right_pairs": [
        *zip(_cycle_values(KEYS[:7], 20), _cycle_values(NUMBERS, 20), strict=True),
        ("only nulls", 3),
        ("right only", None),
        ("same", 2),
        ("same", None),
        *[("huge", INT_MIN)] * 4,
    ],
}
