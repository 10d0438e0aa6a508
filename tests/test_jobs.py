"""Test the files and tables written by the batch jobs. All URLs and users are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException

from tallyloom.jobs import lists, text_files, user_log, visit_log, word_index
from tallyloom.operators.folds import MAX, SUBTRACT
from tallyloom.queries import numbers
from tests import support
from tests.support import (
    DEFAULT_LANDED_AT,
    NO_COALESCE_CONF,
    assert_matches_sql,
    make_log_rows,
    get_physical_plan,
    collect_multiset,
    read_sorted_lines,
    settings,
    write_table,
)

HELLO_COUNTS = ["(hello,6)", "(spark,3)", "(world,3)"]


@pytest.fixture
def hello_files(tmp_path) -> str:
    for name in ("word1.txt", "word2.txt", "word3.txt", "keyword.txt"):
        (tmp_path / name).write_text("hello world\nhello spark")
    return f"{tmp_path}/word*.txt"


@pytest.fixture
def levels_at_writes(monkeypatch) -> list[StorageLevel]:
    """Record the DataFrame's storage level on each call to ``write_tuples``."""
    storage_levels = []
    original_write = text_files.write_tuples

    def record_level_and_write(df, path):
        storage_levels.append(df.storageLevel)
        original_write(df, path)

    monkeypatch.setattr(text_files, "write_tuples", record_level_and_write)
    return storage_levels


def test_counts_are_cached_for_first_two_of_three_writes(
    spark, tmp_path, hello_files, levels_at_writes
):
    outputs = [f"{tmp_path}/out{n}" for n in range(3)]
    counts_df = text_files.count_words_cached(spark, hello_files, *outputs)
    assert [read_sorted_lines(output) for output in outputs] == [HELLO_COUNTS] * 3
    assert [level.useMemory for level in levels_at_writes] == [True, True, False]
    assert sorted(counts_df.collect()) == [("hello", 6), ("spark", 3), ("world", 3)]


def test_counts_are_persisted_to_disk_for_both_writes(
    spark, tmp_path, hello_files, levels_at_writes
):
    outputs = [f"{tmp_path}/out{n}" for n in range(2)]
    text_files.count_words_on_disk(spark, hello_files, *outputs)
    assert [read_sorted_lines(output) for output in outputs] == [HELLO_COUNTS] * 2
    assert levels_at_writes == [StorageLevel.DISK_ONLY] * 2


def test_nothing_is_written_if_any_output_exists(spark, tmp_path, hello_files):
    (tmp_path / "third").mkdir()
    outputs = [f"{tmp_path}/{name}" for name in ("first", "second", "third")]
    with pytest.raises(FileExistsError):
        text_files.count_words_cached(spark, hello_files, *outputs)
    assert not (tmp_path / "first").exists()


@pytest.mark.parametrize(
    "job",
    [
        text_files.copy_folder,
        lists.save_token_counts,
        lists.save_token_groups,
        lists.save_key_totals,
        lists.save_repartitioned,
        lists.save_coalesced,
        lists.export_in_order,
        visit_log.count_visits,
        visit_log.save_course_reports,
        word_index.build_index,
    ],
)
def test_job_fails_if_output_exists(spark, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, str(tmp_path), str(tmp_path))


def test_copy_folder_respects_min_partitions(spark, tmp_path):
    lines = ["", " ", "\xe9", *map(str, range(50))]
    (tmp_path / "in").mkdir()
    for name in ("a.txt", "b.log"):
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
    copied_df = text_files.copy_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", min_partitions=5
    )
    assert len(support.read_part_files(tmp_path / "out")) == 5
    assert sorted(row.line for row in copied_df.collect()) == sorted(lines * 2)


def test_long_lines_are_saved_twice_from_checkpoint(spark, tmp_path, monkeypatch):
    source = tmp_path / "users.txt"
    source.write_text("12345\n123456\n123456\n      \n")
    original_write = text_files.write_lines

    def delete_source_and_write(df, path):
        source.unlink(missing_ok=True)
        original_write(df, path)

    monkeypatch.setattr(text_files, "write_lines", delete_source_and_write)
    first_output, second_output, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("first", "second", "saved")
    )
    text_files.save_long_lines(
        spark, str(source), first_output, second_output, checkpoint_path
    )
    assert (
        read_sorted_lines(first_output)
        == read_sorted_lines(second_output)
        == ["      ", "123456", "123456"]
    )
    assert spark.read.parquet(checkpoint_path).count() == 3


def test_merge_saved_counts_preserves_file_format(spark, tmp_path):
    (tmp_path / "old").write_text("(a,1)\n(x,1),2)\n")
    (tmp_path / "new").write_text("(a,4)\n(b,1)\n")
    paths = [f"{tmp_path}/{name}" for name in ("old", "new", "merged")]
    merged_df = text_files.merge_saved_counts(spark, *paths)
    assert sorted(merged_df.collect()) == [
        ("a", 1, 4, 5),
        ("b", 0, 1, 1),
        ("x,1)", 2, 0, 2),
    ]
    assert read_sorted_lines(paths[2]) == ["(a,5)", "(b,1)", "(x,1),2)"]


def test_merge_fails_on_malformed_line_before_writing(spark, tmp_path):
    counts_path = tmp_path / "saved"
    counts_path.write_text("(a,1)\nnot a pair\n")
    with pytest.raises(PySparkException, match="not a saved pair"):
        text_files.merge_saved_counts(
            spark, str(counts_path), str(counts_path), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_token_counts_and_groups_are_saved(spark, tmp_path):
    tokens = [(word,) for word in ["a", "a", "a", None, "null", ""]]
    source = write_table(tmp_path / "tokens", "token_list", tokens)
    lists.save_token_counts(spark, source, f"{tmp_path}/counts")
    lists.save_token_groups(spark, source, f"{tmp_path}/groups", partitions=2)
    assert read_sorted_lines(tmp_path / "counts") == [
        "(,1)",
        "(a,3)",
        "(null,1)",
        "(null,1)",
    ]
    assert read_sorted_lines(tmp_path / "groups") == [
        "(,[1])",
        "(a,[1,1,1])",
        "(null,[1])",
        "(null,[1])",
    ]
    assert len(support.read_part_files(tmp_path / "groups")) <= 2


def test_save_key_totals_accepts_custom_seed_and_rules(spark, tmp_path):
    pairs = [(40, "a", 2), (10, "a", 9), (30, None, None), (20, "a", 7)]
    source = write_table(tmp_path / "pairs", "left_pairs", pairs)
    lists.save_key_totals(spark, source, f"{tmp_path}/out", 5, 2, MAX, SUBTRACT)
    assert read_sorted_lines(tmp_path / "out") == ["(a,4)", "(null,5)"]


def test_repartition_distributes_duplicate_values_evenly(spark, tmp_path):
    source = write_table(
        tmp_path / "numbers", "other_numbers", [(7,)] * 599 + [(None,)]
    )
    result = lists.save_repartitioned(spark, source, f"{tmp_path}/out", partitions=3)
    files = support.read_part_files(tmp_path / "out")
    assert list(map(len, files)) == [200, 200, 200]
    assert collect_multiset(result) == Counter(
        (file_no, {"7": 7, "null": None}[line])
        for file_no, file in enumerate(files)
        for line in file
    )


@pytest.mark.parametrize("partitions, expected_files", [(2, 2), (9, 4)])
def test_coalescing_merges_whole_partitions(
    spark, tmp_path, partitions, expected_files
):
    for number in range(4):
        write_table(tmp_path / "in" / str(number), "other_numbers", [(number,)] * 10)
    lists.save_coalesced(spark, f"{tmp_path}/in", f"{tmp_path}/out", partitions)
    files = support.read_part_files(tmp_path / "out")
    assert len(files) == expected_files
    assert [n for file in files for n in Counter(file).values()] == [10] * 4


def test_repartitioned_and_coalesced_numbers_round_trip(spark, tables):
    repartitioned_df = numbers.repartition_saved(spark, tables).filter(
        "file_no BETWEEN 0 AND 2"
    )
    coalesced_df = numbers.coalesce_saved(spark, tables).filter(
        "file_no BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        repartitioned_df.select("num"), "SELECT num FROM number_list", tables
    )
    assert_matches_sql(
        coalesced_df.select("num"), "SELECT num FROM other_numbers", tables
    )


def test_export_is_ordered_by_position_across_part_files(spark, tmp_path):
    rows = [
        (pos * pos, None if pos % 9 == 0 else 2**31 - 1 - pos % 5) for pos in range(300)
    ]
    source = write_table(
        tmp_path / "list", "number_list", random.Random(1).sample(rows, 300)
    )
    with settings(spark, NO_COALESCE_CONF):
        lists.export_in_order(spark, source, f"{tmp_path}/out")
    files = support.read_part_files(tmp_path / "out")
    assert len(files) > 1
    assert sum(files, []) == [
        "null" if num is None else str(num * 10) for _, num in rows
    ]


def test_malformed_urls_are_quarantined_unchanged(spark, tmp_path):
    valid_urls = [
        "http://art.site.example/ann",
        "http://art.site.example/ann/",
        "http://site.example",
    ]
    malformed_urls = ["", "", "junk ", "///", "a/../b"]
    (tmp_path / "log").write_text("\n".join(valid_urls + malformed_urls))
    counts_df = visit_log.count_visits(spark, f"{tmp_path}/log", f"{tmp_path}/aside")
    assert sorted(counts_df.collect()) == [("", "site.example", 1), ("art", "ann", 2)]
    assert read_sorted_lines(tmp_path / "aside") == sorted(malformed_urls)


def test_strict_mode_fails_only_on_malformed_urls(spark, tmp_path):
    (tmp_path / "good").write_text("http://art.site.example/ann\n")
    (tmp_path / "bad").write_text("junk\n")
    counts_df = visit_log.count_visits(spark, f"{tmp_path}/good", strict=True)
    assert counts_df.collect() == [("art", "ann", 1)]
    with pytest.raises(PySparkException, match="malformed URL line: junk"):
        visit_log.count_visits(spark, str(tmp_path), strict=True)


def test_report_rows_are_contiguous_and_sorted_per_course(spark, tmp_path):
    rng = random.Random(4)
    urls = [
        f"c{rng.randrange(12)}.site.example/t{rng.randrange(15)}" for _ in range(600)
    ]
    source = write_table(tmp_path / "log", "visit_lines", make_log_rows(urls))
    with settings(spark, NO_COALESCE_CONF):
        report = visit_log.save_course_reports(
            spark, source, f"{tmp_path}/out"
        ).collect()

    files = support.read_part_files(tmp_path / "out")
    course_groups = [
        list(group)
        for file in files
        for _, group in groupby(file, lambda line: line.split(",")[0])
    ]
    sorted_rows = sorted(report, key=lambda row: (row.course, row.place))
    assert len(files) > 1
    assert sorted(course_groups) == sorted(
        [f"({row.course},{row.teacher},{row.visits})" for row in rows]
        for _, rows in groupby(sorted_rows, lambda row: row.course)
    )


def test_upsert_visit_counts_is_incremental_and_idempotent(spark, tmp_path):
    first_ts = datetime(2024, 1, 1)
    second_ts = datetime(2024, 1, 2)
    first_batch = write_table(
        tmp_path / "1", "visit_lines", make_log_rows(["a/x", "a/x", "?"], "1", first_ts)
    )
    second_batch = write_table(
        tmp_path / "2", "visit_lines", make_log_rows(["a/x", "b/y"], "2", second_ts)
    )
    table_path = f"{tmp_path}/table"

    visit_log.upsert_visit_counts(spark, first_batch, table_path, "first")
    (tmp_path / "1").unlink()
    with support.stop_at_commit(1), pytest.raises(OSError, match="stopped"):
        visit_log.upsert_visit_counts(spark, second_batch, table_path, "second")
    for _ in range(2):
        counts_df = visit_log.upsert_visit_counts(
            spark, second_batch, table_path, "second"
        )
    assert sorted(counts_df.collect()) == [
        ("a", "x", 3, first_ts, second_ts),
        ("b", "y", 1, second_ts, second_ts),
    ]


def test_late_arriving_record_merges_stored_streaks(spark, tmp_path):
    batches = [
        ["u,2024-01-01", "u,2024-01-02"],
        ["u,2024-01-04"],
        ["u,2024-01-03", "u,2024-01-01"],
    ]
    latest_streaks = []
    for batch_id, lines in enumerate(batches):
        source = write_table(
            tmp_path / str(batch_id), "user_day_lines", make_log_rows(lines)
        )
        state = user_log.upsert_user_states(
            spark, source, f"{tmp_path}/t", str(batch_id)
        ).first()
        latest_streaks.append((state.active_days, state.latest_streak))
    assert latest_streaks == [(2, 2), (3, 1), (4, 4)]


def test_load_user_days_is_idempotent(spark, tmp_path):
    lines = ["u,2024-01-01", "u,2024-02-30", "u,2024-01-01"]
    source = write_table(tmp_path / "log", "user_day_lines", make_log_rows(lines))
    for _ in range(2):
        loaded_df = user_log.load_user_days(
            spark, source, f"{tmp_path}/days", f"{tmp_path}/bad"
        )
        quarantined_df = user_log.quarantine_table(spark, f"{tmp_path}/bad").read()
        assert loaded_df.collect() == [("u", date(2024, 1, 1), 2, DEFAULT_LANDED_AT)]
        assert quarantined_df.collect() == [
            ("a.log", 2, DEFAULT_LANDED_AT, "u,2024-02-30")
        ]


def test_monthly_users_are_estimated_from_sketches_only(spark, tmp_path):
    for lines in (["a,2024-01-01", "b,2024-01-01"], ["a,2024-01-01", "a,2024-01-31"]):
        source = write_table(tmp_path / "log", "user_day_lines", make_log_rows(lines))
        user_log.store_daily_sketches(spark, source, f"{tmp_path}/sketches")
        (tmp_path / "log").unlink()
    monthly_users_df = user_log.estimate_monthly_users(spark, f"{tmp_path}/sketches")
    assert monthly_users_df.collect() == [(date(2024, 1, 1), 2, 2)]


def test_index_lookup_uses_predicate_pushdown(spark, tmp_path):
    lines = [("one", 5, "a b a"), ("one", 2, "a"), ("two", 1, "b a")]
    word_index.build_index(
        spark, write_table(tmp_path / "t", "word_lines", lines), f"{tmp_path}/i"
    )
    matches_df = word_index.files_with_word(spark, f"{tmp_path}/i", "a")
    assert sorted(matches_df.collect()) == [("a", "one", 3, 2), ("a", "two", 1, 1)]
    assert "EqualTo(word,a)" in get_physical_plan(matches_df)


def test_duplicate_malformed_lines_are_written_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "log").write_text("junk\n" * 300_000 + "art/ann\n")
    counts_df = visit_log.count_visits(spark, f"{tmp_path}/log", f"{tmp_path}/aside")
    assert counts_df.collect() == [("art", "ann", 1)]
    assert Counter(read_sorted_lines(tmp_path / "aside")) == {"junk": 300_000}
    assert max(map(len, support.read_part_files(tmp_path / "aside"))) < 200_000
