"""Test streaming jobs with out-of-order data, small micro-batches, failures and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.queries import streams, words
from tallyloom.sources.tables import read_table
from tallyloom.streaming import follow
from tallyloom.streaming.activity import keep_daily_users, keep_user_streaks
from tallyloom.streaming.counts import (
    keep_daily_visits,
    keep_teacher_visits,
    keep_word_counts,
    get_quarantine_table,
)
from tallyloom.streaming.rows import (
    keep_long_lines,
    start_lookup_join,
    persist_sorted_lookup,
    filter_by_batch_keys,
)
from tallyloom.streaming.runs import read_text_stream, read_parquet_stream
from tests.support import (
    assert_matches_sql,
    make_log_rows,
    get_physical_plan,
    run_sql,
    stop_at_commit,
    write_table,
)

MANY_DAYS = [f"{year}-01-01" for year in range(1000, 2200)]
STREAMING_JOBS = [
    (keep_word_counts, "word_lines", words.WORD_COUNT_SQL),
    (keep_teacher_visits, "visit_lines", streams.COURSE_TEACHER_COUNTS_SQL),
    (keep_daily_visits, "visit_lines", streams.COURSE_DAILY_VISITS_SQL),
    (keep_long_lines, "user_day_lines", streams.LONG_LINES_SQL),
    (keep_daily_users, "user_day_lines", streams.USERS_PER_DAY_SQL),
    (keep_user_streaks, "user_day_lines", streams.CURRENT_STREAKS_SQL),
]


def remove_last_checkpoint_commit(job_dir: Path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_stream_with_restart(
    spark, start_job, table: str, tables_dir: str, tmp_path: Path
):
    """Stream a table's rows in random order as three files, restarting the job after the second."""
    rows = [
        tuple(row.values()) for row in run_sql(f"FROM {table}", tables_dir).to_pylist()
    ]
    random.Random(0).shuffle(rows)
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"

    def write_files_and_run(*file_indexes: int):
        for index in file_indexes:
            write_table(input_dir / str(index), table, rows[index::3])
        stream_df = read_parquet_stream(spark, str(input_dir), table, files_per_batch=1)
        return start_job(stream_df, str(job_dir)).finish()

    write_files_and_run(0, 1)
    remove_last_checkpoint_commit(job_dir)
    return write_files_and_run(2)


@pytest.mark.parametrize(
    "start, table, sql", STREAMING_JOBS, ids=[job[0].__name__ for job in STREAMING_JOBS]
)
def test_restarted_stream_matches_batch_result(
    spark, tables, tmp_path, start, table, sql
):
    assert_matches_sql(
        run_stream_with_restart(spark, start, table, tables, tmp_path), sql, tables
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_restarted_lookup_join_appends_rows_exactly_once(
    spark, awkward_tables, tmp_path, broadcast_bytes
):
    lookup_df = read_table(spark, awkward_tables, "right_pairs").toDF(
        "pair_key", "right_amount"
    )

    def start_job(stream_df, job_dir):
        pairs_df = stream_df.withColumnRenamed("amount", "left_amount")
        return start_lookup_join(
            pairs_df, lookup_df, ["pair_key"], job_dir, broadcast_bytes=broadcast_bytes
        )

    result_df = run_stream_with_restart(
        spark, start_job, "left_pairs", awkward_tables, tmp_path
    )
    reordered_df = result_df.select("pos", "pair_key", "left_amount", "right_amount")
    assert_matches_sql(reordered_df, streams.PAIR_LOOKUP_SQL, awkward_tables)


def test_daily_users_recovers_from_failure_between_table_commits(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    (input_dir / "1").write_text("a,2024-01-01\n")
    follow.daily_users(spark, str(input_dir), job_dir)
    (input_dir / "2").write_text("a,2024-01-01\nb,2024-01-01\n")
    with stop_at_commit(2), pytest.raises(StreamingQueryException, match="stopped"):
        follow.daily_users(spark, str(input_dir), job_dir)
    (input_dir / "3").write_text("b,2024-01-01\nc,2024-01-01\n")
    assert follow.daily_users(spark, str(input_dir), job_dir).first().active_users == 3


@pytest.mark.parametrize(
    "days", [["0001-01-01", "1582-10-10", "9999-12-31"], MANY_DAYS]
)
def test_daily_users_deduplicates_across_extreme_or_many_dates(spark, tmp_path, days):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("1", "2"):
        (input_dir / name).write_text("".join(f"a,{day}\n" for day in days))
        counts_df = follow.daily_users(spark, str(input_dir), f"{tmp_path}/job")
    assert sorted((str(day), n) for day, n in counts_df.collect()) == [
        (day, 1) for day in days
    ]


def test_malformed_lines_are_quarantined_exactly_once_across_restart(spark, tmp_path):
    write_table(
        tmp_path / "inbox" / "1",
        "visit_lines",
        make_log_rows(["art/ann", "junk", "junk"]),
    )
    job_dir = f"{tmp_path}/job"

    def run_job():
        lines_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "visit_lines")
        return keep_teacher_visits(lines_df, job_dir).finish()

    with stop_at_commit(2), pytest.raises(StreamingQueryException, match="stopped"):
        run_job()
    assert run_job().collect() == [("art", "ann", 1)]
    quarantined_df = (
        get_quarantine_table(spark, job_dir).read().select("line_no", "line")
    )
    assert sorted(quarantined_df.collect()) == [(2, "junk"), (3, "junk")]


def test_running_job_ingests_matching_files_regardless_of_age(spark, tmp_path):
    (tmp_path / "word1.txt").write_text("a b")
    (tmp_path / "other.txt").write_text("c")
    lines_df = read_text_stream(spark, f"{tmp_path}/word*.txt")
    job = keep_word_counts(lines_df, f"{tmp_path}/job", every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        staging_file = tmp_path / "draft"
        staging_file.write_text("a")
        os.utime(staging_file, (10**9, 10**9))
        staging_file.rename(tmp_path / "word2.txt")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert sorted(job.result().collect()) == [("a", 2), ("b", 1)]


def test_leading_byte_order_mark_is_preserved_across_restart(spark, tmp_path):
    line = "\N{ZERO WIDTH NO-BREAK SPACE}a,2024-01-01"
    for name in ("1", "2"):
        write_table(
            tmp_path / "inbox" / name, "user_day_lines", make_log_rows([line, line])
        )
        lines_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "user_day_lines")
        result_df = keep_long_lines(lines_df, f"{tmp_path}/job").finish()
        remove_last_checkpoint_commit(tmp_path / "job")
    assert result_df.collect() == [(line,)] * 4


def test_small_batch_prunes_unrelated_day_partitions(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    (input_dir / "1").write_text(
        "".join(f"u{n},2023-{1 + n % 12:02}-01\n" for n in range(12_000))
    )
    follow.daily_users(spark, str(input_dir), str(job_dir))
    # Corrupt every day partition except the last, so the job fails if it reads any of them.
    for path in sorted(job_dir.glob("seen/data/*/day_no=*/*.parquet"))[:-1]:
        path.write_bytes(bytes(path.stat().st_size))
    (input_dir / "2").write_text("u11,2023-12-01\nnew,2023-12-01\n")
    assert (
        max(
            follow.daily_users(spark, str(input_dir), str(job_dir)).collect()
        ).active_users
        == 1001
    )


def test_persisted_lookup_is_not_reshuffled_per_batch(spark, sample_tables):
    lookup_df, batch_df = (
        read_table(spark, sample_tables, t) for t in ("right_pairs", "left_pairs")
    )
    cached_lookup_df = persist_sorted_lookup(lookup_df, ["pair_key"])
    plan = get_physical_plan(
        filter_by_batch_keys(cached_lookup_df, batch_df, ["pair_key"])
    )
    cached_lookup_df.unpersist()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
