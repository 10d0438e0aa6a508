"""Test the ML models for held-out accuracy and output invariants."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.functions.days import parse_day
from tallyloom.plans.activity import parse_user_days
from tallyloom.plans.return_model import predict_return_probability
from tallyloom.plans.segments import segment_users_by_weekday
from tallyloom.plans.topics import compute_topic_mixtures
from tallyloom.queries import users, words
from tallyloom.sources.local_lists import from_rows
from tallyloom.sources.tables import read_table
from tests.support import DEFAULT_LANDED_AT, run_sql


def active_days(tables_dir: str) -> dict[str, list[date]]:
    sql = f"WITH {users.USER_DAYS_CTE} SELECT user_id, list(active_day) FROM user_days GROUP BY 1"
    return dict(tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist())


def get_cutoff_date(tables_dir: str) -> date | None:
    return run_sql("SELECT max(landed_at)::DATE - 14 FROM user_day_lines", tables_dir)[
        0
    ][0].as_py()


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    pairwise_diffs = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_scores_every_user_known_at_cutoff(spark, tables):
    cutoff = get_cutoff_date(tables)
    expected = [
        (user, any(cutoff < day <= cutoff + timedelta(14) for day in days))
        for user, days in active_days(tables).items()
        if min(days) <= cutoff
    ]
    predictions = users.user_return_model(spark, tables).collect()
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_holdout_auc_meets_recency_baseline(spark, sample_tables):
    cutoff = get_cutoff_date(sample_tables)
    days_by_user = active_days(sample_tables)
    user_ids, labels, scores = zip(
        *users.user_return_model(spark, sample_tables).collect()
    )
    recency = [
        max(day for day in days_by_user[user] if day <= cutoff).toordinal()
        for user in user_ids
    ]
    assert area_under_roc(scores, labels) >= area_under_roc(recency, labels) - 0.02
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)


def assert_ranks_as_well_as_recency(lines_df) -> None:
    cutoff = lines_df.agg(F.max("landed_at")).first()[0].date() - timedelta(14)
    history_df = parse_user_days(lines_df).filter(F.col("active_day") <= cutoff)
    last_day_by_user = dict(
        history_df.groupBy("user_id").agg(F.max(F.unix_date("active_day"))).collect()
    )
    user_ids, labels, scores = zip(*predict_return_probability(lines_df, 14).collect())
    recency = [last_day_by_user[user] for user in user_ids]
    assert area_under_roc(scores, labels) >= area_under_roc(recency, labels) - 0.02


@pytest.mark.parametrize("days", [20, 30, 31, 45])
def test_auc_meets_recency_baseline_with_short_history(spark, data_dir, days):
    lines_df = read_table(spark, str(data_dir / "sf0.1"), "user_day_lines")
    end_date = date(2023, 11, 6) + timedelta(days)
    assert_ranks_as_well_as_recency(
        lines_df.filter(F.col("landed_at").cast("date") < end_date)
    )


def test_auc_meets_recency_baseline_for_users_inactive_over_a_year(spark):
    lines = [f"u{n},{date(2022, 12, 1) - timedelta(n)}" for n in range(300)]
    lines += [f"u{n},2024-02-25" for n in range(150)]
    log_rows = [(line, DEFAULT_LANDED_AT) for line in lines]
    assert_ranks_as_well_as_recency(
        from_rows(spark, log_rows, "line string, landed_at timestamp_ntz")
    )


def test_activity_after_cutoff_does_not_leak_into_scores(spark, sample_tables):
    lines_df = read_table(spark, sample_tables, "user_day_lines")
    is_after_cutoff = parse_day("line") > F.lit(get_cutoff_date(sample_tables))
    masked_df = lines_df.withColumn(
        "line", F.when(is_after_cutoff, "").otherwise(F.col("line"))
    )
    full_scores, masked_scores = (
        dict(predict_return_probability(df, 14).drop("returned").collect())
        for df in (lines_df, masked_df)
    )
    assert full_scores == masked_scores


def assert_valid_segments(rows: list, max_segments: int) -> None:
    shares_by_segment = defaultdict(list)
    centroids = {}
    for row in rows:
        shares_by_segment[row.segment].append(row.shares)
        assert centroids.setdefault(row.segment, row.centre) == row.centre
    assert sorted(centroids) == [
        *range(min(max_segments, len({tuple(row.shares) for row in rows})))
    ]
    for segment, centroid in centroids.items():
        assert centroid == pytest.approx(
            np.mean(shares_by_segment[segment], axis=0), abs=0.02
        )
    for row in rows:
        min_distance = min(
            math.dist(row.shares, centroid) for centroid in centroids.values()
        )
        assert math.dist(row.shares, row.centre) == pytest.approx(
            min_distance, abs=1e-12
        )


def test_users_are_assigned_to_nearest_centroid(spark, tables):
    rows = users.user_weekday_segments(spark, tables).collect()
    assert {row.user_id: row.shares for row in rows} == {
        user: [
            sum(day.weekday() == weekday for day in days) / len(days)
            for weekday in range(7)
        ]
        for user, days in active_days(tables).items()
    }
    assert_valid_segments(rows, 4)


@pytest.mark.parametrize(
    "users_per_weekday", [[9], [3, 5], [2000, 1, 1, 1], [9, 8, 7, 6, 5]]
)
def test_segment_count_is_capped_by_distinct_weekday_profiles(spark, users_per_weekday):
    user_days = [
        (f"{weekday}-{n}", [date(2024, 1, 1 + weekday)])
        for weekday, count in enumerate(users_per_weekday)
        for n in range(count)
    ]
    df = from_rows(spark, user_days, "user_id string, days array<date>")
    assert_valid_segments(segment_users_by_weekday(df, 4).collect(), 4)


def test_every_file_has_valid_topic_mixture(spark, tables):
    files = run_sql("SELECT DISTINCT file_name FROM word_lines", tables)[0].to_pylist()
    nonblank_files_sql = (
        "SELECT DISTINCT file_name FROM word_lines WHERE trim(line, ' ') <> ''"
    )
    nonblank_files = run_sql(nonblank_files_sql, tables)[0].to_pylist()
    rows = words.file_topics(spark, tables).collect()
    assert sorted(row.file_name for row in rows) == sorted(files)
    for row in rows:
        assert sum(row.topic_mix) == pytest.approx(1)
        assert min(row.topic_mix) >= 0
        assert (row.main_topic is not None) == (row.file_name in nonblank_files)
        assert row.topic_mix[row.main_topic or 0] == max(row.topic_mix)


def test_recovers_synthetic_topics_without_labels(spark):
    # Synthetic corpus: each file mixes shared filler words with words from one of three themes.
    rng = random.Random(6)
    themes = ["sea", "sky", "soil"]

    def generate_line(theme: str) -> str:
        stems = rng.choices([theme, "filler"], weights=[1, 2], k=10)
        return " ".join(f"{stem}-{rng.randrange(20)}" for stem in stems)

    lines = [
        (f"{theme}-{n}", generate_line(theme))
        for theme in themes
        for n in range(8)
        for _ in range(40)
    ]
    rows = compute_topic_mixtures(
        from_rows(spark, lines, "file_name string, line string"), topics=8
    ).collect()

    theme_counts_by_topic = defaultdict(Counter)
    for row in rows:
        theme = row.file_name.partition("-")[0]
        theme_counts_by_topic[row.main_topic][theme] += 1
        assert {word.partition("-")[0] for word in row.topic_words} == {theme}
    assert all(
        len(theme_counts) == 1 for theme_counts in theme_counts_by_topic.values()
    )


def test_recovers_imbalanced_topics_with_large_vocabulary(spark):
    # Synthetic corpus with a 10,000-word vocabulary per theme.
    rng = random.Random(1)
    file_counts_by_theme = {"sea": 12, "sky": 7, "soil": 1}
    lines = [
        (
            f"{theme}-{n}",
            " ".join(f"{theme}-{rng.randrange(10_000)} the" for _ in range(3000)),
        )
        for theme, file_count in file_counts_by_theme.items()
        for n in range(file_count)
    ]
    rows = compute_topic_mixtures(
        from_rows(spark, lines, "file_name string, line string"), topics=3
    ).collect()
    theme_topic_counts = Counter(
        (row.file_name.partition("-")[0], row.main_topic) for row in rows
    )
    assert {
        theme: file_count for (theme, _), file_count in theme_topic_counts.items()
    } == file_counts_by_theme
    assert {topic for _, topic in theme_topic_counts} == {0, 1, 2}
    assert all(max(row.topic_mix) > 0.5 for row in rows)
