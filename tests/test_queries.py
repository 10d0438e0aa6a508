"""Test each deterministic query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tallyloom.queries import numbers, pairs, streams, users, visits, words
from tests.support import assert_matches_sql, settings

QUERIES = [
    (numbers.map_times_ten, numbers.MAP_TIMES_TEN_SQL),
    (numbers.filter_even, numbers.EVEN_NUMBERS_SQL),
    (numbers.map_partitions_even, numbers.EVEN_NUMBERS_SQL),
    (numbers.integer_math, numbers.INTEGER_MATH_SQL),
    (numbers.distinct_numbers, numbers.DISTINCT_NUMBERS_SQL),
    (numbers.intersect_numbers, numbers.INTERSECT_NUMBERS_SQL),
    (numbers.count_rows, numbers.COUNT_ROWS_SQL),
    (numbers.reduce_sum, numbers.REDUCE_SUM_SQL),
    (numbers.custom_aggregate_all, numbers.LIST_SUMMARY_SQL),
    (numbers.fold_seeded, numbers.FOLD_SEEDED_SQL),
    (numbers.aggregate_seeded, numbers.AGGREGATE_SEEDED_SQL),
    (numbers.tag_slice_index, numbers.TAG_SLICE_INDEX_SQL),
    (numbers.take_first, numbers.TAKE_FIRST_SQL),
    (numbers.top_values, numbers.TOP_VALUES_SQL),
    (numbers.ordered_export, numbers.ORDERED_EXPORT_SQL),
    (numbers.local_list_lookup, numbers.LOCAL_LIST_LOOKUP_SQL),
    (numbers.foreach_partition_sink, numbers.ALL_NUMBERS_SQL),
    (pairs.map_values, pairs.MAP_VALUES_SQL),
    (pairs.reduce_by_key, pairs.REDUCE_BY_KEY_SQL),
    (pairs.fold_by_key_saved, pairs.FOLD_BY_KEY_SQL),
    (pairs.aggregate_by_key_saved, pairs.AGGREGATE_BY_KEY_SQL),
    (pairs.custom_aggregate_by_key, pairs.KEY_SUMMARY_SQL),
    (pairs.group_values_by_key, pairs.GROUP_VALUES_BY_KEY_SQL),
    (pairs.group_rows_by_computed_key, pairs.GROUP_ROWS_BY_COMPUTED_KEY_SQL),
    (pairs.cogroup_two, pairs.COGROUP_TWO_SQL),
    (pairs.cogroup_four, pairs.COGROUP_FOUR_SQL),
    (pairs.cogroup_paged, pairs.COGROUP_PAGED_SQL),
    (pairs.group_values_paged, pairs.GROUP_VALUES_PAGED_SQL),
    (pairs.group_rows_paged, pairs.GROUP_ROWS_PAGED_SQL),
    (pairs.join_inner, pairs.JOIN_INNER_SQL),
    (pairs.join_left, pairs.JOIN_LEFT_SQL),
    (pairs.join_right, pairs.JOIN_RIGHT_SQL),
    (pairs.join_full, pairs.JOIN_FULL_SQL),
    (pairs.join_totals_by_key, pairs.JOIN_TOTALS_BY_KEY_SQL),
    (pairs.reconcile_pairs, pairs.RECONCILE_PAIRS_SQL),
    (pairs.top_amounts_per_key, pairs.TOP_AMOUNTS_PER_KEY_SQL),
    (pairs.running_total_by_key, pairs.RUNNING_TOTAL_BY_KEY_SQL),
    (pairs.median_amount_by_key, pairs.MEDIAN_AMOUNT_BY_KEY_SQL),
    (pairs.heavy_pair_keys, pairs.HEAVY_PAIR_KEYS_SQL),
    (visits.url_fields, visits.URL_FIELDS_SQL),
    (visits.visit_log_archive, visits.DAILY_METRICS_SQL),
    (visits.custom_row_function, visits.VISIT_ROWS_SQL),
    (visits.flatten_key, visits.TEACHER_VISITS_SQL),
    (visits.custom_aggregate_composite_key, visits.BUSIEST_DAYS_SQL),
    (visits.cleaned_teacher_visits, visits.CLEANED_TEACHER_VISITS_SQL),
    (visits.top_teachers_per_course, visits.TOP_TEACHERS_PER_COURSE_SQL),
    (visits.course_reports_saved, visits.TEACHER_RANKING_SQL),
    (visits.course_ranking_saved, visits.TEACHER_RANKING_SQL),
    (visits.course_summary, visits.COURSE_SUMMARY_SQL),
    (visits.teacher_monthly_change, visits.TEACHER_MONTHLY_CHANGE_SQL),
    (visits.course_visit_trend, visits.COURSE_VISIT_TREND_SQL),
    (visits.courses_sharing_teachers, visits.COURSES_SHARING_TEACHERS_SQL),
    (visits.cleaned_course_overlaps, visits.CLEANED_COURSE_OVERLAPS_SQL),
    (visits.linked_course_groups, visits.LINKED_COURSE_GROUPS_SQL),
    (users.user_days_load, users.USER_DAYS_SQL),
    (users.user_log_faults, users.USER_LOG_ERRORS_SQL),
    (users.user_streaks, users.USER_STREAKS_SQL),
    (users.user_activity_summary, users.USER_ACTIVITY_SUMMARY_SQL),
    (users.daily_active_users, users.DAILY_ACTIVE_USERS_SQL),
    (users.rolling_weekly_active_users, users.ROLLING_WEEKLY_ACTIVE_USERS_SQL),
    (users.weekly_cohort_retention, users.WEEKLY_COHORT_RETENTION_SQL),
    (users.late_user_days, users.LATE_USER_DAYS_SQL),
    (users.user_lifetime_curve, users.USER_LIFETIME_CURVE_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.flat_map_words, words.TOKEN_ROWS_SQL),
    (words.line_token_profile, words.LINE_TOKEN_PROFILE_SQL),
    (words.custom_row_expander, words.LOCATED_WORDS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_frequency_ranking, words.WORD_FREQUENCY_RANKING_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (words.inverted_word_index, words.INVERTED_WORD_INDEX_SQL),
    (words.word_postings_paged, words.WORD_POSTINGS_PAGED_SQL),
    (words.ranked_file_search, words.RANKED_FILE_SEARCH_SQL),
    (words.next_word_counts, words.NEXT_WORD_COUNTS_SQL),
    (words.word_graph_rank, words.WORD_GRAPH_RANK_SQL),
    (words.vocabulary_compare, words.VOCABULARY_COMPARE_SQL),
    (words.map_to_pair, words.MAP_TO_PAIR_SQL),
    (words.token_counts_saved, words.TOKEN_COUNTS_SQL),
    (words.token_groups_saved, words.TOKEN_GROUPS_SQL),
    (words.token_groups_paged, words.TOKEN_GROUPS_PAGED_SQL),
    (streams.stream_word_count, streams.WILDCARD_WORD_COUNT_SQL),
    (streams.stream_course_teacher_counts, streams.COURSE_TEACHER_COUNTS_SQL),
    (streams.stream_course_daily_visits, streams.COURSE_DAILY_VISITS_SQL),
    (streams.stream_long_lines, streams.LONG_LINES_SQL),
    (streams.stream_daily_active_users, streams.USERS_PER_DAY_SQL),
    (streams.stream_user_streaks, streams.CURRENT_STREAKS_SQL),
    (streams.stream_pair_lookup, streams.PAIR_LOOKUP_SQL),
]
parametrize_queries = pytest.mark.parametrize(
    "query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES]
)


@parametrize_queries
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


@parametrize_queries
def test_result_does_not_depend_on_session_settings(spark, awkward_tables, query, sql):
    conf_overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
