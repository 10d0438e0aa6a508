"""Tests for large-corpus query plans, where lookups are not broadcast and hot keys are salted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import frames
from tallyloom.llm.frames import join_materialized, with_lookup_struct
from tallyloom.llm.mixing import named_weights, plan_mix
from tallyloom.llm.near_duplicates import cluster_near_duplicates
from tallyloom.llm.warc import read_archives, with_original, write_archives
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    documents_from_texts,
    generate_text,
)
from tests.support import (
    to_multiset,
    get_max_partition_fraction,
    collect_multiset,
    settings,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_skewed_join_key_is_split_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = join_materialized(df, lookup_df, "key", "left", hot_rows=500)
    keys = [0 if row_id % 3 == 0 else row_id for row_id in range(30_000)]
    expected = [
        (key, row_id, None if key % 2 else key + 1) for row_id, key in enumerate(keys)
    ]
    assert collect_multiset(joined_df) == to_multiset(expected)
    assert get_max_partition_fraction(joined_df, F.col("key") == 0) < 0.3


def test_lookup_handles_null_keys_and_conflicting_columns(spark):
    schema = "key string, row int, entry int, _task map<int, int>"
    df = spark.createDataFrame(
        [(None, 1, 2, {}), ("a", 3, 4, None), ("b", 5, 6, {})], schema
    )
    lookup_df = spark.createDataFrame([(None, 7), ("a", 8)], "name string, row int")
    joined_df = with_lookup_struct(df, "key", lookup_df, "name", "found")
    assert joined_df.columns == [*df.columns, "found"]
    assert collect_multiset(
        joined_df.select("key", "row", "entry", "found.row")
    ) == to_multiset([(None, 1, 2, 7), ("a", 3, 4, 8), ("b", 5, 6, None)])


def test_skewed_source_meets_target_and_is_split_across_partitions(spark):
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'few', NULL) AS source"
    )
    mixed_df = plan_mix(
        docs, F.lit(1), named_weights({None: 3, "few": 1}), [0.1]
    ).mixed(docs, 0.1)
    assert collect_multiset(mixed_df.groupBy("source").count()) == to_multiset(
        [(None, 30_000), ("few", 10_000)]
    )
    assert get_max_partition_fraction(mixed_df, F.col("source").isNull()) < 0.3


def test_hot_page_revisit_records_are_split_across_write_tasks(spark, tmp_path):
    html = F.rpad(F.expr("if(id % 4 = 0, id, 1)").cast("string"), 100, "x")
    pages = spark.range(12_000).select("id", F.lit("http://a.example/"), html)
    write_archives(pages.toDF("page_id", "url", "html"), str(tmp_path / "out"))
    records = with_original(read_archives(spark, str(tmp_path / "out")), ["page_id"])
    assert collect_multiset(
        records.groupBy("record_type", "original.page_id").count()
    ) == to_multiset([("response", None, 3_001), ("revisit", "1", 8_999)])
    file_sizes = [path.stat().st_size for path in tmp_path.glob("out/*-c000.warc.gz")]
    assert not list(tmp_path.glob("out/*-c001.warc.gz")) and max(
        file_sizes
    ) < 0.3 * sum(file_sizes)


def test_distinguishes_near_duplicates_from_shared_boilerplate(spark):
    base_text = generate_text(1, 300)
    boilerplate = generate_text(2, 100)
    texts = [base_text] * 30 + [
        replace_random_words(base_text, 1, seed) for seed in range(30)
    ]
    texts += [f"{boilerplate} {generate_text(100 + seed, 40)}" for seed in range(60)]
    rows_by_id = collect_by_id(
        cluster_near_duplicates(documents_from_texts(spark, texts))
    )
    assert [rows_by_id[doc_id]["class_id"] for doc_id in range(120)] == [0] * 60 + list(
        range(60, 120)
    )
