"""Test exactly-once batch writes to keyed and append-only tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.sources.local_lists import from_rows
from tallyloom.sources.stored_tables import AppendOnlyTable, KeyedTable
from tests.support import collect_multiset, stop_at_commit

SCHEMA = "key bigint, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def get_partition_dirs(table: KeyedTable) -> set[str]:
    return {file.rpartition("/")[0] for file in table.read().inputFiles()}


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a job restart."""
    return lambda **options: KeyedTable(spark, str(tmp_path), SCHEMA, add_up, **options)


@pytest.fixture
def batch(spark):
    return lambda *keys: from_rows(spark, [(key, 1) for key in keys], SCHEMA).coalesce(
        1
    )


def test_merge_upserts_rows_and_skips_replayed_batches(open_table, batch):
    assert open_table().read().collect() == []
    assert open_table().merge("a", batch(1, None))
    assert open_table().merge("empty", batch())
    assert open_table().merge("b", batch(None, 3))
    assert not open_table().merge("a", batch(1, None))
    assert collect_multiset(open_table().read()) == Counter([(1, 1), (None, 2), (3, 1)])
    assert len(get_partition_dirs(open_table())) == 1


def test_large_table_is_compacted_only_after_deltas_accumulate(open_table, batch):
    table = open_table()
    table.merge("large", batch(*range(20_000)))
    base_dirs = get_partition_dirs(table)
    for batch_id in range(3):
        table.merge(f"small {batch_id}", batch(7, -1))
    assert base_dirs < get_partition_dirs(table)
    assert len(get_partition_dirs(table)) == 2
    assert collect_multiset(table.read().filter("n > 1")) == Counter([(7, 4), (-1, 3)])

    table.merge("another large", batch(*range(20_000, 30_000)))
    assert len(get_partition_dirs(table)) == 1
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (30_001, 30_006)


def test_failure_before_commit_leaves_table_unchanged(open_table, batch):
    open_table().merge("a", batch(1))
    with stop_at_commit(1), pytest.raises(OSError, match="stopped"):
        open_table().merge("b", batch(1, 2))
    assert open_table().read().collect() == [(1, 1)]
    assert open_table().merge("b", batch(1, 2))
    assert collect_multiset(open_table().read()) == Counter([(1, 2), (2, 1)])


def test_replace_overwrites_all_rows(open_table, batch):
    open_table().replace(batch(0, 1))
    open_table().replace(batch(2))
    assert open_table().read().collect() == [(2, 1)]


def test_cleanup_removes_only_old_versions_from_current_run(
    open_table, batch, tmp_path
):
    open_table().merge("earlier run", batch(0, 1))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = open_table(remember=1)
    for batch_id in range(6):
        table.merge(str(batch_id), batch(0, 1))
    assert not table.merge("5", batch(0, 1))
    assert collect_multiset(table.read()) == Counter([(0, 7), (1, 7)])
    assert str(previous_run_dir) in table.obsolete_paths()
    assert len(list((tmp_path / "commits").glob("[0-9]*"))) == 4
    assert len(list((tmp_path / "data").iterdir())) == 4


def test_append_keeps_duplicate_rows_and_skips_replayed_batches(spark, batch, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    with stop_at_commit(1), pytest.raises(OSError, match="stopped"):
        table.append("a", batch(1))
    assert table.read().collect() == []
    assert [table.append(batch_id, batch(1)) for batch_id in ("a", "b/c", "a")] == [
        True,
        True,
        False,
    ]
    assert table.read().collect() == [(1, 1), (1, 1)]
