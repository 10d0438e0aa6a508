"""Test text I/O, shared filesystem utilities, and DataFrame caching and checkpointing."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom import folders
from tallyloom.operators.layout import get_partition_count
from tallyloom.operators.reuse import checkpoint, kept
from tallyloom.sources import text
from tallyloom.sources.local_lists import from_rows
from tests.support import (
    get_physical_plan,
    collect_multiset,
    read_sorted_lines,
    settings,
    read_part_files,
)


def test_reads_lines_from_file_glob_or_directory(spark, tmp_path):
    (tmp_path / "word1.txt").write_bytes(b"a\r\n\nlast without an end")
    (tmp_path / "word2.txt").write_bytes(b"a\n")
    (tmp_path / "other.txt").write_bytes(b"b\n")

    def collect_lines(path):
        return sorted(row.line for row in text.read_lines(spark, str(path)).collect())

    assert collect_lines(tmp_path / "word1.txt") == ["", "a", "last without an end"]
    assert collect_lines(tmp_path / "word*.txt") == [
        "",
        "a",
        "a",
        "last without an end",
    ]
    assert collect_lines(tmp_path) == ["", "a", "a", "b", "last without an end"]
    assert (
        get_partition_count(text.read_lines(spark, str(tmp_path), min_partitions=5))
        == 5
    )
    assert "Exchange" not in get_physical_plan(
        text.read_lines(spark, str(tmp_path), min_partitions=2)
    )


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        ("\ufeffmarked",),
        ("\ufeffmarked",),
        ("",),
        (" \t",),
        ("a\u2028b\x85",),
        ("\0",),
    ]
    text.write_lines(
        from_rows(spark, lines, "line string").coalesce(1), f"{tmp_path}/out"
    )
    assert collect_multiset(text.read_lines(spark, f"{tmp_path}/out")) == Counter(lines)


def test_write_tuples_serializes_nulls_arrays_and_structs(spark, tmp_path):
    rows = [("a,b", [1, None], {"x": "c", "y": None}), (None, [], None)]
    df = from_rows(
        spark, rows, "key string, items array<int>, pair struct<x: string, y: int>"
    )
    text.write_tuples(df, f"{tmp_path}/out")
    assert read_sorted_lines(tmp_path / "out") == [
        "(a,b,[1,null],(c,null))",
        "(null,[],null)",
    ]
    with pytest.raises(PySparkException, match="already exists"):
        text.write_tuples(df, f"{tmp_path}/out")


def test_writes_one_file_per_partition_despite_max_records_per_file(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        text.write_lines(spark.range(0, 10, 1, 2), f"{tmp_path}/out")
    assert read_part_files(tmp_path / "out") == [list("01234"), list("56789")]


def test_read_saved_counts_splits_on_last_comma(spark, tmp_path):
    (tmp_path / "part").write_text("(a,1)\n(,2)\n((x,3),4)\n")
    counts_df = text.read_saved_counts(spark, str(tmp_path))
    assert counts_df.collect() == [("a", 1), ("", 2), ("(x,3)", 4)]


# These lines are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "line", ["", "a,1", "(a)", "(a,)", "(a,-1)", "(a,1) ", f"(a,{2**63})"]
)
def test_malformed_lines_raise_even_when_columns_are_pruned(spark, tmp_path, line):
    (tmp_path / "part").write_text(f"(a,1)\n{line}\n")
    with pytest.raises(PySparkException, match="not a saved pair"):
        text.read_saved_counts(spark, str(tmp_path)).count()


def test_output_paths_must_be_new_and_distinct(spark, tmp_path):
    folders.validate_output_paths(spark, f"{tmp_path}/a", None, f"{tmp_path}/b")
    with pytest.raises(FileExistsError):
        folders.validate_output_paths(spark, f"{tmp_path}/a", str(tmp_path))
    with pytest.raises(ValueError, match="must differ"):
        folders.validate_output_paths(spark, f"{tmp_path}/a", f"file:{tmp_path}/a/")


def test_published_file_is_never_overwritten(spark, tmp_path):
    folders.publish_small_file(spark, f"{tmp_path}/note", "\xe9")
    with pytest.raises(FileExistsError):
        folders.publish_small_file(spark, f"{tmp_path}/note", "other")
    assert folders.read_small_file(spark, f"{tmp_path}/note") == "\xe9"
    assert folders.list_names(spark, str(tmp_path)) == ["note"]


def test_cleanup_removes_only_tracked_paths(spark, tmp_path):
    tracker = folders.OutputPathTracker(spark, str(tmp_path))
    old_name = tracker.new_name("rows")
    new_name = tracker.new_name("rows")
    for name in (old_name, new_name, "foreign"):
        (tmp_path / name).mkdir()
    tracker.remove_all_but({new_name})
    assert folders.list_names(spark, str(tmp_path)) == ["foreign", new_name]


def make_session_without_checkpoints(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_explicit_checkpoint_dir():
    configured_session = make_session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert folders.checkpoint_root(configured_session) == "hdfs:///shared"
    assert "tallyloom-" in folders.checkpoint_root(
        make_session_without_checkpoints("local[2]", {})
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.checkpoint_root(make_session_without_checkpoints("yarn", {}))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(77)
    with pytest.raises(KeyError), kept(df, StorageLevel.DISK_ONLY):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        assert "InMemoryTableScan" in get_physical_plan(df.select(F.col("id") + 1))
        raise KeyError
    assert df.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize("own_folder", [False, True])
def test_checkpoint_is_readable_after_source_is_deleted(spark, tmp_path, own_folder):
    source_path = tmp_path / "input.txt"
    source_path.write_text("a\nb\n")
    checkpoint_dir = f"{tmp_path}/saved" if own_folder else None
    checkpointed_df = checkpoint(
        text.read_lines(spark, str(source_path)), checkpoint_dir
    )
    source_path.unlink()
    assert checkpointed_df.collect() == [("a",), ("b",)]
