"""Parquet tables with exactly-once batch writes, for use without a transactional table format.

Each write puts its rows in a new directory under ``data/``, then publishes a small commit file
under ``commits/`` that adds them to the table. Rows and batch id are therefore committed
atomically, and nothing is overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom import folders

Transform = Callable[[DataFrame], DataFrame]

# Compact an existing part with new rows unless it is more than this many times their size.
_MAX_REWRITE_RATIO = 4
# Retain recent versions so their DataFrames stay readable after newer commits.
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class _Commit:
    """A keyed table version: its batch ids and the size in bytes of each part, oldest first."""

    version: int = 0
    batches: list[str] = field(default_factory=list)
    parts: dict[str, int] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"commits/{self.version:012d}.json"


class KeyedTable:
    """A table with one row per key. It is empty until the first write.

    ``combine`` reduces each key to one row and must be associative and commutative; the default
    assumes unique keys. ``remember`` limits how many recent batch ids are kept for deduplication.
    ``arrange`` sets the row layout before each write. ``partition_by`` names the partition columns,
    which must come last in the schema. A writer only cleans up old versions that it wrote itself;
    :meth:`obsolete_paths` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform = lambda df: df,
        remember: int | None = None,
        arrange: Transform = lambda df: df,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._remember = remember
        self._arrange = arrange
        self._partition_by = list(partition_by)
        self._own_paths = folders.OutputPathTracker(spark, path)
        self._own_commits: deque[_Commit] = deque(maxlen=_RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._read(self._latest().parts)

    def merge(self, batch_id: str, updates: DataFrame) -> bool:
        """Upsert a batch. Return False if it has already been committed.

        ``updates`` must have one row per key. A small batch does not rewrite a large table: it is
        stored separately and merged on read until enough data accumulates for compaction. Both
        the number of rewrites per row and the number of parts to read are thus logarithmic.
        """
        latest = self._latest()
        if batch_id in latest.batches:
            return False
        old_parts = dict(latest.parts)
        new_parts = self._write(updates)
        while old_parts and next(
            reversed(old_parts.values())
        ) <= _MAX_REWRITE_RATIO * sum(new_parts.values()):
            new_parts.update([old_parts.popitem()])
        if len(new_parts) > 1:
            new_parts = self._write(self._read(new_parts))
        batch_ids = deque([*latest.batches, batch_id], maxlen=self._remember)
        self._publish(
            _Commit(latest.version + 1, list(batch_ids), old_parts | new_parts)
        )
        return True

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(_Commit(self._latest().version + 1, [], self._write(df)))

    def obsolete_paths(self) -> list[str]:
        """List directories unused by the current version. Only delete them when no writer runs."""
        all_parts = {
            f"data/{name}"
            for name in folders.list_names(self._spark, f"{self._path}/data")
        }
        return sorted(
            f"{self._path}/{part}" for part in all_parts - self._latest().parts.keys()
        )

    def _latest(self) -> _Commit:
        commit_files = folders.list_names(self._spark, f"{self._path}/commits")
        if not commit_files:
            return _Commit()
        text = folders.read_small_file(
            self._spark, f"{self._path}/commits/{commit_files[-1]}"
        )
        return _Commit(**json.loads(text))

    def _read(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{part}" for part in parts]
        reader = self._spark.read.schema(self._schema)
        if len(paths) <= 1:
            return reader.parquet(*paths)
        return self._combine(reduce(DataFrame.union, map(reader.parquet, paths)))

    def _write(self, df: DataFrame) -> dict[str, int]:
        part = self._own_paths.new_name("data/rows")
        self._arrange(df).write.partitionBy(self._partition_by).parquet(
            f"{self._path}/{part}"
        )
        return {part: folders.get_size_bytes(self._spark, f"{self._path}/{part}")}

    def _publish(self, commit: _Commit) -> None:
        self._own_paths.publish(commit.file, json.dumps(asdict(commit)))
        self._own_commits.append(commit)
        live_paths = {
            name
            for recent in self._own_commits
            for name in (recent.file, *recent.parts)
        }
        self._own_paths.remove_all_but(live_paths)


class AppendOnlyTable(KeyedTable):
    """An append-only table whose batches are compacted without merging rows by key."""

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Append a batch. Return False if it has already been committed."""
        return self.merge(batch_id, df)
