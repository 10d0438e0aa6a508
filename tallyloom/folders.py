"""File system utilities for any storage Spark can access: local disk, HDFS or an object store."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder inside the shared ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is invisible to the others and is lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory, without creating that path."""
    return f"{checkpoint_root(spark)}/{unique_name(label)}"


def unique_name(label: str) -> str:
    """Return ``label`` with a UUID suffix, so the name is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def validate_output_paths(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if an output path already exists or is given more than once."""
    qualified_paths = [qualify_path(spark, path) for path in paths if path is not None]
    if len(set(qualified_paths)) < len(qualified_paths):
        raise ValueError(f"output paths must differ: {qualified_paths}")
    for path in qualified_paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones that Spark readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fail if the destination exists."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a metadata file. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(
        spark, unique_name(f"{path.rpartition('/')[0]}/_draft")
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        fs.delete(staging_path, False)
        raise FileExistsError(f"another writer has created {path}")


class OutputPathTracker:
    """Tracks the paths this run creates in a directory, so cleanup deletes only those."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new_name(self, label: str) -> str:
        """Generate and track a unique name in the directory for the caller to write to."""
        name = unique_name(label)
        self._names.add(name)
        return name

    def publish(self, name: str, text: str) -> None:
        """Create and track a metadata file in the directory. Fail if it already exists."""
        publish_small_file(self._spark, f"{self._parent}/{name}", text)
        self._names.add(name)

    def remove_all_but(self, kept: set[str]) -> None:
        """Delete all tracked paths except those named in ``kept``."""
        for name in self._names - kept:
            fs, hadoop_path = _get_fs_and_path(self._spark, f"{self._parent}/{name}")
            fs.delete(hadoop_path, True)
        self._names &= kept


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects; PySpark has no file API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
