"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, by default ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path on the driver or a URL on any file system Spark supports.

    Workers receive the content by broadcast and do not need a copy of the file.
    """
    if urlparse(path).scheme:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()
