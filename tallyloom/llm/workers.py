"""Utilities for running vectorized code in Python workers with bounded memory."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sized
from functools import partial
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

_TARGET_SLICE_SIZE = 2 * 1024 * 1024
# Fixed per-row overhead, so that slices of very small values are also bounded.
_ROW_SIZE = 512
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_LENGTH = 64


class WorkerSingleton(Generic[Built]):
    """Lazily calls ``factory(*args)`` once per Python worker and shares the result across tasks.

    The arguments are broadcast, so their size must not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *args: Any
    ) -> None:
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._slot = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self) -> Built:
        """Return this worker's instance, creating it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]


class BoundedCache(dict):
    """Memoizes ``compute`` for short keys, evicting all entries when the cache is full."""

    def __init__(
        self, compute: Callable[[Any], Any], entries: int = _CACHE_MAX_ENTRIES
    ) -> None:
        self._compute = compute
        self._entries = entries

    def __missing__(self, key: Sized) -> Any:
        value = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


def sliced_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one value per row.

    ``func`` is called on slices bounded by the size of its first argument, a string or list column.
    If the session has no Arrow batch byte limit, it is set to twice the target slice size.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    _limit_arrow_batch_size(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, so objects cached by an earlier step would otherwise stay in memory.
        gc.collect()
        for batch in batches:
            # Multiple arguments are passed as a tuple of arrays.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                result = func(*(column[row_slice] for column in columns))
                is_list = isinstance(result, list)
                yield (
                    pa.array(result, arrow_type) if is_list else result.cast(arrow_type)
                )
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but this flag stops Catalyst from inlining it at every reference.
    return F.arrow_udf(run, return_type).asNondeterministic()


def map_large_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``transform(rows)`` per partition, batching output by the size of its binary values."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_rows = (row for batch in batches for row in zip(*batch.columns))
        buffer, size = [], 0
        for row in transform(
            tuple(value.as_py() for value in row) for row in arrow_rows
        ):
            buffer.append(row)
            size += _ROW_SIZE + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if size >= _TARGET_SLICE_SIZE:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(run, schema)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about two million bytes or list elements. Values are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_SIZE
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // _TARGET_SLICE_SIZE, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit unless it is already configured.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 2 * _TARGET_SLICE_SIZE)
