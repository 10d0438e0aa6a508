"""Apply user-defined Python functions to rows, partitions and key groups.

Use these operators for logic that cannot be written as a column expression. Rows stream to and
from the Python workers in bounded Arrow batches, so a partition or key group is never fully
materialized in memory.
"""

from __future__ import annotations

import math
import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, compress, groupby, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyloom.session import get_parallelism

Batches = Iterator[pa.RecordBatch]
Sink = Callable[[int, Iterator[tuple]], None]

MAX_OPEN_STATES = 500_000

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregation that reduces values to one row.

    ``start`` is the identity state, copied for each use. ``update(state, value)`` and
    ``merge(state, state)`` return the new state, and must not depend on the order of the values.
    ``finish(state)`` returns a tuple matching ``schema``. States must be picklable.
    """

    start: Any
    update: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def map_rows(
    df: DataFrame,
    column: str,
    mapping: Callable[[Any], tuple],
    schema: str,
    test: Callable[[Any], bool] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``mapping`` to each value of ``column`` that passes the optional ``test`` predicate.

    The output has the ``keep`` columns followed by the mapped columns.
    """
    input_df, added_schema, output_schema = _prepare_input_and_schemas(
        df, column, schema, keep
    )
    row_type = pa.struct(added_schema)

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            *keep_cols, value_col = batch.columns
            values = _to_values(value_col)
            if test is not None:
                matches = list(map(bool, map(test, values)))
                mask = pa.array(matches, pa.bool_())
                keep_cols, values = [c.filter(mask) for c in keep_cols], compress(
                    values, matches
                )
            mapped = pa.array(list(map(mapping, values)), row_type)
            yield pa.RecordBatch.from_arrays(
                keep_cols + mapped.flatten(), names=output_schema.names
            )

    return input_df.mapInArrow(map_batches, output_schema)


def expand_rows(
    df: DataFrame,
    column: str,
    expand: Callable[[Any], Iterable[tuple]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per tuple from ``expand(value)``, prefixed with the ``keep`` columns."""
    input_df, added_schema, output_schema = _prepare_input_and_schemas(
        df, column, schema, keep
    )
    indexed_schema = added_schema.insert(0, pa.field("origin", pa.int32()))

    def expand_batches(batches: Batches) -> Batches:
        for batch in batches:
            *keep_cols, value_col = batch.columns
            rows = (
                (source_index, *row)
                for source_index, value in enumerate(_to_values(value_col))
                for row in expand(value)
            )
            for expanded in to_batches(rows, indexed_schema):
                source_indices, *added_cols = expanded.columns
                repeated = [c.take(source_indices) for c in keep_cols]
                yield pa.RecordBatch.from_arrays(
                    repeated + added_cols, names=output_schema.names
                )

    return input_df.mapInArrow(expand_batches, output_schema)


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``transform(rows)`` once per partition. It receives named tuples and yields tuples."""
    return map_partitions_with_index(df, lambda _, rows: transform(rows), schema)


def map_partitions_with_index(
    df: DataFrame,
    transform: Callable[[int, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``transform(index, rows)`` once per partition, passing the partition index."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    column_names = df.columns

    def transform_batches(batches: Batches) -> Batches:
        rows = map(
            namedtuple("Record", column_names, rename=True)._make, _to_rows(batches)
        )
        return to_batches(
            transform(TaskContext.get().partitionId(), rows), arrow_schema
        )

    return df.mapInArrow(transform_batches, output_schema)


def foreach_partition(df: DataFrame, sink: Sink) -> None:
    """Call ``sink(index, rows)`` on the workers, once per partition.

    Spark retries with the same index if a task fails or its executor is lost, so the sink should
    be idempotent: overwrite by index rather than append. See ``sources.partition_files``.
    """

    def write_partition(index: int, rows: Iterator[tuple]) -> tuple:
        sink(index, rows)
        return ()

    sink_df = map_partitions_with_index(df, write_partition, "nothing int")
    sink_df.write.format("noop").mode("append").save()


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    aggregator: Aggregator,
    max_open_states: int = MAX_OPEN_STATES,
) -> DataFrame:
    """Aggregate each key's values, including nulls, into one row using ``aggregator``.

    Rows are combined map-side into one state per key, so a hot key shuffles a few partial states
    instead of its rows. Spark first sorts each partition by key hash, spilling to disk if needed,
    so a state is emitted as soon as its key ends and Python memory does not grow with key
    cardinality. Only keys with the same hash are buffered together, up to ``max_open_states``.
    Keys may be nested and follow ``groupBy`` equality: null equals null and NaN equals NaN.
    """
    pairs = df.select(*keys, F.col(value).alias("_value"))
    key_fields = pairs.schema.fields[:-1]
    partial_schema = StructType([*key_fields, StructField("_state", BinaryType())])
    output_schema = StructType([*key_fields, *StructType.fromDDL(aggregator.schema)])
    partial_arrow = to_arrow_schema(partial_schema)
    output_arrow = to_arrow_schema(output_schema)
    key_fn = tuple if all(map(_is_python_comparable, key_fields)) else _normalize_key

    def update(batches: Batches) -> Batches:
        states = _partial_states(_to_runs(batches), aggregator, key_fn, max_open_states)
        return to_batches(
            ((*key, pickle.dumps(state)) for key, state in states), partial_arrow
        )

    def merge(batches: Batches) -> Batches:
        return to_batches(
            _merge_partial_states(_to_runs(batches), aggregator, key_fn), output_arrow
        )

    return (
        pairs.select(F.xxhash64(*keys).alias("_key_hash"), "*")
        .sortWithinPartitions("_key_hash")
        .mapInArrow(update, partial_schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge, output_schema)
    )


def combine_all(df: DataFrame, value: str, aggregator: Aggregator) -> DataFrame:
    """Aggregate all values, including nulls, into exactly one row using ``aggregator``.

    Each task reduces its rows to one partial state, and the states are merged in a two-level tree
    aggregation. Input rows are never shuffled, and each task merges only a fraction of the states.
    """
    pickled_start = pickle.dumps(aggregator.start)

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        values = (value for (value,) in rows)
        yield (
            pickle.dumps(
                reduce(aggregator.update, values, pickle.loads(pickled_start))
            ),
        )

    def merge(rows: Iterator[tuple]) -> Any:
        states = (pickle.loads(state) for (state,) in rows)
        return reduce(aggregator.merge, states, pickle.loads(pickled_start))

    spark, schema = df.sparkSession, "state binary"
    states = map_partitions(df.select(value), aggregate_partition, schema)
    repartitioned = states.repartition(math.isqrt(get_parallelism(spark)))
    merged = map_partitions(
        repartitioned, lambda rows: [(pickle.dumps(merge(rows)),)], schema
    )
    # Add the identity state so that the final task runs even on empty input.
    final = merged.union(
        spark.range(0, 1, 1, 1).select(F.lit(pickled_start))
    ).repartition(1)
    return map_partitions(
        final, lambda rows: [aggregator.finish(merge(rows))], aggregator.schema
    )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Pack tuples into Arrow batches of bounded size."""
    row_iter, row_type = iter(rows), pa.struct(schema)
    while chunk := list(islice(row_iter, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _prepare_input_and_schemas(
    df: DataFrame, column: str, schema: str, keep: Sequence[str]
) -> tuple[DataFrame, pa.Schema, StructType]:
    """Return the projected input, the Arrow schema of the added columns, and the output schema."""
    input_df = df.select(*keep, F.col(column).alias("_value"))
    added = StructType.fromDDL(schema)
    return (
        input_df,
        to_arrow_schema(added),
        StructType(input_df.schema.fields[:-1] + added.fields),
    )


def _to_rows(batches: Batches) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*map(_to_values, batch.columns)) for batch in batches
    )


def _to_runs(batches: Batches) -> Iterator[tuple[tuple, list]]:
    """Yield (key, values) for each run of consecutive (*key, value) rows with the same key.

    Runs do not span batches. Boundaries are detected in Arrow, so only the first key of each run
    is converted to a Python object.
    """
    for batch in filter(len, batches):
        *key_cols, value_col = batch.columns
        key_changed = reduce(np.logical_or, map(_change_mask, key_cols))
        run_starts = np.flatnonzero(np.append(True, key_changed))
        keys = zip(*(_to_keys(column.take(run_starts)) for column in key_cols))
        values = _to_values(value_col)
        run_bounds = pairwise([*run_starts.tolist(), len(values)])
        yield from zip(keys, (values[start:end] for start, end in run_bounds))


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return whether each value after the first differs from the previous one (null-safe)."""
    previous, current = column[:-1], column[1:]
    null_mismatch = pc.xor(previous.is_null(), current.is_null())
    if pa.types.is_string(column.type) or pa.types.is_primitive(column.type):
        return np.asarray(pc.coalesce(pc.not_equal(previous, current), null_mismatch))
    if pa.types.is_struct(column.type):
        return reduce(
            np.logical_or,
            map(_change_mask, column.flatten()),
            np.asarray(null_mismatch),
        )
    return np.array([prev != curr for prev, curr in pairwise(column.to_pylist())], bool)


def _to_keys(column: pa.Array) -> list:
    """Like :func:`_to_values`, but convert structs to tuples so that they are hashable."""
    if not (pa.types.is_struct(column.type) and column.type.num_fields):
        return _to_values(column)
    keys = zip(*map(_to_keys, column.flatten()))
    return [
        None if is_null else key
        for key, is_null in zip(keys, np.asarray(column.is_null()))
    ]


def _to_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list with None for null, using fast paths for common types."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        return column.to_pandas(integer_object_nulls=True).tolist()
    if pa.types.is_date(column.type):
        encoded = column.dictionary_encode(null_encoding="encode")
        return np.array(encoded.dictionary.to_pylist(), object)[
            encoded.indices.to_numpy()
        ].tolist()
    if (
        pa.types.is_struct(column.type)
        and column.type.num_fields
        and not column.null_count
    ):
        field_names = [field.name for field in column.type]
        return [
            dict(zip(field_names, row))
            for row in zip(*map(_to_values, column.flatten()))
        ]
    return column.to_pylist()


def _is_python_comparable(field: StructField) -> bool:
    """Return whether this field's values are hashable in Python and follow Spark's equality."""
    if isinstance(field.dataType, StructType):
        return len(field.dataType) > 0 and all(
            map(_is_python_comparable, field.dataType)
        )
    return isinstance(field.dataType, (StringType, IntegralType))


def _normalize_key(value: Any) -> Any:
    """Convert a key to a hashable value whose equality matches Spark's grouping semantics."""
    if isinstance(value, dict):
        return tuple(map(_normalize_key, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_key, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _partial_states(
    runs: Iterator[tuple],
    aggregator: Aggregator,
    key_fn: Callable,
    max_open_states: int,
) -> Iterator[list]:
    """Aggregate hash-sorted ((hash, *key), values) runs into partial [key, state] pairs."""
    pickled_start = pickle.dumps(aggregator.start)
    open_states = {}
    current_hash = None
    for (key_hash, *key_values), values in runs:
        key = key_fn(key_values)
        if (entry := open_states.get(key)) is None:
            if key_hash != current_hash or len(open_states) >= max_open_states:
                yield from open_states.values()
                open_states, current_hash = {}, key_hash
            entry = open_states[key] = [key_values, pickle.loads(pickled_start)]
        entry[1] = reduce(aggregator.update, values, entry[1])
    yield from open_states.values()


def _merge_partial_states(
    sorted_runs: Iterator[tuple], aggregator: Aggregator, key_fn: Callable
) -> Iterator[tuple]:
    for _, runs in groupby(sorted_runs, key=lambda run: key_fn(run[0])):
        key, first_states = next(runs)
        remaining_states = chain.from_iterable(states for _, states in runs)
        state = reduce(
            aggregator.merge, map(pickle.loads, chain(first_states, remaining_states))
        )
        yield (*key, *aggregator.finish(state))
