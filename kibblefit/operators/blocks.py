"""Aggregations whose state is a NumPy vector.

Model fitting sums matrix products over the rows. SQL aggregates would need one expression per matrix entry;
here each task multiplies whole Arrow batches and emits a single vector, which is several times faster.
As with any Spark aggregation, only those partial results leave a task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

import kibblefit
from kibblefit.operators.frames import to_arrow_table
from kibblefit.operators.layout import choose_partition_count

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(kibblefit)

SummariseFn = Callable[[np.ndarray], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Caps the number of partial results merged by the driver or a single task, regardless of input size.
MAX_TASKS = 16_384

_STATE_FIELD = StructField("state", BinaryType())
_DIRECTLY_MERGED_NUMBERS = 1_000_000
_MAX_COLLECTED_VALUES = 16_000_000
_PARTIALS_PER_MERGE_TASK = 64
_MAX_MERGE_TASKS = 16
_GROUPING_BATCH_ROWS = 200_000
_GROUPS_HELD_AT_ONCE = 20_000


def aggregate_blocks(
    rows: DataFrame,
    summarise_fn: SummariseFn,
    merge_fn: MergeFn = np.add,
    merge_tasks: int | None = None,
) -> np.ndarray | None:
    """Apply ``summarise_fn`` to each batch as a float matrix and merge the results. Return None for empty input.

    If ``merge_tasks`` is set, that many tasks merge the partial results first, which suits long vectors.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_to_batch(
            (
                summarise_fn(_columns_to_matrix(batch.columns))
                for batch in batches
                if batch.num_rows
            ),
            merge_fn,
        )

    partials_df = rows.coalesce(MAX_TASKS).mapInArrow(
        summarise_partition, StructType([_STATE_FIELD])
    )
    if merge_tasks:
        return merge_states(partials_df.repartition(merge_tasks), merge_fn)
    return _collect_and_merge(partials_df, merge_fn)


def choose_merge_task_count(n_rows: int | None, state_size: int) -> int | None:
    """Choose ``merge_tasks`` from the row count and state vector length, or None to merge directly on the driver.

    If the row count is unknown, return None only if :data:`MAX_TASKS` partial results could be collected safely.
    """
    if n_rows is None:
        return (
            None
            if MAX_TASKS * state_size <= _MAX_COLLECTED_VALUES
            else _MAX_MERGE_TASKS
        )
    n_partials = choose_partition_count(n_rows)
    if n_partials * state_size <= _DIRECTLY_MERGED_NUMBERS:
        return None
    return min(math.ceil(n_partials / _PARTIALS_PER_MERGE_TASK), _MAX_MERGE_TASKS)


def aggregate_groups(
    rows: DataFrame, summarise_fn: SummariseFn, merge_fn: MergeFn = np.add
) -> DataFrame:
    """Like :func:`aggregate_blocks`, but group by the first column and return one row per key with its ``state``.

    Each task pre-aggregates its own rows. Only the partial states are shuffled, and they are merged
    one at a time, so a group can be of any size.
    """
    key_field = StructField(rows.columns[0], rows.schema[0].dataType)
    schema = StructType([key_field, _STATE_FIELD])
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states_by_key: dict[Any, np.ndarray] = {}
        for table in _coalesce_batches(batches):
            for key, block in _split_blocks_by_key(table):
                state = summarise_fn(block)
                states_by_key[key] = (
                    merge_fn(states_by_key[key], state)
                    if key in states_by_key
                    else state
                )
                if len(states_by_key) >= _GROUPS_HELD_AT_ONCE:
                    yield from _serialize_keyed_states(
                        states_by_key.items(), arrow_schema
                    )
                    states_by_key = {}
        yield from _serialize_keyed_states(states_by_key.items(), arrow_schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(
            _deserialize_keyed_states(batches), key=lambda pair: pair[0]
        )
        return _serialize_keyed_states(
            (
                (key, reduce(merge_fn, (state for _, state in group)))
                for key, group in groups
            ),
            arrow_schema,
        )

    partials_df = rows.coalesce(MAX_TASKS).mapInArrow(summarise_partition, schema)
    return (
        partials_df.repartition(key_field.name)
        .sortWithinPartitions(key_field.name)
        .mapInArrow(merge_partition, schema)
    )


def merge_states(states_df: DataFrame, merge_fn: MergeFn = np.add) -> np.ndarray | None:
    """Merge the ``state`` column into a single vector. Return None for empty input."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_to_batch(
            (
                np.frombuffer(state)
                for batch in batches
                for state in batch[0].to_pylist()
            ),
            merge_fn,
        )

    partials_df = (
        states_df.select(_STATE_FIELD.name)
        .coalesce(MAX_TASKS)
        .mapInArrow(merge_partition, StructType([_STATE_FIELD]))
    )
    return _collect_and_merge(partials_df, merge_fn)


def finalize_groups(
    states_df: DataFrame,
    finalize_fn: Callable[[Any, np.ndarray], Sequence | None],
    schema: str,
) -> DataFrame:
    """Map each group's key and state to a result row on the executors, dropping groups that map to None."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = itertools.starmap(finalize_fn, _deserialize_keyed_states([batch]))
            yield from to_arrow_table(
                (row for row in results if row is not None), arrow_schema
            ).to_batches()

    return states_df.mapInArrow(finalize_partition, spark_schema)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _collect_and_merge(partials_df: DataFrame, merge_fn: MergeFn) -> np.ndarray | None:
    states = [np.frombuffer(row.state) for row in partials_df.collect()]
    return reduce(merge_fn, states) if states else None


def _columns_to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per table row, keeping the column-major layout."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def _merge_to_batch(
    states: Iterator[np.ndarray], merge_fn: MergeFn
) -> Iterator[pa.RecordBatch]:
    first_state = next(states, None)
    if first_state is not None:
        yield pa.record_batch(
            [pa.array([_serialize_state(reduce(merge_fn, states, first_state))])],
            [_STATE_FIELD.name],
        )


def _serialize_state(state: np.ndarray) -> bytes:
    return np.asarray(state, dtype=float).tobytes()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into larger tables so that each group is processed fewer times."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _GROUPING_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _split_blocks_by_key(table: pa.Table) -> Iterator[tuple[Any, np.ndarray]]:
    keys = table.column(0).combine_chunks().dictionary_encode(null_encoding="encode")
    codes = keys.indices.to_numpy()
    sorted_matrix = _columns_to_matrix(table.columns[1:])[
        np.argsort(codes, kind="stable")
    ]
    return zip(
        keys.dictionary.to_pylist(),
        np.split(sorted_matrix, np.cumsum(np.bincount(codes))[:-1]),
        strict=True,
    )


def _deserialize_keyed_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Any, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch[0].to_pylist(), map(np.frombuffer, batch[1].to_pylist()), strict=True
        )


def _serialize_keyed_states(
    states: Iterable[tuple[Any, np.ndarray]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    serialized = ((key, _serialize_state(state)) for key, state in states)
    while chunk := list(itertools.islice(serialized, _GROUPS_HELD_AT_ONCE)):
        yield from to_arrow_table(chunk, schema).to_batches()
