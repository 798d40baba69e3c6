"""Arrow batch utilities for Spark tasks: size-bounded blocks, tokenization, and grouping by consecutive keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

import kibblefit

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(kibblefit)

BLOCK_BYTES = 1024**2

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))

    def lengths(self) -> np.ndarray:
        """Return the length in bytes of each distinct word."""
        return np.diff(get_bytes_and_offsets(self.distinct)[1])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = np.diff(get_bytes_and_offsets(words)[1]) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    _, offset_buffer, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def get_items_and_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items of a list array, and the list offsets into them."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_bounded_slices(offsets: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``max_items`` items in total; a longer list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``max_bytes`` of ``text`` to bound a task's intermediate data."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            get_bytes_and_offsets(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]


def iter_key_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal, non-null ``keys``. The caller must bound the group size."""
    for batch in align_batches_to_groups(batches, keys):
        boundaries = [
            *np.flatnonzero(_key_start_mask(batch, keys)).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a run of equal ``keys`` is never split across batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(np.flatnonzero(_key_start_mask(batch, keys))[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def map_batches(
    df: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a task that yields its columns as lists, NumPy arrays or Arrow arrays."""
    _set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def cast_column(column: Sequence, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(cast_column, columns, arrow_schema)), schema=arrow_schema
                )
        release_memory()

    return df.mapInArrow(
        lambda batches: _coalesce_batches(run_task(batches)), spark_schema
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable:
    """Build a UDF that applies ``func`` to blocks of about ``max_bytes`` of text, treating null as empty."""
    _set_default_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_bounded_slices(
                    get_bytes_and_offsets(texts)[1], max_bytes
                )
            ]
        )

    return lambda text: apply_in_blocks(clean_text(text))


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one block, unless the session already configures a size.

    Text data fills Spark's default 64 MB batches, and every task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, BLOCK_BYTES * 9 // 10)


def _key_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.logical_or.reduce([run_start_mask(batch[key].to_numpy()) for key in keys])


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Combine small batches to amortize the fixed cost of sending each one to the JVM."""
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BLOCK_BYTES or len(pending) >= 1000:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
