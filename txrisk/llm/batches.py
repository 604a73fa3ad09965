"""Helpers for running NumPy code on size-limited slices of Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Small enough for the arrays derived from a slice to fit in the CPU cache.
MAX_SLICE_BYTES = 2**19

MAX_BATCH_BYTES = 6 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``MAX_BATCH_BYTES``, unless the session already configures a limit.

    Spark's default suits short rows. A batch of whole documents is buffered several times off-heap,
    which would use a few hundred MB per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def split_batch(batch: pa.Array | pa.RecordBatch, max_bytes: int) -> Iterator:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or is a single row. Preserves row order."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def iter_batch_slices(batches: Iterator, max_bytes: int) -> Iterator:
    """Yield the :func:`split_batch` slices of all batches, then release unused memory, since the worker outlives its task."""
    for batch in batches:
        yield from split_batch(batch, max_bytes)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one slice at a time. It must return one result per input value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_batch_slices(batches, max_bytes))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, return_type)(input_col)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unpack_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values (the inverse of :func:`make_list_array`). Null lists are treated as empty."""
    return (
        lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy()),
        list_array.flatten(),
    )
