"""Vectorised conversions between Arrow columns and flat NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Texts are processed in slices of about this size, regardless of the Arrow batch size.
SLICE_BYTES = 2 * 2**20


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be of bounded size, like a vocabulary file. Workers
    reuse a broadcast value across tasks, and the cached result has the same lifetime.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of total size at most ``limit``. An oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``SLICE_BYTES`` each."""
    return bounded_slices(np.diff(flatten_bytes(values)[1]), SLICE_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column without nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = _combine_chunks(values.cast(pa.large_binary()))
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but interpret each binary value as a NumPy array of ``dtype``."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and list offsets of a numeric list column without nulls."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and offsets. Inverse of ``flatten_values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, byte_offsets.buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
