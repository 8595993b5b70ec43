"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, excluding each slice's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for batch_slice in _split_on_key_change(batch, cumulative_bytes // max_bytes):
            yield batch_slice
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by a sorted column into (key, batch iterator) pairs, without materializing a whole group."""
    slices = (
        batch_slice
        for batch in batches
        for batch_slice in _split_on_key_change(batch, batch[column].to_numpy())
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def _split_on_key_change(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    offsets = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(offsets)
        if end > start
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of n non-null strings and their n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from ``data`` split at ``offsets``, which are measured in elements."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def gather_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each segment delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, where segments are delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_python_strings(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to Python strings. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
