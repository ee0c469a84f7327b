"""Helpers for splitting Arrow batches and viewing their columns as NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of ``items`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has under ``target_bytes`` in ``column``, excluding its last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(find_run_bounds(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def iter_group_aligned_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group bounds. Rows must be sorted by ``keys``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
        pending = [rows.slice(start) for start in bounds[-1:]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def get_or_build_cached(shared: Broadcast, build: Callable):
    """Build an object from a broadcast ``{"definition": ...}``, and cache it for later tasks.

    A Python worker retains a broadcast's value while its tasks use it, so any state the object
    accumulates in one task carries over to the next. Results must not depend on that state.
    """
    if build.__name__ not in shared.value:
        shared.value[build.__name__] = build(shared.value["definition"])
    return shared.value[build.__name__]
