"""Vectorized varint encoding of many short runs of integer rows into one binary column.

Each value uses one byte per seven bits, most significant first. Every byte except the last has its
high (continuation) bit set.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from martwright.llm.kernels.batches import (
    flatten_binary_array,
    lengths_to_offsets,
    build_binary_array,
)

CONTINUATION_BIT = 0x80
# Rows processed per chunk, sized to keep the working set in the CPU cache.
STRIDE = 1 << 15


def encode_runs(columns: Sequence[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Encode the rows between each pair of consecutive ``bounds`` as one binary value."""
    chunks = [np.empty(0, np.uint8)]
    row_sizes = [np.empty(0, np.int64)]
    for start in range(0, bounds[-1], STRIDE):
        rows = np.stack(
            [column[start : start + STRIDE] for column in columns], 1, dtype=np.int64
        )
        data, offsets = _encode(rows.ravel().view(np.uint64))
        chunks.append(data)
        row_sizes.append(np.diff(offsets[:: len(columns)]))
    return build_binary_array(
        np.concatenate(chunks), lengths_to_offsets(np.concatenate(row_sizes))[bounds]
    )


def decode_runs(
    runs: pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode runs into ``num_columns`` concatenated columns and each run's row bounds."""
    data, offsets = flatten_binary_array(runs.cast(pa.large_binary()).combine_chunks())
    ends = np.flatnonzero(data < CONTINUATION_BIT).reshape(-1, num_columns)
    columns = np.empty((num_columns, len(ends)), np.int64)
    for start in range(0, len(ends), STRIDE):
        for column, column_ends in zip(columns, ends[start : start + STRIDE].T):
            column[start : start + STRIDE] = _decode(data, column_ends)
    return columns, np.searchsorted(ends[:, 0], offsets)


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint bytes and each value's start offset, followed by the final end offset."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[1:] - 1
    data[positions] = values.astype(np.uint8) & CONTINUATION_BIT - 1
    while len(multibyte := np.flatnonzero(values >= CONTINUATION_BIT)):
        values = values[multibyte] >> 7
        positions = positions[multibyte] - 1
        data[positions] = values.astype(np.uint8) | CONTINUATION_BIT
    return data, offsets


def _decode(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode varints ending at ``ends``. Index -1 safely wraps to the last byte, a terminator."""
    values = (data[ends] & CONTINUATION_BIT - 1).astype(np.int64)
    prev_positions = ends - 1
    if len(multibyte := np.flatnonzero(data[prev_positions] >= CONTINUATION_BIT)):
        values[multibyte] |= _decode(data, prev_positions[multibyte]) << 7
    return values
