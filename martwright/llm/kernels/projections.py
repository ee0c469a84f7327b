"""Random-projection LSH for unit vectors, and exact cosine similarity within a tile."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from martwright.kernels.graphs import label_components
from martwright.llm.kernels.batches import (
    lengths_to_offsets,
    iter_group_aligned_batches,
)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, non-zero vectors and return flattened float64 values with offsets."""
    values, offsets = _flatten_lists(vectors)
    starts, dims = offsets[:-1], np.diff(offsets)
    # Scale by the largest component first so that squaring does not overflow or underflow.
    values = values.astype(np.float64) / np.maximum.reduceat(
        np.abs(values), starts
    ).repeat(dims)
    return (
        values / np.sqrt(np.add.reduceat(values * values, starts)).repeat(dims),
        offsets,
    )


def hash_to_grid_cells(
    vectors: pa.Array,
    num_tables: int,
    num_projections: int,
    cell_width: float,
    seed: int,
) -> pa.Array:
    """Return a 64-bit hash of each vector's grid cell in each LSH table."""
    values, offsets = normalize_vectors(vectors)
    dims = np.diff(offsets)
    hashes = np.empty((len(dims), num_tables), np.int64)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        unit_vectors = values[offsets[rows, None] + np.arange(dim)]
        rng = np.random.default_rng([seed, dim])
        for table in range(num_tables):
            directions = rng.standard_normal((dim, num_projections))
            coords = np.floor(
                unit_vectors @ directions / cell_width + rng.random(num_projections)
            )
            salt, *multipliers = rng.integers(-(2**63), 2**63, num_projections + 1) | 1
            hashes[rows, table] = coords.astype(np.int64) @ np.array(multipliers) + salt
    return pa.ListArray.from_arrays(
        np.arange(len(dims) + 1) * num_tables, hashes.ravel()
    )


def link_vectors(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Find similar vectors in each tile and aggregate matches per node instead of emitting pairs.

    Each matched ``node`` gets ``links``, the sum of its neighbors' ``copies``, and the ``root`` of
    its connected component. Pairs that share an ``earlier`` bucket are skipped as already counted.
    """
    for batch, bounds in iter_group_aligned_batches(batches, ["bucket", "tile"]):
        nodes, copies, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        values, value_offsets = normalize_vectors(batch["embedding"])
        prior_buckets, prior_offsets = _flatten_lists(batch["earlier"])
        link_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        for start, end in pairwise(bounds.tolist()):
            if end - start < 2:
                continue
            unit_vectors = values[value_offsets[start] : value_offsets[end]].reshape(
                end - start, -1
            )
            src, dst = _find_similar_pairs(unit_vectors, sides[start:end], min_cosine)
            if not len(src):
                continue
            tile_prior_buckets = prior_buckets[
                prior_offsets[start] : prior_offsets[end]
            ].reshape(end - start, -1)
            for buckets in tile_prior_buckets.T:
                is_new_pair = buckets[src] != buckets[dst]
                src, dst = src[is_new_pair], dst[is_new_pair]
            src, dst = src + start, dst + start
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            linked_rows, root_rows = label_components(src, dst)
            roots[linked_rows] = nodes[root_rows]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return similar row pairs: across sides for a two-sided tile, otherwise among all rows."""
    if sides[0] == 0:
        src, dst = np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
        return src[src < dst], dst[src < dst]
    split = np.searchsorted(sides, 0)
    src, dst = np.nonzero(unit_vectors[:split] @ unit_vectors[split:].T >= min_cosine)
    return src, dst + split
