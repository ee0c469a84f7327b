"""Connected components over the bounded set of edges that a task buffers in memory."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

MAX_BUFFERED_BATCHES = 32


def label_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the smallest node in each one's connected component."""
    nodes, endpoint_idx = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoint_idx.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def offer_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a candidate ``leader`` per ``node``: the lowest-``draw`` node in its local component.

    Components use only the buffered edges. Each edge has endpoints ``a`` and ``b`` with priorities
    ``draw_a`` and ``draw_b``, which must be unique across nodes.
    """
    for buffered in batched(batches, MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(buffered)
        a, b, draw_a, draw_b = (
            edges[name].to_numpy() for name in ("a", "b", "draw_a", "draw_b")
        )
        draws, min_draws = label_components(draw_a, draw_b)
        _, first_idx = np.unique(np.concatenate([draw_a, draw_b]), return_index=True)
        nodes = np.concatenate([a, b])[first_idx]
        leaders = nodes[np.searchsorted(draws, min_draws)]
        yield pa.record_batch({"node": nodes, "leader": leaders, "draw": min_draws})
