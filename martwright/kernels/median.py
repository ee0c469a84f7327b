"""Geometric median of points on the sphere, pre-aggregated into a bounded number of cells."""

import numpy as np
import pyarrow as pa

# Globally distributed demand can have several local optima, so use a multi-start search.
NUM_LATTICE_STARTS = 96
NUM_TOP_WEIGHT_STARTS = 32
NUM_REFINED_STARTS = 6
MAX_ITERATIONS = 200
# Angles below this (about 6 mm on the Earth's surface) are treated as zero.
EPSILON = 1e-9


def median_point(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Return a ``region``'s geometric median as ``centre_x``, ``centre_y`` and ``centre_z``.

    Each cell has a ``weight`` and the centroid (``x``, ``y``, ``z``) of its points. The dot product
    with a centroid gives the root mean square chord to those points, which avoids underestimating
    the distance to a wide cell. Cells also include the previous centre, which is used as one of
    the starting points for Weiszfeld's algorithm.
    """
    cells = cells.sort_by(
        [("weight", "descending"), ("x", "ascending"), ("y", "ascending")]
    )
    weight = cells["weight"].to_numpy().astype(float)
    centroids = np.column_stack([cells[axis].to_numpy() for axis in "xyz"])
    prev_centre = [[cells[f"centre_{axis}"][0].as_py() for axis in "xyz"]]

    def compute_angles(centres: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(centres @ centroids.T, -1, 1))

    starts = _normalize_vectors(
        np.vstack(
            [
                prev_centre,
                centroids[:NUM_TOP_WEIGHT_STARTS],
                _fibonacci_lattice(NUM_LATTICE_STARTS),
            ]
        )
    )
    centres = starts[
        np.argsort(compute_angles(starts) @ weight, kind="stable")[:NUM_REFINED_STARTS]
    ]
    best, best_cost = centres[0], np.inf
    costs = np.full(len(centres), np.inf)
    for _ in range(MAX_ITERATIONS):
        angles = compute_angles(centres)
        costs, prev_costs = angles @ weight, costs
        if costs.min() < best_cost:
            best, best_cost = centres[costs.argmin()], costs.min()
        if np.allclose(costs, prev_costs, rtol=1e-10, atol=0):
            break
        centres = _normalize_vectors(
            (weight / np.maximum(np.sin(angles), EPSILON)) @ centroids
        )
    return pa.table(
        {"region": [key[0]], **{f"centre_{a}": [v] for a, v in zip("xyz", best)}}
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length; near-zero vectors default to the north pole."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        norms > EPSILON, vectors / np.maximum(norms, EPSILON), [0.0, 0.0, 1.0]
    )


def _fibonacci_lattice(count: int) -> np.ndarray:
    """Generate evenly distributed unit vectors along a golden-angle spiral."""
    z = 1 - (2 * np.arange(count) + 1) / count
    azimuth = np.pi * (3 - np.sqrt(5)) * np.arange(count)
    radius = np.sqrt(1 - z * z)
    return np.column_stack([radius * np.cos(azimuth), radius * np.sin(azimuth), z])
