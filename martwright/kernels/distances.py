"""Great-circle distances between a batch of points and a block of sites.

Both inputs have ``lat`` and ``lon``, and sites also have a ``site_id``. Distances are aggregated
incrementally to one row per site or per point, so the cross join is never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.functions.geo import EARTH_RADIUS_KM

# Point-site pairs per batch, sized to fit in the CPU cache.
PAIRS_PER_BATCH = 100_000
# Above this cosine (within about 13 km), arccos loses precision, so the chord is used instead.
NEAR_COSINE_THRESHOLD = 1 - 2e-6
# Differences below this are floating-point error, so the distances count as tied.
TIE_TOLERANCE_KM = 1e-8


def to_unit_vectors(locations: pa.Table) -> np.ndarray:
    """Convert each location to an (x, y, z) unit vector; missing coordinates yield NaN."""
    lat = np.radians(locations["lat"].to_numpy())
    lon = np.radians(locations["lon"].to_numpy())
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def pairwise_distances_km(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the points-by-sites matrix of great-circle distances between unit vectors."""
    cosine = points @ sites.T
    point, site = np.divmod(np.flatnonzero(cosine > NEAR_COSINE_THRESHOLD), len(sites))
    angle = np.arccos(np.clip(cosine, -1, 1, out=cosine), out=cosine)
    angle[point, site] = 2 * np.arcsin(
        np.linalg.norm(points[point] - sites[site], axis=1) / 2
    )
    return np.multiply(angle, EARTH_RADIUS_KM, out=angle)


def iter_distance_batches(
    points: pa.Table, sites: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the distances to all sites for each batch of points."""
    point_vectors = to_unit_vectors(points)
    site_vectors = to_unit_vectors(sites)
    batch_size = max(PAIRS_PER_BATCH // len(site_vectors), 1)
    for start in range(0, len(point_vectors), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, pairwise_distances_km(point_vectors[rows], site_vectors)


def distance_totals(points: pa.Table, sites: pa.Table) -> pa.Table:
    """Return the total point ``weight`` and the weighted sum of distances for each site."""
    weight = points["weight"].to_numpy()
    total_km = sum(
        weight[rows].astype(float) @ km
        for rows, km in iter_distance_batches(points, sites)
    )
    total_weights = np.full(len(sites), weight.sum())
    return pa.table(
        {"site_id": sites["site_id"], "weight": total_weights, "total_km": total_km}
    )


def regional_distance_totals(points: pa.Table, sites: pa.Table) -> pa.Table:
    """Compute ``distance_totals`` for each site using only the points in its ``region``."""
    totals = []
    for region in points["region"].unique():
        regional = [
            table.filter(pc.equal(table["region"], region)) for table in (points, sites)
        ]
        if all(map(len, regional)):
            totals.append(distance_totals(*regional))
    return (
        pa.concat_tables(totals)
        if totals
        else distance_totals(points[:1], sites[:1])[:0]
    )


def network_costs(points: pa.Table, sites: pa.Table) -> pa.Table:
    """Return the total weighted distance after adding each candidate site to the network.

    Each point uses the smaller of its current ``distance_km`` and its distance to the candidate.
    """
    weight = points["weight"].to_numpy().astype(float)
    current_km = points["distance_km"].to_numpy()[:, None]
    cost = np.zeros(len(sites))
    for rows, km in iter_distance_batches(points, sites):
        cost += weight[rows] @ np.fmin(km, current_km[rows], out=km)
    return pa.table({"site_id": sites["site_id"], "total_km": cost})


def network_gains(points: pa.Table, sites: pa.Table, margin_km: float) -> pa.Table:
    """Sum the weight, cents and weighted km saved over the points each site would capture.

    A site captures a point if it is more than ``margin_km`` closer than the existing network.
    """
    amounts = np.column_stack([points["weight"].to_numpy(), points["cents"].to_numpy()])
    current_km = points["distance_km"].to_numpy()[:, None]
    gains = np.zeros((2, len(sites)), np.int64)
    km_saved = np.zeros(len(sites))
    for rows, km in iter_distance_batches(points, sites):
        savings = np.subtract(current_km[rows], km, out=km)
        point, site = np.divmod(np.flatnonzero(savings > margin_km), len(sites))
        weight, cents = amounts[rows][point].T
        np.add.at(gains[0], site, weight)
        np.add.at(gains[1], site, cents)
        np.add.at(km_saved, site, weight * savings[point, site])
    return pa.table(
        {
            "site_id": sites["site_id"],
            "weight": gains[0],
            "cents": gains[1],
            "km_saved": km_saved,
        }
    )


def nearest_sites(points: pa.Table, sites: pa.Table) -> pa.Table:
    """Add each point's nearest ``site_id`` and ``distance_km``, breaking ties by lowest id."""
    sites = sites.sort_by("site_id")
    nearest_idx = np.empty(len(points), np.int64)
    for rows, km in iter_distance_batches(points, sites):
        nearest_idx[rows] = (
            km <= km.min(axis=1, keepdims=True) + TIE_TOLERANCE_KM
        ).argmax(axis=1)
    nearest = sites.take(nearest_idx)
    distance = _haversine_km(points, nearest)
    null_mask = np.isnan(distance)
    site_ids = pa.array(nearest["site_id"].to_numpy(), mask=null_mask)
    points = points.append_column("site_id", site_ids)
    return points.append_column("distance_km", pa.array(distance, mask=null_mask))


def _haversine_km(starts: pa.Table, ends: pa.Table) -> np.ndarray:
    """Compute row-wise haversine distances for reporting.

    This is slower than ``pairwise_distances_km`` but retains full precision.
    """
    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(ends[axis].to_numpy() - starts[axis].to_numpy()) / 2)
        for axis in ("lat", "lon")
    )
    cos_product = np.cos(
        np.radians([starts["lat"].to_numpy(), ends["lat"].to_numpy()])
    ).prod(axis=0)
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.sqrt(np.clip(sin_half_dlat**2 + cos_product * sin_half_dlon**2, 0, 1))
        )
    )
