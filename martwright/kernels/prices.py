"""Multinomial logit model of site choice, where cost is distance plus a site's ``price`` in km.

Each order-site pair also gets Gumbel noise scaled by ``blur_km``. Orders at the same location, or
midway between two sites, therefore shift gradually as prices change instead of all at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from martwright.kernels.distances import iter_distance_batches


def expected_loads(
    batches: Iterator[pa.RecordBatch], sites: pa.Table, blur_km: float
) -> Iterator[pa.RecordBatch]:
    """Yield the expected ``load`` and ``km`` per ``site`` index, given ``weight`` orders per point.

    ``floor_km`` sums distance plus price over the orders for which the site is cheapest without
    noise.
    """
    prices = sites["price"].to_numpy()
    totals = np.zeros((3, len(sites)))
    for points in batches:
        weight = points["weight"].to_numpy()
        for rows, km in iter_distance_batches(points, sites):
            costs = km + prices
            min_cost = costs.min(axis=1)
            loads = np.exp(np.maximum((min_cost[:, None] - costs) / blur_km, -100))
            loads *= (weight[rows] / loads.sum(axis=1))[:, None]
            floor_km = np.bincount(
                costs.argmin(axis=1), weight[rows] * min_cost, len(sites)
            )
            totals += loads.sum(axis=0), (loads * km).sum(axis=0), floor_km
    yield pa.record_batch(
        [np.arange(len(sites)), *totals], ["site", "load", "km", "floor_km"]
    )


def choose_sites(
    batches: Iterator[pa.RecordBatch], sites: pa.Table, blur_km: float
) -> Iterator[pa.RecordBatch]:
    """Add each order's chosen ``site`` index and its ``margin_km`` over the second-best site."""
    prices = sites["price"].to_numpy()
    for orders in batches:
        seeds = _splitmix64(orders["order_id"].to_numpy().view(np.uint64))
        choices = np.zeros(len(orders), np.int64)
        margins = np.zeros(len(orders))
        for rows, km in iter_distance_batches(orders, sites):
            hashes = _splitmix64(
                seeds[rows, None] + np.arange(len(sites), dtype=np.uint64)
            )
            noisy_costs = (
                km + prices + blur_km * np.log(-np.log(((hashes >> 12) + 0.5) / 2**52))
            )
            choices[rows] = noisy_costs.argmin(axis=1)
            margins[rows] = np.ptp(np.sort(noisy_costs, axis=1)[:, :2], axis=1)
        yield orders.append_column("site", pa.array(choices)).append_column(
            "margin_km", pa.array(margins)
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
