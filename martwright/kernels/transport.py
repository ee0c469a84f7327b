"""Exact successive shortest path solver for transportation problems with few destinations."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa

from martwright.kernels.distances import (
    TIE_TOLERANCE_KM,
    pairwise_distances_km,
    to_unit_vectors,
)


def solve_min_cost_transport(
    amounts: Sequence[int], capacities: Sequence[int], cost: Sequence[Sequence[float]]
) -> dict[tuple[int, int], int]:
    """Allocate all lots to bins at minimum total cost. Total capacity must be sufficient.

    ``cost[lot][bin]`` is the unit cost, and the result maps ``(lot, bin)`` to units. Lots start in
    their cheapest bin. Excess units are then moved along the cheapest augmenting path to a bin
    with spare capacity, which keeps the allocation optimal for the current bin loads.
    """
    bins = _BinAllocation(capacities, cost)
    for lot, units in enumerate(amounts):
        bins.add(lot, cost[lot].index(min(cost[lot])), units)
    for bin_idx in range(len(capacities)):
        while bins.room[bin_idx] < 0:
            path = bins.cheapest_chain(bin_idx)
            movable_units = (bins.units[lot, src] for lot, src, _ in path)
            units = min(-bins.room[bin_idx], bins.room[path[-1][2]], *movable_units)
            for lot, src, dst in path:
                bins.add(lot, src, -units)
                bins.add(lot, dst, units)
    return dict(+bins.units)


class _BinAllocation:
    """An allocation of lots to bins, with a min-heap of candidate moves for each pair of bins."""

    def __init__(self, capacities: Sequence[int], cost: Sequence[Sequence[float]]):
        self.cost = cost
        self.room = list(capacities)
        self.units = Counter()
        self.moves = [[[] for _ in capacities] for _ in capacities]

    def add(self, lot: int, bin_idx: int, units: int) -> None:
        if not self.units[lot, bin_idx]:
            for heap, dst_cost in zip(self.moves[bin_idx], self.cost[lot]):
                heapq.heappush(heap, (dst_cost - self.cost[lot][bin_idx], lot))
        self.units[lot, bin_idx] += units
        self.room[bin_idx] -= units

    def cheapest_chain(self, start: int) -> list[tuple[int, int, int]]:
        """Find the cheapest path of (lot, src, dst) moves to a non-full bin using Bellman-Ford."""
        costs = {start: 0.0}
        paths = {start: []}
        queue = [start]
        while queue:
            src = queue.pop(0)
            for dst, move_cost, lot in self._cheapest_moves(src):
                if costs[src] + move_cost < costs.get(dst, math.inf) - TIE_TOLERANCE_KM:
                    costs[dst] = costs[src] + move_cost
                    paths[dst] = [*paths[src], (lot, src, dst)]
                    if dst not in queue:
                        queue.append(dst)
        return paths[min((end for end in costs if self.room[end] > 0), key=costs.get)]

    def _cheapest_moves(self, src: int) -> Iterator[tuple[int, float, int]]:
        for dst, heap in enumerate(self.moves[src]):
            while heap and not self.units[heap[0][1], src]:
                heapq.heappop(heap)
            if heap:
                yield dst, *heap[0]


def plan_transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan minimum-distance transfers for each ``product_id`` from its stock ``positions``.

    Each position has a ``site_id``, ``lat``, ``lon`` and a ``balance``, which is positive for a
    surplus and negative for a deficit.
    """
    for batch in batches:
        positions = pa.Table.from_struct_array(batch["positions"].flatten())
        vectors = to_unit_vectors(positions)
        site_ids, balances = (
            positions["site_id"].to_pylist(),
            positions["balance"].to_pylist(),
        )
        sizes = batch["positions"].value_lengths().to_pylist()
        transfers, offset = [], 0
        for product_id, size in zip(batch["product_id"].to_pylist(), sizes):
            product_rows, offset = range(offset, offset + size), offset + size
            surplus_rows = [p for p in product_rows if balances[p] > 0]
            deficit_rows = [p for p in product_rows if balances[p] < 0]
            # The side with fewer units is fully allocated; the other provides the capacities.
            has_shortage = sum(balances[p] for p in product_rows) < 0
            lots, bins = (
                (surplus_rows, deficit_rows)
                if has_shortage
                else (deficit_rows, surplus_rows)
            )
            km = pairwise_distances_km(vectors[lots], vectors[bins]).tolist()
            amounts, capacities = (
                [abs(balances[p]) for p in side] for side in (lots, bins)
            )
            for (lot, bin_idx), units in solve_min_cost_transport(
                amounts, capacities, km
            ).items():
                endpoints = site_ids[lots[lot]], site_ids[bins[bin_idx]]
                from_site, to_site = endpoints if has_shortage else reversed(endpoints)
                transfers.append(
                    (product_id, from_site, to_site, units, km[lot][bin_idx])
                )
        if transfers:
            names = [
                "product_id",
                "from_warehouse_id",
                "to_warehouse_id",
                "units",
                "distance_km",
            ]
            yield pa.record_batch(list(map(list, zip(*transfers))), names)
