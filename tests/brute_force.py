"""Brute-force reference implementations in plain Python, for results that SQL cannot express."""

import math
from collections import defaultdict
from itertools import combinations

from tests.support import great_circle_km, read_export


def _is_valid_coordinate(lat, lon) -> bool:
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def read_demand_orders(folder) -> list[dict]:
    """Return delivered orders with valid coordinates, each with its ``(lat, lon)`` under ``at``."""
    orders = [
        {**o, "at": (o["order_lat"], o["order_lon"])}
        for o in read_export(folder, "orders")
    ]
    return [
        o
        for o in orders
        if o["status"] == "delivered" and _is_valid_coordinate(*o["at"])
    ]


def read_site_coordinates(folder, table: str) -> dict[int, tuple[float, float]]:
    """Return the valid coordinates of cities or active warehouses, keyed and sorted by id."""
    rows = [r for r in read_export(folder, table) if r.get("is_active", True)]
    return dict(
        sorted(
            (r["id"], (r["lat"], r["lon"]))
            for r in rows
            if _is_valid_coordinate(r["lat"], r["lon"])
        )
    )


def km(first, second) -> float:
    return great_circle_km(*first, *second)


def find_connected_components(nodes, edges) -> list[list]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    unvisited = set(nodes)
    components = []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.append(component)
    return components


def min_assignment_cost(amounts, capacities, cost_matrix) -> float:
    """Return the minimum cost of assigning all lots, by trying every bin for every unit."""
    best_costs = {tuple(capacities): 0.0}
    for unit_costs in (
        row for row, units in zip(cost_matrix, amounts) for _ in range(units)
    ):
        next_costs = defaultdict(lambda: math.inf)
        for remaining, total_cost in best_costs.items():
            for bin_index in (b for b, capacity in enumerate(remaining) if capacity):
                next_remaining = (
                    *remaining[:bin_index],
                    remaining[bin_index] - 1,
                    *remaining[bin_index + 1 :],
                )
                next_costs[next_remaining] = min(
                    next_costs[next_remaining], total_cost + unit_costs[bin_index]
                )
        best_costs = next_costs
    return min(best_costs.values())


def has_negative_cycle(flows: dict, balances: dict, coordinates: dict) -> bool:
    """Return whether the residual graph has a negative cycle, so rerouting would save distance."""
    site_flow = defaultdict(int)
    arcs = []
    for (origin, destination), units in flows.items():
        site_flow[origin] += units
        site_flow[destination] += units
        arcs.append(
            (destination, origin, -km(coordinates[origin], coordinates[destination]))
        )
    for pair in combinations(balances, 2):
        origin, destination = sorted(pair, key=balances.get, reverse=True)
        if balances[origin] > 0 > balances[destination]:
            arcs.append(
                (origin, destination, km(coordinates[origin], coordinates[destination]))
            )
    for site, balance in balances.items():
        terminal_arc = ("spare", site) if balance > 0 else (site, "needed")
        arcs += [(*terminal_arc, 0)] * (site_flow[site] < abs(balance)) + [
            (*terminal_arc[::-1], 0)
        ] * (site_flow[site] > 0)

    distances = defaultdict(float)
    for _ in range(len(balances) + 3):
        relaxations = [(end, distances[start] + length) for start, end, length in arcs]
        relaxations = [
            (end, length)
            for end, length in relaxations
            if length < distances[end] - 1e-6
        ]
        if not relaxations:
            return False
        for end, length in relaxations:
            distances[end] = min(distances[end], length)
    return True
