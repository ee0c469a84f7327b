"""Compare iterative and optimisation jobs with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.kernels.transport import solve_min_cost_transport
from martwright.plain_sql import load_sql
from martwright.plans.customers.identity import customer_identity_clusters
from martwright.plans.fulfilment.rebalancing import stock_rebalancing
from martwright.plans.sites import capacity
from martwright.plans.sites.maps import demand_regions
from martwright.plans.sites.median import demand_median_point
from martwright.plans.sites.network import greedy_site_selection, warehouse_relocation
from tests import brute_force
from tests.brute_force import km
from tests.support import read_export, run_sql, sorted_rows


def make_delivered_orders(coords, **fields):
    return [
        {"status": "delivered", "order_lat": lat, "order_lon": lon, **fields}
        for lat, lon in coords
    ]


def to_unit_vectors(coords) -> np.ndarray:
    lat, lon = np.radians(np.array(coords)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.data())
def test_transport_solver_minimises_cost(data):
    amounts = data.draw(st.lists(st.integers(1, 3), min_size=1, max_size=5))
    capacities = data.draw(st.lists(st.integers(0, 4), min_size=1, max_size=4))
    capacities[-1] += max(sum(amounts) - sum(capacities), 0)
    cost = [[data.draw(st.integers(0, 30)) / 7 for _ in capacities] for _ in amounts]

    flows = solve_min_cost_transport(amounts, capacities, cost)

    units = np.zeros((len(amounts), len(capacities)))
    for pair, count in flows.items():
        units[pair] = count
    assert units.min() >= 0 and list(units.sum(axis=1)) == amounts
    assert all(units.sum(axis=0) <= capacities)
    assert (units * cost).sum() == pytest.approx(
        brute_force.min_assignment_cost(amounts, capacities, cost)
    )


def assert_greedy_selection(spark, source):
    points = [order["at"] for order in brute_force.read_demand_orders(source)]
    warehouses = brute_force.read_site_coordinates(source, "warehouses")
    cities = brute_force.read_site_coordinates(source, "cities")
    nearest_km = [
        min((km(p, site) for site in warehouses.values()), default=math.inf)
        for p in points
    ]
    distances_by_city = {
        city: [km(point, location) for point in points]
        for city, location in cities.items()
    }
    expected = []
    while points and distances_by_city and len(expected) < 5:
        costs = {
            city: np.minimum(nearest_km, distances).sum()
            for city, distances in distances_by_city.items()
        }
        min_cost = min(costs.values())
        city = min(
            city for city, cost in costs.items() if cost <= min_cost * (1 + 1e-9)
        )
        nearest_km = np.minimum(nearest_km, distances_by_city.pop(city))
        metrics = map(pytest.approx, (costs[city], costs[city] / len(points)))
        expected.append((len(expected) + 1, city, *metrics))
    assert sorted_rows(greedy_site_selection(spark, source)) == expected


def test_greedy_selection_matches_brute_force(spark, any_exports):
    assert_greedy_selection(spark, any_exports)


def test_greedy_selection_without_warehouses_exhausts_candidates(spark, exports):
    cities = [{"lat": 0, "lon": lon} for lon in (2, 0, 0)]
    assert_greedy_selection(
        spark, exports(cities=cities, orders=make_delivered_orders([(0, 0), (0, 2)]))
    )


def test_warehouse_relocation_matches_brute_force(spark, any_exports):
    points = [order["at"] for order in brute_force.read_demand_orders(any_exports)]
    sites = brute_force.read_site_coordinates(any_exports, "warehouses")

    def assign_to_nearest_site():
        points_by_site = defaultdict(list)
        for point in points:
            points_by_site[
                min(sites, key=lambda site: round(km(point, sites[site]), 7))
            ].append(point)
        return points_by_site

    for _ in range(10):
        for site, site_points in assign_to_nearest_site().items():
            x, y, z = to_unit_vectors(site_points).sum(axis=0)
            sites[site] = np.degrees(
                [math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]
            )

    points_by_site = assign_to_nearest_site()
    rows = sorted_rows(warehouse_relocation(spark, any_exports))
    assert [(row[0], row[3]) for row in rows] == [
        (site, len(points_by_site[site])) for site in sites
    ]
    for site, lat, lon, order_count, mean_km in rows:
        assert km((lat, lon), sites[site]) < 1e-6
        if order_count:
            expected_mean_km = (
                sum(km(point, sites[site]) for point in points_by_site[site])
                / order_count
            )
            assert float(mean_km) == pytest.approx(expected_mean_km, abs=0.005)
        else:
            assert mean_km is None


def assert_near_median(spark, source):
    points_by_country = defaultdict(list)
    for order in brute_force.read_demand_orders(source):
        points_by_country[order["country_iso"]].append(order["at"])
    points_by_country.pop(None, None)
    rows = sorted_rows(demand_median_point(spark, source))
    assert [row[:2] for row in rows] == sorted(
        (country, len(points)) for country, points in points_by_country.items()
    )

    for country, order_count, lat, lon, mean_km in rows:
        points = points_by_country[country]
        assert abs(lat) <= 90 and abs(lon) <= 180
        assert mean_km == pytest.approx(
            sum(km((lat, lon), p) for p in points) / order_count, abs=1e-3
        )
        # Search the order locations and a global grid, then refine around the best candidate.
        candidates = np.array(
            [*points, *product(range(-90, 91, 5), range(-180, 180, 5))]
        )
        step = 5.0
        while step > 1e-5:
            mean_angles = np.arccos(
                (to_unit_vectors(candidates) @ to_unit_vectors(points).T).clip(-1, 1)
            ).mean(axis=1)
            step /= 2
            candidates = candidates[mean_angles.argmin()] + step * np.array(
                [*product(range(-4, 5), repeat=2)]
            )
        assert mean_km <= 1.005 * 6371 * mean_angles.min() + 0.05


def test_median_points_are_near_optimal(spark, any_exports):
    assert_near_median(spark, any_exports)


def test_median_points_handle_edge_case_distributions(spark, exports):
    rng = random.Random(0)

    def make_cluster(lat, lon, size, stddev=0.1):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(size)]

    distributions = {
        "two equal towns": make_cluster(10, 10, 100) + make_cluster(14, 14, 100),
        "a slight majority on one spot": [(10, 10)] * 101 + [(40, 40)] * 99,
        "a clear majority on one spot": [(10, 10)] * 30 + make_cluster(12, 12, 20, 1),
        "a far outlier": make_cluster(50, 5, 200, 0.002) + [(-50, -175)],
        "antipodes": [(0, 0), (0, 180)],
        "the whole globe": [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)
        ],
        "three continents": make_cluster(0, 0, 30)
        + make_cluster(5, 120, 31)
        + make_cluster(-5, -120, 32),
    }
    orders = [
        o
        for name, coords in distributions.items()
        for o in make_delivered_orders(coords, country_iso=name)
    ]
    assert_near_median(spark, exports(orders=orders))


def assert_near_cheapest_assignment(spark, source):
    points = {
        order["id"]: order["at"] for order in brute_force.read_demand_orders(source)
    }
    capacities = {
        row["id"]: row["capacity_units"] or 0
        for row in read_export(source, "warehouses")
    }
    sites = {
        s: location
        for s, location in brute_force.read_site_coordinates(
            source, "warehouses"
        ).items()
        if capacities[s] > 0
    }
    rows = sorted_rows(capacity.capacity_assignment(spark, source))
    assert [row[0] for row in rows] == (sorted(points) if sites else [])
    if not rows:
        return

    quotas = {
        s: -(-len(points) * capacities[s] // sum(capacities[other] for other in sites))
        for s in sites
    }
    for site, load in Counter(row[1] for row in rows).items():
        assert load <= 1.05 * quotas[site]
    for order, site, distance in rows:
        assert distance == pytest.approx(km(points[order], sites[site]), abs=1e-3)
    cost = [[km(point, site) for site in sites.values()] for point in points.values()]
    optimal_flows = solve_min_cost_transport(
        [1] * len(points), list(quotas.values()), cost
    )
    assert sum(row[2] for row in rows) <= 1.05 * sum(
        cost[order][site] for order, site in optimal_flows
    )


def test_capacity_assignment_is_near_optimal(spark, any_exports):
    assert_near_cheapest_assignment(spark, any_exports)


def make_equal_capacity_warehouses(coords):
    return [
        {"lat": lat, "lon": lon, "capacity_units": 9, "is_active": True}
        for lat, lon in coords
    ]


def test_capacity_assignment_with_nearby_warehouses(spark, exports):
    rng = random.Random(1)
    sites = [(10.06, 10.01), (10.06, 10.11)]
    nearby_points = [
        (rng.gauss(lat, 0.002), rng.gauss(lon, 0.002)) for lat, lon in sites * 20_000
    ]
    grid_points = [
        (10.03 + y / 16, 10.03 + x / 16) for y, x in product(range(-35, 35), repeat=2)
    ]
    source = exports(
        orders=make_delivered_orders(nearby_points + grid_points),
        warehouses=make_equal_capacity_warehouses(sites),
    )
    rows = sorted_rows(capacity.capacity_assignment(spark, source))

    points = sorted(
        nearby_points + grid_points,
        key=lambda point: km(point, sites[0]) - km(point, sites[1]),
    )
    quota = len(points) // 2
    min_cost = sum(km(point, sites[rank >= quota]) for rank, point in enumerate(points))
    assert len(rows) == len(points) and sum(row[2] for row in rows) <= 1.05 * min_cost
    assert max(Counter(row[1] for row in rows).values()) <= 1.05 * quota


def test_capacity_assignment_with_identical_order_locations(spark, exports):
    warehouses = make_equal_capacity_warehouses([(1, 1), (1, 2), (40, 40)])
    assert_near_cheapest_assignment(
        spark,
        exports(orders=make_delivered_orders([(1, 1)] * 300), warehouses=warehouses),
    )


def test_capacity_assignment_with_many_warehouses(spark, exports):
    sites = [(i // 25, i % 25) for i in range(501)]
    points = [(lat + 0.2, lon + 0.1) for lat, lon in sites]
    source = exports(
        orders=make_delivered_orders(points * 20),
        warehouses=make_equal_capacity_warehouses(sites),
    )
    rows = sorted_rows(capacity.capacity_assignment(spark, source))
    assert len(rows) == 501 * 20 and max(Counter(row[1] for row in rows).values()) <= 21
    assert sum(row[2] for row in rows) <= 1.05 * 20 * sum(map(km, points, sites))


def test_capacity_assignment_without_warehouses(spark, exports):
    assert_near_cheapest_assignment(
        spark, exports(orders=make_delivered_orders([(1, 1)]))
    )


def test_rebalancing_transfers_max_units_at_min_cost(spark, any_exports, lake):
    sites = brute_force.read_site_coordinates(any_exports, "warehouses")
    balances_by_product = defaultdict(dict)
    for row in run_sql(any_exports, load_sql("current_stock")).to_pylist():
        required_qty = (row["reserved_qty"] or 0) + (row["reorder_threshold"] or 0)
        if row["warehouse_id"] in sites:
            balances_by_product[row["product_id"]][row["warehouse_id"]] = (
                row["quantity_on_hand"] or 0
            ) - required_qty

    summary = sorted_rows(stock_rebalancing(spark, any_exports, lake.location))

    transfers, expected = defaultdict(dict), []
    for product_id, origin, destination, units, _ in sorted_rows(
        lake.read("plan.stock_transfers")
    ):
        transfers[product_id][origin, destination] = units
    for product_id, balances in sorted(balances_by_product.items()):
        surplus, deficit = (
            sum(max(sign * b, 0) for b in balances.values()) for sign in (1, -1)
        )
        remaining = Counter(balances)
        for (origin, destination), units in transfers[product_id].items():
            remaining.update({origin: -units, destination: units})
            assert units > 0 and remaining[origin] >= 0 >= remaining[destination]
        assert sum(transfers[product_id].values()) == min(surplus, deficit)
        assert not brute_force.has_negative_cycle(
            transfers[product_id], balances, sites
        )
        if transfers[product_id]:
            unit_km = sum(
                n * km(sites[a], sites[b])
                for (a, b), n in transfers[product_id].items()
            )
            expected.append(
                (
                    product_id,
                    surplus,
                    deficit,
                    min(surplus, deficit),
                    pytest.approx(unit_km),
                )
            )
    assert summary == expected


def test_demand_regions_match_brute_force(spark, any_exports):
    def wrap_at_antimeridian(column):
        return (column + 2880) % 5760 - 2880

    amounts_by_cell = defaultdict(list)
    for order in brute_force.read_demand_orders(any_exports):
        row, column = (math.floor(degrees * 16) for degrees in order["at"])
        amounts_by_cell[row, wrap_at_antimeridian(column)].append(
            order["total_amount"] or 0
        )
    dense_cells = {
        cell for cell, amounts in amounts_by_cell.items() if len(amounts) >= 3
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    neighbour_pairs = [
        ((r, c), (r + dr, wrap_at_antimeridian(c + dc)))
        for r, c in dense_cells
        for dr, dc in offsets
    ]
    expected = []
    for region in brute_force.find_connected_components(
        dense_cells, [pair for pair in neighbour_pairs if pair[1] in dense_cells]
    ):
        amounts = [amount for cell in region for amount in amounts_by_cell[cell]]
        expected.append((*min(region), len(region), len(amounts), sum(amounts)))
    assert sorted_rows(demand_regions(spark, any_exports)) == sorted(expected)


def test_identity_clusters_match_brute_force(spark, any_exports, no_broadcast):
    user_emails = {
        user["id"]: user["email"] for user in read_export(any_exports, "users")
    }
    identifiers = [(user_id, email, "email") for user_id, email in user_emails.items()]
    identifiers += [
        (o["user_id"], o["address"], o["city_id"])
        for o in read_export(any_exports, "orders")
    ]
    first_user_by_identifier, edges = {}, []
    for user_id, value, scope in identifiers:
        if (
            user_id in user_emails
            and scope is not None
            and (value := (value or "").strip(" ").lower())
        ):
            edges.append(
                (user_id, first_user_by_identifier.setdefault((value, scope), user_id))
            )
    clusters = brute_force.find_connected_components(user_emails, edges)
    expected = sorted(
        (user_id, min(cluster), len(cluster))
        for cluster in clusters
        for user_id in cluster
    )
    assert sorted_rows(customer_identity_clusters(spark, any_exports)) == expected
