"""Capacity-constrained assignment of orders to warehouses.

Each warehouse has a shadow price in km, and orders are assigned to minimize distance plus price.
Each pass over the demand collects three aggregates per warehouse, which are used to raise the
prices of overloaded warehouses and lower the rest (Sinkhorn iteration). Assignments are smoothed
by a temperature, ``blur_km``, that is annealed as the prices converge. Any price vector gives a
dual lower bound on the optimal total distance, which provides the stopping criterion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from martwright.functions.arithmetic import sum_or_zero
from martwright.functions.geo import haversine_km
from martwright.kernels.distances import TIE_TOLERANCE_KM
from martwright.kernels.prices import choose_sites, expected_loads
from martwright.operators.joins import join_dimension
from martwright.operators.ordered import GROUP_SIZE_COL, compute_order_statistics
from martwright.plans.sites.places import (
    get_demand_orders,
    aggregate_demand_points,
    get_active_warehouses,
)
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

OVERLOAD_PERCENT = 5
DETOUR_TOLERANCE = 0.05
INITIAL_TEMPERATURE_KM = 4096.0
# Prices have converged once they are within this fraction of the overload and detour tolerances.
CONVERGENCE_THRESHOLD = 0.8


def capacity_assignment(spark: SparkSession, source: Location) -> DataFrame:
    """Assign each demand order to a warehouse, approximately minimizing total distance.

    A warehouse's quota is proportional to its capacity, rounded up, and may be exceeded by at most
    5%. Total distance is at most 5% above the optimum under the quotas. Both bounds are verified.
    """
    tables = Tables(spark, source)
    eligible_warehouses = get_active_warehouses(tables).filter(
        col("capacity_units") > 0
    )
    warehouses = eligible_warehouses.select(
        "site_id", "lat", "lon", "capacity_units"
    ).toArrow()
    orders = get_demand_orders(tables).select("order_id", "lat", "lon")
    demand_points = materialize(aggregate_demand_points(tables).drop("cents"))
    (order_count,) = demand_points.agg(sum_or_zero("weight")).first()
    if not order_count or not len(warehouses):
        return orders.selectExpr(
            "order_id", "0L AS warehouse_id", "0D AS distance_km"
        ).limit(0)

    sites = _with_quotas(warehouses.sort_by("site_id"), order_count)
    for solution in _anneal_prices(demand_points, sites):
        assignments = _assign_orders(orders, sites, solution)
        (total_km,) = assignments.agg(F.sum("distance_km")).first()
        if total_km <= solution.allowed_km:
            return assignments
    raise ArithmeticError("no prices were found that prove an assignment short enough")


@dataclass(frozen=True)
class _PricingSolution:
    """Converged prices, their temperature, and a total distance proven to be within tolerance."""

    prices: np.ndarray
    blur_km: float
    allowed_km: float


def _with_quotas(warehouses: pa.Table, order_count: int) -> pa.Table:
    """Add each warehouse's index (``site``), order ``quota`` and hard order limit (``most``)."""
    capacities = warehouses["capacity_units"].to_pylist()
    total_capacity = sum(capacities)
    quotas = [-(-order_count * capacity // total_capacity) for capacity in capacities]
    limits = [quota * (100 + OVERLOAD_PERCENT) // 100 for quota in quotas]
    new_cols = {"site": np.arange(len(quotas)), "quota": quotas, "most": limits}
    return pa.table(warehouses.to_pydict() | new_cols)


def _anneal_prices(
    demand_points: DataFrame, sites: pa.Table
) -> Iterator[_PricingSolution]:
    """Anneal the prices, yielding solutions with expected loads and distance within tolerance."""
    quotas = sites["quota"].to_numpy()
    prices = np.zeros(len(quotas))
    velocity = np.zeros(len(quotas))
    momentum_steps = 0
    blur_km = INITIAL_TEMPERATURE_KM
    lower_bound_km = 0.0
    while blur_km > TIE_TOLERANCE_KM / 100:
        loads, expected_km, min_cost_km = _evaluate_prices(
            demand_points, sites.append_column("price", [prices]), blur_km
        )
        lower_bound_km = max(lower_bound_km, min_cost_km - prices @ quotas)
        allowed_km = (
            1 + DETOUR_TOLERANCE
        ) * lower_bound_km + TIE_TOLERANCE_KM * quotas.sum()
        # Unused quota at a site with a positive price contributes to the duality gap.
        within_capacity = (
            loads <= quotas * (1 + CONVERGENCE_THRESHOLD * OVERLOAD_PERCENT / 100)
        ).all()
        converged = within_capacity and prices @ (
            quotas - loads
        ) <= CONVERGENCE_THRESHOLD * DETOUR_TOLERANCE * max(expected_km, allowed_km)
        if within_capacity and expected_km <= allowed_km:
            yield _PricingSolution(prices, blur_km, allowed_km)
            converged = True

        # Momentum speeds up convergence when prices of neighbouring full sites must rise together.
        step = blur_km * np.log(loads / quotas).clip(-4, 4)
        momentum_steps = momentum_steps + 1 if (loads - quotas) @ velocity > 0 else 0
        new_prices = np.maximum(
            prices + step + velocity * momentum_steps / (momentum_steps + 1), 0
        )
        prices, velocity = new_prices - new_prices.min(), new_prices - prices
        if converged:
            blur_km, velocity = blur_km / 2, velocity / 2


def _evaluate_prices(
    demand_points: DataFrame, sites: pa.Table, blur_km: float
) -> tuple[np.ndarray, float, float]:
    """Return expected site loads, expected distance and the minimum total distance plus price."""
    compute_loads = partial(expected_loads, sites=sites, blur_km=blur_km)
    partial_sums = demand_points.mapInArrow(
        compute_loads, "site bigint, load double, km double, floor_km double"
    )
    site_totals = (
        partial_sums.groupBy("site")
        .sum("load", "km", "floor_km")
        .toArrow()
        .sort_by("site")
    )
    _, loads, expected_km, min_cost_km = (
        column.to_numpy() for column in site_totals.columns
    )
    return loads, math.fsum(expected_km), math.fsum(min_cost_km)


def _assign_orders(
    orders: DataFrame, sites: pa.Table, solution: _PricingSolution
) -> DataFrame:
    """Sample a site for each order, raising the prices of overloaded sites until none remain."""
    sites_df = orders.sparkSession.createDataFrame(sites)
    prices = solution.prices.copy()
    sites_df = sites_df.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
    schema = f"{orders.schema.toDDL()}, site bigint, margin_km double"
    while True:
        priced_sites = sites.append_column("price", [prices])
        assign_sites = partial(
            choose_sites, sites=priced_sites, blur_km=solution.blur_km
        )
        assignments = materialize(orders.mapInArrow(assign_sites, schema))
        orders_with_sites = join_dimension(
            assignments, sites_df, "site", spread_by="order_id"
        )
        loads = orders_with_sites.groupBy("site", "most").count()
        overloaded_sites = [
            row.site for row in loads.filter(col("count") > col("most")).collect()
        ]
        if not overloaded_sites:
            distance = haversine_km("site_lat", "site_lon", "lat", "lon").alias(
                "distance_km"
            )
            return orders_with_sites.select(
                "order_id", col("site_id").alias("warehouse_id"), distance
            )

        price_step_km = solution.blur_km / 64
        steps_to_reassign = floor(col("margin_km") / price_step_km) + 1
        cutoff_ranks = {"ticks": col(GROUP_SIZE_COL) - col("most")}
        overloaded_site_orders = orders_with_sites.filter(
            col("site").isin(overloaded_sites)
        )
        for site, _, num_steps in compute_order_statistics(
            overloaded_site_orders, ["site", "most"], steps_to_reassign, cutoff_ranks
        ).collect():
            prices[site] += num_steps * price_step_km
