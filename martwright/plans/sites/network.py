"""Distances from orders to active warehouses, and savings from adding or relocating sites."""

import math
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from martwright.functions.arithmetic import coalesce_zero, sum_or_zero
from martwright.functions.geo import (
    AXES,
    chord_distance,
    vector_to_lat_lon,
    haversine_km,
    is_valid_coordinate,
    to_unit_vector,
    nullify_invalid_coordinates,
)
from martwright.functions.money import from_cents, sum_money
from martwright.kernels.distances import TIE_TOLERANCE_KM, network_costs, network_gains
from martwright.operators.distances import map_point_site_blocks, with_nearest_site
from martwright.operators.joins import join_dimension, union_all
from martwright.plans.sites.places import (
    get_city_sites,
    aggregate_demand_points,
    get_active_warehouses,
    get_order_points,
)
from martwright.sources.scratch import materialize, create_small_df
from martwright.sources.tables import Location, Tables

# An order is reassigned to a new site only if that site is more than one metre closer.
MIN_IMPROVEMENT_KM = 0.001
# Network costs within this relative tolerance of the minimum are treated as tied.
COST_TOLERANCE = 1e-9
# A mean of unit vectors with a smaller norm has no well-defined direction.
MIN_VECTOR_NORM = 1e-12


def nearest_warehouse(spark: SparkSession, source: Location) -> DataFrame:
    """Return each order's nearest active warehouse, or null if the order lacks valid coordinates."""
    tables = Tables(spark, source)
    points = (
        get_order_points(tables)
        .withColumns(nullify_invalid_coordinates())
        .select("order_id", "lat", "lon")
    )
    assignments = with_nearest_site(points, get_active_warehouses(tables))
    return assignments.selectExpr("order_id", "site_id AS warehouse_id", "distance_km")


def shipment_detour(spark: SparkSession, source: Location) -> DataFrame:
    """Compare shipment distances from the origin warehouse and from the nearest active one."""
    tables = Tables(spark, source)
    shipments = tables.shipments
    origins = tables.warehouses.filter(is_valid_coordinate()).selectExpr(
        "warehouse_id", "lat AS origin_lat", "lon AS origin_lon"
    )
    points = (
        get_order_points(tables)
        .filter(is_valid_coordinate())
        .select("order_id", "lat", "lon")
    )
    orders = with_nearest_site(points, get_active_warehouses(tables)).filter(
        col("site_id").isNotNull()
    )
    routes = join_dimension(shipments, orders, "order_id", spread_by="shipment_id")
    routes = join_dimension(
        routes, origins, "warehouse_id", spread_by="shipment_id", probe=shipments
    )
    return routes.groupBy(
        "warehouse_id", col("site_id").alias("nearest_warehouse_id")
    ).agg(
        count("*").alias("shipments"),
        F.sum(haversine_km("origin_lat", "origin_lon", "lat", "lon")).alias(
            "actual_km"
        ),
        F.sum("distance_km").alias("nearest_km"),
        sum_money("total_cost").alias("shipping_cost"),
    )


def new_site_saving(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the orders reassigned and the distance saved by opening a warehouse in each city.

    Cities are evaluated independently. With no active warehouse as a baseline, the result is empty.
    """
    tables = Tables(spark, source)
    warehouses = get_active_warehouses(tables)
    has_warehouses = lit(not warehouses.isEmpty())
    cities = (
        get_city_sites(tables).filter(has_warehouses).select("site_id", "lat", "lon")
    )
    gains = map_point_site_blocks(
        with_nearest_site(aggregate_demand_points(tables), warehouses),
        cities,
        partial(network_gains, margin_km=MIN_IMPROVEMENT_KM),
        "site_id bigint, weight bigint, cents bigint, km_saved double",
    )
    return (
        gains.unionByName(cities.select("site_id"), allowMissingColumns=True)
        .groupBy(col("site_id").alias("city_id"))
        .agg(
            sum_or_zero("weight").alias("orders_won"),
            from_cents(sum_or_zero("cents")).alias("revenue_won"),
            sum_or_zero("km_saved").alias("km_saved"),
        )
    )


def greedy_site_selection(
    spark: SparkSession, source: Location, picks: int = 5
) -> DataFrame:
    """Greedily add cities to the network, minimizing total delivery distance at each step.

    Costs over all demand points and cities are computed once. Each later iteration updates them
    incrementally from the reassigned points only, and collects a single row to the driver.
    """
    tables = Tables(spark, source)
    cities = get_city_sites(tables).select("site_id", "lat", "lon")
    demand_points = aggregate_demand_points(tables).drop("cents")
    assigned_points = materialize(
        with_nearest_site(demand_points, get_active_warehouses(tables)).drop("site_id")
    )
    (order_count,) = assigned_points.agg(F.sum("weight")).first()

    selected_sites, total_km = [], math.inf
    costs = _with_added_costs(cities.withColumn("total_km", lit(0.0)), assigned_points)
    while order_count and (
        best_site := _find_cheapest_city(costs, noise_km=order_count * TIE_TOLERANCE_KM)
    ):
        total_km = min(total_km, max(best_site.total_km, 0.0))
        selected_sites.append(
            (
                len(selected_sites) + 1,
                best_site.site_id,
                total_km,
                total_km / order_count,
            )
        )
        if len(selected_sites) >= picks:
            break
        assigned_points, deltas = _open_site(assigned_points, best_site)
        costs = _with_added_costs(
            costs.filter(col("site_id") != best_site.site_id), deltas
        )
    return create_small_df(
        spark,
        selected_sites,
        "pick int, city_id bigint, total_km double, mean_km double",
    )


def _open_site(assigned_points: DataFrame, site: Row) -> tuple[DataFrame, DataFrame]:
    """Return the demand points after opening ``site``, and delta rows with signed weights."""
    site_distance = haversine_km(lit(site.lat), lit(site.lon), "lat", "lon")
    distance_cols = {
        "before_km": col("distance_km"),
        "distance_km": least("distance_km", site_distance),
    }
    updated_points = materialize(assigned_points.withColumns(distance_cols))
    reassigned = updated_points.filter("distance_km IS DISTINCT FROM before_km")
    retractions = reassigned.withColumns(
        {"weight": -col("weight"), "distance_km": col("before_km")}
    )
    return updated_points, union_all([reassigned, retractions])


def _with_added_costs(costs: DataFrame, points: DataFrame) -> DataFrame:
    """Add to each city's ``total_km`` the points' weighted distance if a site opened there."""
    sites = costs.drop("total_km")
    partial_costs = map_point_site_blocks(
        points, sites, network_costs, "site_id bigint, total_km double"
    )
    added_costs = partial_costs.groupBy("site_id").agg(
        F.sum("total_km").alias("added_km")
    )
    total_km = (col("total_km") + coalesce_zero("added_km")).alias("total_km")
    return materialize(
        costs.join(added_costs, "site_id", "left").select(*sites.columns, total_km)
    )


def _find_cheapest_city(costs: DataFrame, noise_km: float) -> Row | None:
    """Return the lowest-cost city, breaking ties within tolerance by lowest id."""
    min_cost = costs.agg(F.min("total_km")).scalar()
    tolerance = greatest(min_cost * COST_TOLERANCE, lit(noise_km))
    return (
        costs.filter(col("total_km") <= min_cost + tolerance).orderBy("site_id").first()
    )


def warehouse_relocation(
    spark: SparkSession, source: Location, moves: int = 10
) -> DataFrame:
    """Iteratively relocate each active warehouse to the centroid of its assigned demand.

    This is spherical k-means initialized from the current network. Sites with no demand do not move.
    """
    tables = Tables(spark, source)
    demand_points = materialize(aggregate_demand_points(tables).drop("cents"))
    sites = get_active_warehouses(tables).select("site_id", "lat", "lon")
    for _ in range(moves):
        sites = materialize(_move_sites_to_centroids(sites, demand_points))

    site_totals = (
        with_nearest_site(demand_points, sites)
        .groupBy("site_id")
        .agg(
            F.sum("weight").alias("orders"),
            F.sum(col("weight") * col("distance_km")).alias("total_km"),
        )
    )
    return sites.join(site_totals, "site_id", "left").selectExpr(
        "site_id AS warehouse_id",
        "lat",
        "lon",
        "coalesce(orders, 0) AS orders",
        "cast(total_km / orders AS decimal(9,2)) AS mean_km",
    )


def _move_sites_to_centroids(sites: DataFrame, demand_points: DataFrame) -> DataFrame:
    weight = col("weight")
    weighted_means = [
        (F.sum(value * weight) / F.sum(weight)).alias(axis)
        for axis, value in to_unit_vector().items()
    ]
    centroids = (
        with_nearest_site(demand_points, sites).groupBy("site_id").agg(*weighted_means)
    )
    centroids = centroids.filter(chord_distance(AXES, [lit(0)] * 3) > MIN_VECTOR_NORM)
    new_coords = [
        coalesce(value, name).alias(name)
        for name, value in vector_to_lat_lon(*AXES).items()
    ]
    return sites.join(centroids, "site_id", "left").select("site_id", *new_coords)
