"""Orders, cities and warehouses as points with ``lat`` and ``lon`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from martwright.functions.arithmetic import sum_or_zero
from martwright.functions.geo import is_valid_coordinate
from martwright.functions.money import to_cents
from martwright.functions.statuses import is_delivered
from martwright.sources.tables import Tables


def get_order_points(tables: Tables) -> DataFrame:
    """Return all orders, with their delivery coordinates renamed to ``lat`` and ``lon``."""
    return tables.orders.withColumnsRenamed({"order_lat": "lat", "order_lon": "lon"})


def get_demand_orders(tables: Tables) -> DataFrame:
    """Return delivered orders with valid coordinates, including those with no order lines."""
    return get_order_points(tables).filter(is_delivered() & is_valid_coordinate())


def aggregate_demand_points(tables: Tables, *group_cols: str) -> DataFrame:
    """Aggregate order count (``weight``) and revenue (``cents``) by ``group_cols`` and point."""
    return (
        get_demand_orders(tables)
        .groupBy(*group_cols, "lat", "lon")
        .agg(
            count("*").alias("weight"),
            sum_or_zero(to_cents("total_amount")).alias("cents"),
        )
    )


def get_city_sites(tables: Tables) -> DataFrame:
    """Return cities with valid coordinates, with their id renamed to ``site_id``."""
    return tables.cities.filter(is_valid_coordinate()).withColumnRenamed(
        "city_id", "site_id"
    )


def get_active_warehouses(tables: Tables) -> DataFrame:
    """Return active warehouses with valid coordinates, with their id renamed to ``site_id``."""
    active_warehouses = tables.warehouses.filter(
        col("is_active") & is_valid_coordinate()
    )
    return active_warehouses.withColumnRenamed("warehouse_id", "site_id")
