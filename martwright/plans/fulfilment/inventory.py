"""Inventory reorder reporting, warehouse utilisation and stock allocation for open orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide
from martwright.functions.money import sum_money
from martwright.functions.times import truncate_to_day, timestamp_literal
from martwright.operators.joins import join_dimension
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.plans.changes.stock import STOCK_KEY, current_stock
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

DEMAND_DAYS = 28
OPEN_STATUSES = ("pending", "paid")


def available_units() -> Column:
    """Return the quantity on hand minus the reserved quantity. The result can be negative."""
    return coalesce_zero("quantity_on_hand").cast("bigint") - coalesce_zero(
        "reserved_qty"
    )


def inventory_reorder(
    spark: SparkSession, source: Location, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Return stock positions at or below their reorder threshold, with days of cover.

    Demand is measured over the 28 days before ``as_of``. Shipments have no line-level detail, so
    all lines of an order are attributed to the warehouse of its first shipment.
    """
    tables = Tables(spark, source)
    is_recent = truncate_to_day("created_at").between(
        as_of - timedelta(DEMAND_DAYS), as_of - timedelta(1)
    )
    first_shipment_aggs = [
        min_by(name, "shipment_id").alias(name)
        for name in ("warehouse_id", "created_at")
    ]
    order_warehouses = (
        tables.shipments.groupBy("order_id")
        .agg(*first_shipment_aggs)
        .filter(is_recent)
        .drop("created_at")
    )
    lines = tables.order_items.filter(col("quantity") > 0)
    demand = (
        join_dimension(
            lines, materialize(order_warehouses), "order_id", spread_by="order_item_id"
        )
        .groupBy(*STOCK_KEY)
        .agg(F.sum("quantity").alias("units_28d"))
    )
    low_stock = current_stock(tables.inventory).filter(
        available_units() <= col("reorder_threshold")
    )
    return low_stock.join(demand, STOCK_KEY, "left").select(
        *STOCK_KEY,
        available_units().alias("available"),
        "reorder_threshold",
        coalesce_zero("units_28d").alias("units_28d"),
        safe_divide(
            DEMAND_DAYS * greatest(available_units(), lit(0)), "units_28d"
        ).alias("days_of_cover"),
    )


def warehouse_utilisation(
    spark: SparkSession, source: Location, idle_since: date = date(2025, 10, 1)
) -> DataFrame:
    """Return stock levels, stock value and capacity utilisation for each warehouse.

    ``idle_units`` counts units of products with no delivered order created since ``idle_since``.
    """
    tables = Tables(spark, source)
    recently_sold_products = (
        get_delivered_lines(tables, ["created_at"])
        .filter(col("created_at") >= timestamp_literal(idle_since))
        .select("product_id", lit(True).alias("sells"))
        .distinct()
    )
    on_hand = col("quantity_on_hand")
    stock_totals = (
        current_stock(tables.inventory)
        .filter(on_hand > 0)
        .join(tables.products.select("product_id", "price"), "product_id", "left")
        .join(recently_sold_products, "product_id", "left")
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("products"),
            F.sum(on_hand).alias("units"),
            sum_money(on_hand * col("price")).alias("stock_value"),
            F.sum(when(col("sells").isNull(), on_hand)).alias("idle_units"),
        )
    )
    capacity = when(col("capacity_units") > 0, col("capacity_units"))
    return tables.warehouses.join(stock_totals, "warehouse_id", "left").select(
        "warehouse_id",
        *[coalesce_zero(name).alias(name) for name in stock_totals.columns[1:]],
        safe_divide(coalesce_zero("units"), capacity).alias("utilisation"),
    )


def open_order_allocation(spark: SparkSession, source: Location) -> DataFrame:
    """Allocate each product's available stock to open order lines, oldest order first (FIFO)."""
    tables = Tables(spark, source)
    is_open = col("status").isin(*OPEN_STATUSES)
    # Materialize the few open orders so their size is known and the join may avoid a shuffle.
    open_orders = materialize(
        tables.orders.filter(is_open).select("order_id", "created_at")
    )
    lines = tables.order_items.filter("product_id IS NOT NULL AND quantity > 0").drop(
        "unit_price"
    )
    lines = join_dimension(lines, open_orders, "order_id", spread_by="order_item_id")
    supply = (
        current_stock(tables.inventory)
        .groupBy("product_id")
        .agg(F.sum(greatest(available_units(), lit(0))).alias("supply"))
    )

    quantity = col("quantity")
    fifo_order = [asc_nulls_last("created_at"), "order_id", "order_item_id"]
    bucketed_lines = with_range_bucket(lines, ["product_id"], fifo_order)
    cumulative_demand = with_running_sums(
        bucketed_lines, ["product_id"], fifo_order, wanted=quantity
    )
    remaining_supply = coalesce_zero("supply") - (col("wanted") - quantity)
    allocated = greatest(least(quantity, remaining_supply), lit(0)).cast("int")
    lines_with_supply = join_dimension(
        cumulative_demand,
        supply,
        "product_id",
        "left",
        spread_by="order_item_id",
        probe=bucketed_lines,
    )
    return lines_with_supply.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        allocated.alias("allocated"),
        (quantity - allocated).alias("shortfall"),
    )
