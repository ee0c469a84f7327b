"""Reconciliation checks between data layers and between the shop and WMS source systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, sum_or_zero
from martwright.functions.money import TOTAL_TYPE, line_amount, sum_money
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_day
from martwright.operators.joins import join_dimension
from martwright.plans.changes.stock import current_stock
from martwright.sources.tables import Location, Tables


def daily_mart_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Compare daily order counts and delivered revenue between the raw layer and the orders mart.

    The mart drops orders with unknown users and fans out orders with a duplicated country code.
    Each order is weighted by its mart row count, so both sides are computed in a single pass.
    """
    tables = Tables(spark, source)
    users = tables.users.select("user_id", lit(1).alias("known"))
    country_counts = tables.countries.groupBy(col("iso_code").alias("country_iso")).agg(
        count("*").cast("int").alias("listings")
    )
    orders = join_dimension(
        tables.orders, country_counts, "country_iso", "left", spread_by="order_id"
    )
    orders = join_dimension(
        orders, users, "user_id", "left", spread_by="order_id", probe=tables.orders
    )
    mart_row_count = coalesce_zero("known") * coalesce("listings", lit(1))
    revenue = when(is_delivered(), col("total_amount"))
    daily_totals = orders.groupBy(
        truncate_to_day("created_at").alias("order_date")
    ).agg(
        count("*").alias("raw_orders"),
        F.sum(mart_row_count).alias("mart_rows"),
        sum_money(revenue).alias("raw_revenue"),
        sum_money(revenue * mart_row_count).alias("mart_revenue"),
    )
    return daily_totals.selectExpr(
        "*", "raw_orders = mart_rows AND raw_revenue = mart_revenue AS passed"
    )


def order_total_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Return orders whose total differs from the sum of their lines or cannot be validated."""
    tables = Tables(spark, source)
    line_totals = tables.order_items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        bool_or(col("quantity").isNull() | col("unit_price").isNull()).alias(
            "incomplete"
        ),
        sum_money(line_amount()).alias("lines_total"),
    )
    difference = col("total_amount") - coalesce_zero("lines_total")
    issue = (
        when(col("line_count").isNull(), "no_lines")
        .when(col("total_amount").isNull(), "null_total")
        .when(col("incomplete"), "incomplete_line")
        .when(difference != 0, "mismatch")
    )
    checked_orders = tables.orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        coalesce_zero("line_count").alias("line_count"),
        coalesce_zero("lines_total").alias("lines_total"),
        difference.cast(TOTAL_TYPE).alias("difference"),
        issue.alias("issue"),
    )
    return checked_orders.filter(col("issue").isNotNull())


def shop_wms_status_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Cross-tabulate each order's shop status against the status of its latest shipment."""
    tables = Tables(spark, source)
    shop_orders = tables.orders.selectExpr(
        "order_id", "status AS shop_status", "total_amount", "true AS in_shop"
    )
    wms_orders = (
        tables.shipments.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            max_by("status", struct("created_at", "shipment_id")).alias("wms_status"),
            count("*").alias("shipments"),
        )
    )
    found_in = _join_indicator(shop="in_shop", wms="shipments")
    return (
        shop_orders.join(wms_orders, "order_id", "full")
        .groupBy(found_in, "shop_status", "wms_status")
        .agg(
            count("*").alias("orders"),
            sum_or_zero("shipments").alias("shipments"),
            sum_money("total_amount").alias("order_value"),
        )
    )


def stock_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Return products whose shop stock differs from the total across all warehouses."""
    tables = Tables(spark, source)
    shop_stock = tables.products.selectExpr(
        "product_id", "bigint(stock) AS shop_stock", "true AS in_shop"
    )
    wms_stock = (
        current_stock(tables.inventory)
        .groupBy("product_id")
        .agg(sum_or_zero("quantity_on_hand").alias("wms_stock"))
    )
    comparison = shop_stock.join(wms_stock, "product_id", "full").select(
        "product_id",
        _join_indicator(shop="in_shop", wms="wms_stock"),
        "shop_stock",
        "wms_stock",
        (coalesce_zero("wms_stock") - coalesce_zero("shop_stock")).alias("difference"),
    )
    return comparison.filter(col("difference") != 0)


def _join_indicator(shop: str, wms: str) -> Column:
    """Label which sides of a full outer join a row came from, given a non-null column of each."""
    indicator = when(col(wms).isNull(), "shop_only").when(
        col(shop).isNull(), "wms_only"
    )
    return indicator.otherwise("both").alias("found_in")
