"""Referential integrity checks for orphaned and ambiguous foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from martwright.functions.arithmetic import sum_or_zero
from martwright.functions.money import line_amount
from martwright.operators.joins import join_dimension, union_all
from martwright.sources import schemas
from martwright.sources.lake import Lake
from martwright.sources.tables import Location, Tables, open_source

# All foreign keys, as (child table, child column, parent table, referenced column).
FOREIGN_KEYS = (
    (schemas.CITIES, "country_iso", schemas.COUNTRIES, "iso_code"),
    (schemas.ORDERS, "country_iso", schemas.COUNTRIES, "iso_code"),
    (schemas.ORDERS, "user_id", schemas.USERS, "id"),
    (schemas.ORDERS, "city_id", schemas.CITIES, "id"),
    (schemas.ORDER_ITEMS, "order_id", schemas.ORDERS, "id"),
    (schemas.ORDER_ITEMS, "product_id", schemas.PRODUCTS, "id"),
    (schemas.WAREHOUSES, "country_iso", schemas.COUNTRIES, "iso_code"),
    (schemas.SHIPMENTS, "order_id", schemas.ORDERS, "id"),
    (schemas.SHIPMENTS, "warehouse_id", schemas.WAREHOUSES, "id"),
    (schemas.SHIPMENTS, "carrier_id", schemas.CARRIERS, "id"),
    (schemas.INVENTORY, "warehouse_id", schemas.WAREHOUSES, "id"),
    (schemas.INVENTORY, "product_id", schemas.PRODUCTS, "id"),
    (schemas.RETURNS, "shipment_id", schemas.SHIPMENTS, "id"),
)


def audit_foreign_key(
    fk_name: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return one row of foreign key audit counts. Each input must contain only its key column.

    Both sides are aggregated by key before the join, so hot keys do not cause skew.
    """
    child_counts = child_keys.toDF("key").groupBy("key").agg(count("*").alias("rows"))
    parent_counts = (
        parent_keys.toDF("key").groupBy("key").agg(count("*").alias("matches"))
    )
    row_count = col("rows")
    is_null_key = col("key").isNull()
    is_orphan = ~is_null_key & col("matches").isNull()
    return child_counts.join(parent_counts, "key", "left").agg(
        lit(fk_name).alias("link"),
        sum_or_zero(row_count).alias("child_rows"),
        sum_or_zero(when(is_null_key, row_count)).alias("null_rows"),
        sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        sum_or_zero(when(col("matches") > 1, row_count)).alias("ambiguous_rows"),
    )


def orphan_key_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count the null, unmatched and ambiguous values of every foreign key."""
    reader = open_source(spark, source)
    tables = {
        spec: reader.read(spec) for spec in (*schemas.SHOP_TABLES, *schemas.WMS_TABLES)
    }
    return union_all(
        audit_foreign_key(
            f"{child.name}.{child_key}",
            tables[child].select(child_key),
            tables[parent].select(parent_key),
        )
        for child, child_key, parent, parent_key in FOREIGN_KEYS
    )


def sales_items_quarantine(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``quarantine.sales_items`` with lines the sales items mart drops, plus reasons."""
    tables = Tables(spark, source)
    items = tables.order_items
    users = tables.users.select("user_id", lit(True).alias("has_user"))
    products = tables.products.select("product_id", lit(True).alias("has_product"))
    orders = tables.orders.select("order_id", "user_id", lit(True).alias("has_order"))
    orders = join_dimension(orders, users, "user_id", "left", spread_by="order_id")
    lines = join_dimension(items, orders, "order_id", "left", spread_by="order_item_id")
    lines = join_dimension(
        lines, products, "product_id", "left", spread_by="order_item_id", probe=items
    )
    rejection_reason = (
        when(col("has_order").isNull(), "unknown_order")
        .when(col("has_user").isNull(), "unknown_user")
        .when(col("has_product").isNull(), "unknown_product")
    )
    rejected_lines = lines.filter(rejection_reason.isNotNull()).select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        line_amount().alias("line_amount"),
        rejection_reason.alias("reason"),
    )
    return Lake(spark, target).table("quarantine.sales_items").replace(rejected_lines)
