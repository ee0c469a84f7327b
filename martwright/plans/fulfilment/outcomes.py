"""Order fulfilment metrics and product refund rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.money import TOTAL_TYPE, line_amount, sum_money
from martwright.functions.statuses import paid_refund
from martwright.operators.checks import check_counts, require_passed
from martwright.operators.joins import join_dimension
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables, count_rows


def mart_order_fulfilment(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``mart.order_fulfilment`` with shipments, cost, returns and net amount per order.

    Returns are aggregated by shipment and shipments by order before joining, to avoid double
    counting. The mart is overwritten only if its row count matches the orders table.
    """
    tables = Tables(spark, source)
    all_delivered = count("delivered_at") == count("*")
    shipment_totals = (
        tables.shipments.join(
            _aggregate_returns_by_shipment(tables), "shipment_id", "left"
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("shipments"),
            sum_money("total_cost").alias("shipping_cost"),
            F.min("shipped_at").alias("first_shipped_at"),
            when(all_delivered, F.max("delivered_at")).alias("completed_at"),
            F.sum("return_count").alias("return_count"),
            sum_money("refunded").alias("refunded"),
        )
    )
    metric_cols = ("shipments", "shipping_cost", "return_count", "refunded")
    mart = (
        tables.orders.select("order_id", "status", "total_amount")
        .join(shipment_totals, "order_id", "left")
        .withColumns({name: coalesce_zero(name) for name in metric_cols})
        .withColumn(
            "net_amount",
            expr("total_amount - shipping_cost - refunded").cast(TOTAL_TYPE),
        )
    )
    table_name = "mart.order_fulfilment"

    def verify_row_count(written_df: DataFrame) -> None:
        require_passed(
            check_counts(table_name, count_rows(tables.orders), count_rows(written_df))
        )

    return Lake(spark, target).table(table_name).replace(mart, verify=verify_row_count)


def product_refund_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Return delivered revenue, refund amount and refund rate for each product.

    Returns reference shipments rather than products, so each order's refunds are prorated across
    its lines by line amount.
    """
    tables = Tables(spark, source)
    sales = materialize(
        get_delivered_lines(tables)
        .filter("product_id IS NOT NULL AND quantity > 0 AND unit_price > 0")
        .groupBy("order_id", "product_id")
        .agg(sum_money(line_amount()).alias("amount"))
    )
    refunds = (
        tables.shipments.join(_aggregate_returns_by_shipment(tables), "shipment_id")
        .groupBy("order_id")
        .agg(sum_money("refunded").alias("refunded"))
    )
    refund_shares = (
        sales.groupBy("order_id")
        .agg(sum_money("amount").alias("order_amount"))
        .join(refunds, "order_id")
        .select(
            "order_id", safe_divide("refunded", "order_amount").alias("refunded_share")
        )
    )
    product_totals = (
        join_dimension(
            sales,
            materialize(refund_shares),
            "order_id",
            "left",
            spread_by="product_id",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            count("refunded_share").alias("returned_orders"),
            sum_money("amount").alias("revenue"),
            sum_or_zero(col("amount") * col("refunded_share")).alias("refund"),
        )
    )
    return product_totals.withColumn("refund_rate", safe_divide("refund", "revenue"))


def _aggregate_returns_by_shipment(tables: Tables) -> DataFrame:
    return tables.returns.groupBy("shipment_id").agg(
        count("*").alias("return_count"), sum_money(paid_refund()).alias("refunded")
    )
