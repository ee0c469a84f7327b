"""Plan transfers of surplus stock to warehouses below their reorder threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, sort_array, struct

from martwright.functions.arithmetic import coalesce_zero
from martwright.kernels.transport import plan_transfers
from martwright.operators.joins import join_dimension
from martwright.plans.changes.stock import current_stock
from martwright.plans.fulfilment.inventory import available_units
from martwright.plans.sites.places import get_active_warehouses
from martwright.session import get_shuffle_partitions
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

TRANSFER_SCHEMA = (
    "product_id bigint, from_warehouse_id bigint, to_warehouse_id bigint,"
    " units bigint, distance_km double"
)


def stock_rebalancing(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Replace ``plan.stock_transfers`` with each product's shortest transfers, and sum them up.

    Products are independent problems, each with at most one row per open warehouse. Spark spreads
    them over the cluster, and tasks solve them exactly.
    """
    tables = Tables(spark, source)
    sites = get_active_warehouses(tables).select("site_id", "lat", "lon")
    balance = col("balance")
    stock = current_stock(tables.inventory).select(
        "product_id",
        col("warehouse_id").alias("site_id"),
        (available_units() - coalesce_zero("reorder_threshold")).alias("balance"),
    )
    product_balances = materialize(
        join_dimension(
            stock.filter(balance != 0), sites, "site_id", spread_by="product_id"
        )
        .repartition(get_shuffle_partitions(spark), "product_id")
        .groupBy("product_id")
        .agg(
            F.sum(greatest(balance, lit(0))).alias("spare"),
            F.sum(greatest(-balance, lit(0))).alias("needed"),
            sort_array(collect_list(struct(*sites.columns, balance))).alias(
                "positions"
            ),
        )
        .filter("spare > 0 AND needed > 0")
    )
    planned_transfers = product_balances.select("product_id", "positions").mapInArrow(
        plan_transfers, TRANSFER_SCHEMA
    )
    transfers = (
        Lake(spark, target).table("plan.stock_transfers").replace(planned_transfers)
    )
    transfer_totals = transfers.groupBy("product_id").agg(
        F.sum("units").alias("units_moved"),
        F.sum(col("units") * col("distance_km")).alias("unit_km"),
    )
    return product_balances.drop("positions").join(transfer_totals, "product_id")
