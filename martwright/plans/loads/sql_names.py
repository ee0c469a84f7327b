"""Register a lake's raw tables and marts in the Spark SQL catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from martwright.operators.joins import union_all
from martwright.plans.loads.snapshots import (
    shop_snapshot_load,
    store_snapshot,
    wms_snapshot_load,
)
from martwright.plans.marts.facts import mart_orders
from martwright.plans.marts.refresh import mart_refresh
from martwright.sources.files import SharedPath
from martwright.sources.lake import Lake
from martwright.sources.schemas import ORDERS
from martwright.sources.scratch import create_small_df
from martwright.sources.tables import Location, RawLayer, open_source
from martwright.sources.views import CATALOG_LAYERS


def register_tables(spark: SparkSession, target: str) -> DataFrame:
    """Register all stored raw tables and marts and return their SQL names, e.g. ``mart.orders``.

    Registration is idempotent and copies no data. The entries reflect later loads and refreshes
    from any session that shares the catalog. Columns used only for partitioning are hidden.
    """
    lake, table_names = Lake(spark, target), []
    for layer in CATALOG_LAYERS:
        for folder in SharedPath(spark, lake.path(layer)).names():
            table = lake.table(f"{layer}.{folder}")
            if table.exists():
                table.register()
                table_names.append((table.name,))
    return create_small_df(spark, table_names, "table_name string")


def describe_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the position, row count and non-null count for each column of a catalog table."""
    df = spark.table(table_name)
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count(column).alias("filled_rows"),
        )
        for position, column in enumerate(df.columns, 1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def sql_table_catalog(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Populate a lake, register its tables, reload the orders, and describe each catalog table."""
    lake = Lake(spark, target)
    shop_snapshot_load(spark, source, lake.location)
    wms_snapshot_load(spark, source, lake.location)
    mart_refresh(spark, RawLayer(lake), lake.location)
    table_names = register_tables(spark, lake.location)
    store_snapshot(open_source(spark, source).read(ORDERS), ORDERS, lake)
    mart_orders(spark, RawLayer(lake), lake.location)
    return union_all(describe_table(spark, name) for (name,) in table_names.collect())
