"""Current stock levels per warehouse and product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.ranges import ID_RANGE, with_id_range, compute_range_bounds
from martwright.operators.upsert import KeyedTable, newest
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

STOCK_KEY = ["warehouse_id", "product_id"]
# Keep the latest update. Null timestamps sort oldest, and the highest id breaks ties.
VERSION_COLUMNS = ["updated_at", "inventory_id"]
STOCK_COLUMNS = [
    *STOCK_KEY,
    "inventory_id",
    "quantity_on_hand",
    "reserved_qty",
    "reorder_threshold",
    "updated_at",
]


def current_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest record per warehouse and product, dropping records where either is null."""
    return newest(
        inventory.filter(_has_stock_key()).select(*STOCK_COLUMNS),
        STOCK_KEY,
        VERSION_COLUMNS,
    )


def upsert_stock(records: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a batch of stock records into ``replica.stock`` and return that table.

    Older records never overwrite newer ones, so duplicate and out-of-order batches are safe.
    Records with an incomplete key are appended to ``quarantine.stock`` unless already there. The
    first batch sets the product range bounds; later batches are appended and compacted together.
    """
    quarantine = lake.table("quarantine.stock")
    rejected = records.filter(~_has_stock_key())
    if quarantine.exists():
        rejected = rejected.subtract(quarantine.read())
    quarantine.append(rejected)

    stock = _stock_table(lake)
    batch = materialize(current_stock(records))
    if stock.main.exists():
        stock.upsert(with_id_range(batch, "product_id", stock.main.tags()["bounds"]))
    else:
        bounds = compute_range_bounds(batch, "product_id")
        partitioned = with_id_range(batch, "product_id", bounds).hint(
            "rebalance", ID_RANGE
        )
        stock.main.replace(partitioned, {"bounds": bounds})
    return stock.read().drop(ID_RANGE)


def stored_stock(spark: SparkSession, target: str) -> DataFrame:
    """Read the current stock records from a lake's replica."""
    return _stock_table(Lake(spark, target)).read().drop(ID_RANGE)


def load_stock(spark: SparkSession, source: Location, target: str) -> DataFrame:
    """Upsert a source's stock records into ``replica.stock`` as a single batch."""
    return upsert_stock(Tables(spark, source).inventory, Lake(spark, target))


def _stock_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "replica.stock", STOCK_KEY, VERSION_COLUMNS, ID_RANGE)


def _has_stock_key() -> Column:
    return col("warehouse_id").isNotNull() & col("product_id").isNotNull()
