"""Run the streaming jobs on a landing folder."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.lake import Lake
from martwright.sources.schemas import (
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    SHIPMENTS,
    TableSpec,
)
from martwright.sources.tables import Location, Tables
from martwright.streaming.changes import (
    start_change_ingest,
    start_city_demand,
    start_orders_upsert,
)
from martwright.streaming.feeds import read_feed
from martwright.streaming.matching import start_order_lines, start_unshipped_orders
from martwright.streaming.orders import (
    start_hourly_sales,
    start_orders_mart,
    start_rfm_measures,
)

Stream = Literal[
    "change_ingest",
    "orders_upsert",
    "city_demand",
    "orders_mart",
    "hourly_sales",
    "rfm_measures",
    "order_lines",
    "unshipped_orders",
]


def follow(
    spark: SparkSession,
    stream: Stream,
    landing: str,
    target: str,
    source: Location | None = None,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Run a streaming job on the available data or, if ``every`` is set, until it is stopped.

    New rows land as Parquet files in ``<landing>/shop_orders``, ``<landing>/shop_order_changes``
    and so on. Snapshots and dimension tables are read from ``source``, which defaults to the
    target's raw layer.
    """
    lake = Lake(spark, target)
    source = source or target
    tables = Tables(spark, source)

    def read_stream(spec: TableSpec) -> DataFrame:
        return read_feed(spark, f"{landing}/{spec.name}", spec, files_per_batch)

    match stream:
        case "change_ingest":
            query = start_change_ingest(read_stream(ORDER_CHANGES), lake, every)
        case "orders_upsert":
            query = start_orders_upsert(
                tables.orders, read_stream(ORDER_CHANGES), lake, every
            )
        case "city_demand":
            query = start_city_demand(
                tables.orders, read_stream(ORDER_CHANGES), lake, every
            )
        case "orders_mart":
            query = start_orders_mart(read_stream(ORDERS), source, lake, every)
        case "hourly_sales":
            query = start_hourly_sales(read_stream(ORDERS), lake, every)
        case "rfm_measures":
            query = start_rfm_measures(read_stream(ORDERS), lake, every)
        case "order_lines":
            query = start_order_lines(
                read_stream(ORDERS), read_stream(ORDER_ITEMS), lake, every
            )
        case "unshipped_orders":
            query = start_unshipped_orders(
                read_stream(ORDERS), read_stream(SHIPMENTS), lake, every
            )
        case _:
            raise ValueError(f"there is no streaming job named {stream!r}")
    query.awaitTermination()
