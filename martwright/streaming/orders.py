"""Streaming jobs that consume new orders, assuming each order arrives exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import sum_money
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_hour, truncate_to_month
from martwright.operators.upsert import KeyedTable, hash_bucket, upsert
from martwright.plans.marts.facts import enrich_orders
from martwright.plans.marts.rfm import (
    MEASURES,
    compute_customer_totals,
    filter_known_customers,
    score_customers,
)
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables
from martwright.streaming.feeds import MicroBatch, start_foreach_batch


def start_orders_mart(
    orders: DataFrame, source: Location, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append orders to ``mart.orders_live`` with customer and location attributes from ``source``."""
    mart = lake.table("mart.orders_live")

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(mart):
            mart.append(
                enrich_orders(batch.rows, Tables(lake.spark, source)), batch.tags
            )

    return start_foreach_batch(orders, lake, "orders_mart", append_batch, every)


def start_hourly_sales(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain order counts and delivered revenue per hour and country in ``mart.hourly_sales``.

    A late-arriving order counts in the hour it was created. The state is one row per hour and
    country, and each batch rewrites only the month partitions in which a total changed.
    """
    mart = lake.table("mart.hourly_sales", partition_by="month")
    keys = ["hour_start", "country_iso"]
    totals = (
        orders.filter(col("created_at").isNotNull())
        .withColumn("hour_start", truncate_to_hour("created_at"))
        .groupBy(*keys)
        .agg(
            count("*").alias("orders"),
            count_if(is_delivered()).alias("delivered_orders"),
            sum_money(when(is_delivered(), col("total_amount"))).alias(
                "delivered_revenue"
            ),
        )
        .withColumn("month", truncate_to_month("hour_start"))
    )

    def upsert_batch(batch: MicroBatch) -> None:
        upsert(mart, batch.rows, keys, version=["orders"])

    return start_foreach_batch(
        totals, lake, "hourly_sales", upsert_batch, every, "update"
    )


def rfm_measures_table(lake: Lake) -> KeyedTable:
    """Return the per-user RFM table. Frequency only increases, so it serves as the row version."""
    return KeyedTable(lake, "state.rfm_measures", ["user_id"], ["frequency"], "bucket")


def start_rfm_measures(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's last order time, frequency and spend for ``current_segments`` to score."""
    measures_table = rfm_measures_table(lake)
    totals = compute_customer_totals(orders).withColumn(
        "bucket", hash_bucket(["user_id"])
    )

    def upsert_batch(batch: MicroBatch) -> None:
        measures_table.upsert(batch.rows)

    return start_foreach_batch(
        totals, lake, "rfm_measures", upsert_batch, every, "update"
    )


def current_segments(spark: SparkSession, source: Location, target: str) -> DataFrame:
    """Segment known customers using the RFM measures stored in the lake, without scanning orders."""
    measures = materialize(rfm_measures_table(Lake(spark, target)).read())
    scored = filter_known_customers(score_customers(measures), Tables(spark, source))
    return scored.select("user_id", "last_order_at", *MEASURES, "rfm_code", "segment")
