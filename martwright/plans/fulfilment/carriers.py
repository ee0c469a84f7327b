"""Carrier transit times and shipping cost audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from martwright.functions.money import sum_money
from martwright.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    truncate_to_month,
)
from martwright.operators.joins import null_safe_join, join_dimension
from martwright.operators.ordered import compute_order_statistics, quantile_position
from martwright.sources.tables import Location, Tables

PERCENTILES = (50, 90, 99)


def get_transit_times(tables: Tables) -> DataFrame:
    """Return shipments delivered at or after dispatch, with ``transit`` time in microseconds."""
    valid_shipments = tables.shipments.filter(col("delivered_at") >= col("shipped_at"))
    return valid_shipments.withColumn(
        "transit", micros_between("shipped_at", "delivered_at")
    )


def carrier_transit_times(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the mean and exact percentiles of transit hours by carrier and destination country."""
    tables = Tables(spark, source)
    lane_keys = ["carrier_id", "destination_country"]
    deliveries = get_transit_times(tables)
    positions = {
        f"p{percent}_hours": quantile_position(percent, 100) for percent in PERCENTILES
    }
    percentiles = compute_order_statistics(deliveries, lane_keys, "transit", positions)
    means = deliveries.groupBy(*lane_keys).agg(
        count("*").alias("shipments"), avg("transit").alias("mean_hours")
    )
    hour_columns = [
        (col(name) / MICROS_PER_HOUR).alias(name) for name in ("mean_hours", *positions)
    ]
    return (
        null_safe_join(means, percentiles, lane_keys)
        .join(tables.carriers, "carrier_id", "left")
        .select(*lane_keys, "service_level", "shipments", *hour_columns)
    )


def shipping_cost_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count and sum overcharges and undercharges against the tariff, by carrier and month.

    A shipment is ``unchecked`` if its carrier, weight, cost or any tariff component is missing.
    """
    tables = Tables(spark, source)
    tariffs = tables.carriers.select("carrier_id", "base_cost", "per_kg_cost")
    expected_cost = F.round(col("base_cost") + col("per_kg_cost") * col("weight_kg"), 2)
    excess = col("excess")
    return (
        join_dimension(
            tables.shipments, tariffs, "carrier_id", "left", spread_by="shipment_id"
        )
        .withColumn("excess", col("total_cost") - expected_cost)
        .groupBy("carrier_id", truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("shipments"),
            count_if(excess.isNull()).alias("unchecked"),
            count_if(excess > 0).alias("overcharged"),
            count_if(excess < 0).alias("undercharged"),
            sum_money(when(excess > 0, excess)).alias("overcharge"),
            sum_money(when(excess < 0, -excess)).alias("undercharge"),
        )
    )
