"""Shipment processing times and daily backlog for each warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from martwright.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_day,
    truncate_to_hour,
    micros_between,
    truncate_to_week,
)
from martwright.sources.tables import Location, Tables

# Start and end timestamp columns for each shipment processing stage.
STAGES = {
    "pick": ("created_at", "picked_at"),
    "pack": ("picked_at", "packed_at"),
    "dispatch": ("packed_at", "shipped_at"),
}


def warehouse_stage_times(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate pick, pack and dispatch durations in hours by warehouse and stage start week."""
    stage_structs = [
        struct(
            truncate_to_week(start_col).alias("week_start"),
            lit(stage).alias("stage"),
            micros_between(start_col, end_col).alias("duration"),
        )
        for stage, (start_col, end_col) in STAGES.items()
    ]
    return (
        Tables(spark, source)
        .shipments.select("warehouse_id", inline(array(*stage_structs)))
        .filter(col("duration") >= 0)
        .groupBy("warehouse_id", "week_start", "stage")
        .agg(
            count("*").alias("shipments"),
            (avg("duration") / MICROS_PER_HOUR).alias("mean_hours"),
            (F.max("duration") / MICROS_PER_HOUR).alias("max_hours"),
            count_if(col("duration") > 24 * MICROS_PER_HOUR).alias("over_24_hours"),
        )
    )


def warehouse_daily_backlog(spark: SparkSession, source: Location) -> DataFrame:
    """Return the closing and peak shipment backlog for each warehouse and day.

    The running total is computed within each hour, then across the hourly aggregates. This avoids
    sorting all events for a high-volume warehouse in a single task.
    """
    net_change = col("created") - col("shipped")
    hour_window = Window.partitionBy("warehouse_id", "hour").orderBy("at")
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("hour")
    hourly_backlog = (
        _build_backlog_events(Tables(spark, source).shipments)
        .withColumn("hour", truncate_to_hour("at"))
        .withColumn("rise", F.sum(net_change).over(hour_window))
        .groupBy("warehouse_id", "hour")
        .agg(
            F.sum("created").alias("created"),
            F.sum("shipped").alias("shipped"),
            F.max("rise").alias("rise"),
            F.min("at").alias("first_at"),
        )
        .withColumn("closing", F.sum(net_change).over(warehouse_window))
    )
    # The opening backlog counts towards the daily peak unless it changes at exactly midnight.
    starts_at_midnight = col("first_at") == truncate_to_day("hour").cast(
        "timestamp_ntz"
    )
    hourly_peak = (
        col("closing") - net_change + greatest("rise", when(~starts_at_midnight, 0))
    )
    return hourly_backlog.groupBy(
        "warehouse_id", truncate_to_day("hour").alias("backlog_date")
    ).agg(
        F.sum("created").alias("created"),
        F.sum("shipped").alias("shipped"),
        max_by("closing", "hour").alias("backlog"),
        F.max(hourly_peak).alias("peak_backlog"),
    )


def _build_backlog_events(shipments: DataFrame) -> DataFrame:
    """Count ``created`` and ``shipped`` events by warehouse and timestamp (``at``)."""
    valid_shipments = (
        shipments.filter("warehouse_id IS NOT NULL AND created_at IS NOT NULL")
        .filter("status IS DISTINCT FROM 'cancelled'")
        .filter("shipped_at IS NULL OR shipped_at >= created_at")
    )
    event_cols = posexplode(array("created_at", "shipped_at")).alias("leaves", "at")
    return (
        valid_shipments.select("warehouse_id", event_cols)
        .filter(col("at").isNotNull())
        .groupBy("warehouse_id", "at")
        .agg(
            F.sum(1 - col("leaves")).alias("created"), F.sum("leaves").alias("shipped")
        )
    )
