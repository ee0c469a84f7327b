"""Customer activity: retention, repurchase intervals, signup conversion and distinct counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    median,
)

from martwright.functions.arithmetic import safe_divide
from martwright.functions.money import TOTAL_TYPE, sum_money
from martwright.functions.statuses import is_delivered
from martwright.functions.times import (
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
    add_hours,
)
from martwright.operators.joins import join_dimension, with_summary
from martwright.sources.lake import Lake
from martwright.sources.tables import Location, Tables

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def get_purchases(tables: Tables) -> DataFrame:
    """Return delivered orders with a non-null user id and timestamp, including unknown users."""
    delivered = tables.orders.filter(is_delivered())
    return delivered.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    user_months = (
        get_purchases(Tables(spark, source))
        .groupBy("user_id", truncate_to_month("created_at").alias("month"))
        .agg(sum_money("total_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_months = user_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cumulative_window)
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
        F.sum("revenue")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def repurchase_intervals(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize the gaps between purchase days for each repeat customer.

    A customer is ``overdue`` if the current gap exceeds all earlier ones. Orders are first
    deduplicated by day, so the number of calendar days bounds each customer's window partition.
    """
    purchases = get_purchases(Tables(spark, source)).select(
        "user_id", truncate_to_day("created_at").alias("day")
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    interval_stats = (
        purchases.distinct()
        .withColumn("gap", gap_days)
        .filter(col("gap").isNotNull())
        .groupBy("user_id")
        .agg(
            (count("*") + 1).cast("int").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
    )
    return (
        with_summary(
            interval_stats,
            purchases.agg(date_add(F.max("day"), 1).alias("analysis_date")),
        )
        .withColumn("recency_days", datediff("analysis_date", "last_day"))
        .withColumn("overdue", col("recency_days") > col("max_gap_days"))
        .drop("analysis_date", "last_day")
    )


def signup_conversion(spark: SparkSession, source: Location) -> DataFrame:
    """Count the users who ordered, received an order and repurchased, by signup month."""
    tables = Tables(spark, source)
    users = tables.users.select("user_id", "registered_at")
    ordered_at = col("created_at")
    registered_at = col("registered_at")
    within_30_days = (ordered_at >= registered_at) & (
        ordered_at < add_hours(registered_at, 30 * 24)
    )
    buyers = (
        join_dimension(tables.orders, users, "user_id", spread_by="order_id")
        .groupBy("user_id")
        .agg(
            bool_or(within_30_days).alias("early"),
            count_if(is_delivered()).alias("deliveries"),
        )
    )
    return (
        users.join(buyers, "user_id", "left")
        .groupBy(truncate_to_month(registered_at).alias("signup_month"))
        .agg(
            count("*").alias("users"),
            count("deliveries").alias("ordered"),
            count_if("early").alias("ordered_within_30_days"),
            count_if(col("deliveries") >= 1).alias("delivered"),
            count_if(col("deliveries") >= 2).alias("repeated"),
        )
    )


def approx_customer_counts(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers by country and month. A null in either column denotes a total.

    One HyperLogLog sketch per country and month is stored in ``summary.customer_sketches``. Totals
    are computed by merging the sketches, which avoids a second scan of the orders.
    """
    sketches = (
        get_purchases(Tables(spark, source))
        .filter(col("country_iso").isNotNull())
        .groupBy("country_iso", truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    stored_sketches = (
        Lake(spark, target).table("summary.customer_sketches").replace(sketches)
    )
    return stored_sketches.cube("country_iso", "month").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
