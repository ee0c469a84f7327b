"""RFM segment reports: value, migration, category mix and control group sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, shiftright, xxhash64

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.money import line_amount, sum_money, to_cents
from martwright.functions.times import timestamp_literal
from martwright.operators.joins import join_dimension, with_summary
from martwright.operators.ordered import (
    GROUP_SIZE_COL,
    SLICE_COL,
    compute_order_statistics,
    quantile_position,
    with_running_sums,
)
from martwright.plans.marts.rfm import segment_customers
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

# The top 12 bits of a 64-bit hash split each segment into 4,096 evenly sized buckets.
_SAMPLE_BUCKET_SHIFT = 52


def rfm_segment_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize the size and value of each segment, including exact median customer spend."""
    customers = segment_customers(Tables(spark, source))
    customers = materialize(
        customers.select("segment", "recency_days", "frequency", "monetary")
    )
    median_positions = {
        "lower": quantile_position(1, 2),
        "upper": quantile_position(1, 2, col(GROUP_SIZE_COL) + 1),
    }
    customers_with_spend = customers.filter(col("monetary").isNotNull())
    medians = compute_order_statistics(
        customers_with_spend, ["segment"], to_cents("monetary"), median_positions
    )
    segments = customers.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("frequency").alias("orders"),
        sum_money("monetary").alias("revenue"),
        avg("recency_days").alias("mean_recency_days"),
    )
    global_window = Window.partitionBy()
    return segments.join(medians, "segment", "left").select(
        "segment",
        "customers",
        "orders",
        "revenue",
        safe_divide("customers", F.sum("customers").over(global_window)).alias(
            "customer_share"
        ),
        safe_divide("revenue", F.sum("revenue").over(global_window)).alias(
            "revenue_share"
        ),
        "mean_recency_days",
        ((col("lower") + col("upper")) / 200).alias("median_monetary"),
    )


def rfm_segment_migration(
    spark: SparkSession, source: Location, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Compute the customer count and change in spend for each segment transition since ``cutoff``.

    ``from_segment`` is scored on the orders before the cutoff, and is null for newer customers.
    """
    tables = Tables(spark, source)
    customers_at_cutoff = segment_customers(
        tables, tables.orders.filter(col("created_at") < timestamp_literal(cutoff))
    )
    previous = customers_at_cutoff.selectExpr(
        "user_id", "segment AS from_segment", "monetary AS spent_before"
    )
    current = segment_customers(tables).selectExpr(
        "user_id", "segment AS to_segment", "monetary"
    )
    transitions = (
        current.join(previous, "user_id", "left")
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            sum_money(coalesce_zero("monetary") - coalesce_zero("spent_before")).alias(
                "monetary_change"
            ),
        )
    )
    share = safe_divide(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "customers",
        share.alias("share_of_from"),
        "monetary_change",
    )


def segment_category_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate sales by segment and category. ``lift`` > 1 means above-average revenue share."""
    tables = Tables(spark, source)
    purchases = (
        get_delivered_lines(tables, ["user_id"], ["category"])
        .groupBy("user_id", "category")
        .agg(
            F.sum("quantity").alias("units"), sum_money(line_amount()).alias("revenue")
        )
    )
    category_mix = materialize(
        purchases.join(
            segment_customers(tables).select("user_id", "segment"), "user_id"
        )
        .groupBy("segment", "category")
        .agg(
            count("*").alias("buyers"),
            sum_or_zero("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
    )
    segment_revenue = category_mix.groupBy("segment").agg(
        F.sum("revenue").alias("of_segment")
    )
    totals = segment_revenue.withColumn(
        "of_all", category_mix.agg(F.sum("revenue")).scalar()
    )
    category_revenue = F.sum("revenue").over(Window.partitionBy("category"))
    return (
        join_dimension(category_mix, totals, "segment", spread_by="category")
        .withColumn("revenue_share", safe_divide("revenue", "of_segment"))
        .withColumn(
            "lift",
            safe_divide("revenue_share", safe_divide(category_revenue, "of_all")),
        )
        .drop("of_segment", "of_all")
    )


def segment_control_sample(
    spark: SparkSession, source: Location, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Flag a stratified sample (1 / ``one_in`` per segment, rounded up) as a campaign control group.

    Customers are ranked by a hash of ``seed`` and their id, so the sample is deterministic for a
    given seed regardless of partitioning.
    """
    customers = segment_customers(Tables(spark, source)).select("user_id", "segment")
    hashed = materialize(customers).withColumn("draw", xxhash64(lit(seed), "user_id"))
    bucketed = hashed.withColumn(SLICE_COL, shiftright("draw", _SAMPLE_BUCKET_SHIFT))
    ranked = with_running_sums(
        bucketed, ["segment"], ["draw", "user_id"], position=lit(1)
    )
    sample_sizes = hashed.groupBy("segment").agg(
        quantile_position(1, one_in, count("*")).alias("quota")
    )
    return with_summary(ranked, sample_sizes, ["segment"], ["user_id"]).select(
        "user_id", "segment", (col("position") <= col("quota")).alias("in_control")
    )
