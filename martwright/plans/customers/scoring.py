"""RFM scoring by country, by month and with approximate cut points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    lit,
    percentile_approx,
)

from martwright.functions.money import cents_to_amount_checked, to_cents
from martwright.functions.segments import SCORES
from martwright.functions.times import truncate_to_month
from martwright.operators.joins import with_summary
from martwright.plans.marts.rfm import (
    MEASURES,
    MAX_SCORE,
    compute_customer_totals,
    filter_known_customers,
    rank_keys,
    score_customers,
)
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

# Approximate cut points have a relative rank error of at most 1 / CUT_POINT_ACCURACY.
CUT_POINT_ACCURACY = 2000


def rfm_by_country(spark: SparkSession, source: Location) -> DataFrame:
    """Score and segment customers within each country rather than globally."""
    tables = Tables(spark, source)
    group_columns = ["country_iso"]
    totals = materialize(
        compute_customer_totals(
            tables.orders.filter("country_iso IS NOT NULL"), group_columns
        )
    )
    scored = filter_known_customers(score_customers(totals, group_columns), tables)
    return scored.select("country_iso", "user_id", *MEASURES, *SCORES, "segment")


def rfm_monthly_history(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``history.rfm_customers`` with each customer's month-end RFM codes and segments.

    Orders are scanned once, and each month is scored independently from running totals.
    """
    totals = materialize(_compute_month_end_totals(Tables(spark, source)))
    scored = score_customers(totals, ["month"]).filter("is_known")
    history = scored.select("month", "user_id", *MEASURES, "rfm_code", "segment")
    table = Lake(spark, target).table("history.rfm_customers", partition_by="month")
    return table.replace(history.hint("rebalance", "month"))


def _compute_month_end_totals(tables: Tables) -> DataFrame:
    """Compute running totals per customer, forward-filled over later months that have any orders.

    The ``is_known`` flag is joined here, before the rows are exploded by month.
    """
    dated_orders = tables.orders.filter(col("created_at").isNotNull())
    dated_orders = dated_orders.withColumn("month", truncate_to_month("created_at"))
    monthly_totals = materialize(compute_customer_totals(dated_orders, ["month"]))
    users = tables.users.selectExpr("user_id", "true AS is_known")
    user_window = Window.partitionBy("user_id").orderBy("month")
    running_totals = monthly_totals.join(users, "user_id", "left").withColumns(
        {
            "frequency": F.sum("frequency").over(user_window).cast("int"),
            "monetary": cents_to_amount_checked(
                F.sum(to_cents("monetary")).over(user_window), "a running spend"
            ),
            "next_month": lead("month").over(user_window),
        }
    )
    calendar = monthly_totals.agg(collect_set("month").alias("months"))
    months_to_fill = F.filter(
        "months",
        lambda m: (m >= col("month")) & coalesce(m < col("next_month"), lit(True)),
    )
    filled = with_summary(running_totals, calendar).withColumn(
        "month", explode(months_to_fill)
    )
    return filled.drop("months", "next_month")


def approx_cut_points(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate cut points with quantile sketches in one pass, without shuffling customer rows."""
    quintiles = [step / MAX_SCORE for step in range(1, MAX_SCORE)]
    return totals.groupBy(*by).agg(
        *[
            percentile_approx(key, quintiles, CUT_POINT_ACCURACY).alias(f"{score}_cuts")
            for score, key in rank_keys().items()
        ]
    )


def approx_rfm_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Compute approximate RFM scores, which can differ from exact ones only near a cut point."""
    tables = Tables(spark, source)
    totals = materialize(compute_customer_totals(tables.orders))
    scored = filter_known_customers(
        score_customers(totals, cut_points=approx_cut_points), tables
    )
    return scored.select("user_id", *MEASURES, *SCORES, "segment")
