"""Top-down weekly demand forecast per product.

Most products' sales are too sparse to estimate seasonality. Total demand is therefore forecast from
its recent level and last year's seasonality, then allocated by product share of recent sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    get,
    least,
    lit,
    median,
    posexplode,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_day
from martwright.models.quality import write_quality_metrics
from martwright.operators.joins import with_summary
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

WEEKS_PER_YEAR = 52
# Lookback windows before the cutoff for the shop's demand level, the product shares, and the
# moving-average baseline that the forecast is compared with.
LEVEL_WEEKS = 13
SHARE_WEEKS = 52
BASELINE_WEEKS = 8


def weekly_demand_forecast(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = date(2025, 11, 10),
    weeks: int = 4,
) -> DataFrame:
    """Overwrite ``mart.demand_forecast`` with weekly forecast and actual units from ``cutoff``."""
    tables = Tables(spark, source)
    lake = Lake(spark, target)
    week = (
        floor(datediff(truncate_to_day("created_at"), lit(cutoff)) / 7)
        .cast("int")
        .alias("week")
    )
    sales = materialize(
        get_delivered_lines(tables, ["created_at"], [])
        .filter((col("quantity") > 0) & week.between(-SHARE_WEEKS, weeks - 1))
        .groupBy("product_id", week)
        .agg(F.sum("quantity").alias("units"))
    )
    weekly_orders = (
        tables.orders.filter(is_delivered())
        .groupBy(week)
        .agg(count("*").alias("orders"))
    )
    weekly_totals = weekly_orders.join(
        sales.groupBy("week").agg(F.sum("units").alias("units")), "week", "left"
    )

    product_stats = sales.groupBy("product_id").agg(
        _sum_over_weeks("units", -SHARE_WEEKS, 0).alias("recent_units"),
        (_sum_over_weeks("units", -BASELINE_WEEKS, 0) / BASELINE_WEEKS).alias(
            "baseline_units"
        ),
        array(
            *[_sum_over_weeks("units", offset, offset + 1) for offset in range(weeks)]
        ).alias("actuals"),
    )
    catalogue = tables.products.select("product_id").join(
        product_stats, "product_id", "left"
    )
    forecasts = (
        with_summary(catalogue, _forecast_shop_demand(weekly_totals, weeks))
        .select("*", posexplode("per_recent_unit").alias("ahead", "factor"))
        .select(
            "product_id",
            date_add(lit(cutoff), 7 * col("ahead")).alias("week_start"),
            coalesce_zero(get("actuals", "ahead")).alias("actual_units"),
            coalesce_zero(col("recent_units") * col("factor")).alias("forecast_units"),
            coalesce_zero("baseline_units").alias("baseline_units"),
        )
    )
    stored = lake.table("mart.demand_forecast").replace(forecasts)
    write_quality_metrics(
        lake, "demand_forecast", _evaluate_forecast(stored, tables.products)
    )
    return stored.drop("baseline_units")


def _sum_over_weeks(measure: str, start_week: int, end_week: int) -> Column:
    """Sum ``measure`` over weeks in ``[start_week, end_week)``. Week 0 starts at the cutoff."""
    return sum_or_zero(
        when(col("week").between(start_week, end_week - 1), col(measure))
    )


def _forecast_shop_demand(weekly_totals: DataFrame, weeks: int) -> DataFrame:
    """Return one row with ``per_recent_unit``: each week's forecast units per unit recently sold.

    Level and seasonality use order counts, and basket size is the median across weeks, so a
    wholesale order is not mistaken for a high-demand week. Last year's level uses only the weeks
    covered by the data; if there are none, no seasonal adjustment is applied.
    """
    level = _sum_over_weeks("orders", -LEVEL_WEEKS, 0) / LEVEL_WEEKS
    orders_last_year = _sum_over_weeks(
        "orders", -WEEKS_PER_YEAR - LEVEL_WEEKS, -WEEKS_PER_YEAR
    )
    level_last_year = safe_divide(
        orders_last_year, least(-WEEKS_PER_YEAR - F.min("week"), lit(LEVEL_WEEKS))
    )
    basket_size = median(
        when(col("week").between(-SHARE_WEEKS, -1), safe_divide("units", "orders"))
    )

    def seasonal_index(offset: int) -> Column:
        same_week_last_year = _sum_over_weeks(
            "orders", offset - WEEKS_PER_YEAR, min(offset - WEEKS_PER_YEAR + 1, 0)
        )
        return coalesce(safe_divide(same_week_last_year, level_last_year), lit(1.0))

    recent_units = _sum_over_weeks("units", -SHARE_WEEKS, 0)
    factors = [
        safe_divide(level * seasonal_index(offset) * basket_size, recent_units)
        for offset in range(weeks)
    ]
    return weekly_totals.agg(array(*factors).alias("per_recent_unit"))


def _evaluate_forecast(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and baseline, measured at week and category grain."""
    metric_cols = {
        "absolute_error": "forecast_units",
        "error_of_recent_mean": "baseline_units",
    }
    signed_errors = [
        F.sum(col(units_col) - col("actual_units")).alias(metric)
        for metric, units_col in metric_cols.items()
    ]
    return (
        forecasts.join(products.select("product_id", "category"), "product_id")
        .groupBy("week_start", "category")
        .agg(*signed_errors)
        .agg(*[F.sum(F.abs(metric)).alias(metric) for metric in metric_cols])
    )
