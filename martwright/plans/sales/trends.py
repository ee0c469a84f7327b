"""Time series of delivered orders per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, unix_date

from martwright.functions.money import TOTAL_TYPE, sum_money
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_day, truncate_to_month
from martwright.sources.tables import Location, Tables

YOY_LAG_DAYS = 52 * 7
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_sales_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Return daily orders and revenue per country, with rolling and prior-year revenue.

    Prior-year revenue is from the same weekday 52 weeks earlier. The windows run over one row per
    day, so their partition size is bounded by the date range.
    """
    daily_sales = (
        _get_dated_deliveries(Tables(spark, source))
        .groupBy("country_iso", truncate_to_day("created_at").alias("order_date"))
        .agg(count("*").alias("orders"), sum_money("total_amount").alias("revenue"))
    )
    date_window = Window.partitionBy("country_iso").orderBy(unix_date("order_date"))

    def sum_revenue(from_days_ago: int, to_days_ago: int = 0) -> Column:
        range_window = date_window.rangeBetween(-from_days_ago, -to_days_ago)
        return F.sum("revenue").over(range_window).cast(TOTAL_TYPE)

    return daily_sales.withColumns(
        {
            "revenue_7d": sum_revenue(6),
            "revenue_28d": sum_revenue(27),
            "revenue_year_ago": sum_revenue(YOY_LAG_DAYS, YOY_LAG_DAYS),
        }
    )


def approx_order_value_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country and month.

    Tasks shuffle bounded-size sketches instead of raw amounts, regardless of group size.
    """
    amount = col("total_amount").cast("double")
    estimates = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        _get_dated_deliveries(Tables(spark, source))
        .filter(col("total_amount").isNotNull())
        .groupBy("country_iso", truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _get_dated_deliveries(tables: Tables) -> DataFrame:
    return tables.orders.filter(is_delivered() & col("created_at").isNotNull())
