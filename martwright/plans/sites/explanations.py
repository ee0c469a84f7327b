"""Score breakdowns and demand exclusion reasons for candidate cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from martwright.functions.money import sum_money
from martwright.functions.statuses import is_delivered
from martwright.operators.joins import join_dimension
from martwright.plans.marts.candidates import (
    FINAL_WEIGHTS,
    city_measures,
    demand_totals,
    score_candidates,
)
from martwright.sources.tables import Location, Tables


def site_score_breakdown(spark: SparkSession, source: Location) -> DataFrame:
    """Return the four scaled measures behind each city's score and rank in the candidates mart.

    They show, for example, that only the leading city scores above zero for orders or customers.
    """
    tables = Tables(spark, source)
    scored_cities = score_candidates(city_measures(demand_totals(tables), tables))
    scaled_cols = [col(f"scaled_{measure}").cast("double") for measure in FINAL_WEIGHTS]
    return scored_cities.select(
        "city_id", "country_name", *scaled_cols, col("candidate_rank").cast("bigint")
    )


def site_demand_exclusions(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize delivered orders included in or excluded from city scoring, per country code.

    ``outcome`` is the first matching exclusion reason (``no_coordinates``, ``no_lines``,
    ``unknown_country``, ``unknown_city``), or ``counted`` if none applies.
    """
    tables = Tables(spark, source)
    delivered_orders = tables.orders.filter(is_delivered())
    orders_with_lines = tables.order_items.selectExpr(
        "order_id", "true AS has_lines"
    ).distinct()
    countries = tables.countries.selectExpr(
        "iso_code AS country_iso", "true AS has_country"
    )
    cities = tables.cities.selectExpr("city_id", "true AS has_city")
    orders = join_dimension(
        delivered_orders,
        countries.distinct(),
        "country_iso",
        "left",
        spread_by="order_id",
    )
    orders = join_dimension(
        orders, cities, "city_id", "left", spread_by="order_id", probe=delivered_orders
    )
    outcome = (
        when(col("order_lat").isNull() | col("order_lon").isNull(), "no_coordinates")
        .when(col("has_lines").isNull(), "no_lines")
        .when(col("has_country").isNull(), "unknown_country")
        .when(col("has_city").isNull(), "unknown_city")
        .otherwise("counted")
    )
    return (
        orders.join(orders_with_lines, "order_id", "left")
        .groupBy("country_iso", outcome.alias("outcome"))
        .agg(count("*").alias("orders"), sum_money("total_amount").alias("revenue"))
    )
