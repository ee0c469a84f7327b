"""Detect duplicate order submissions and backfill missing order cities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from martwright.functions.geo import is_valid_coordinate
from martwright.functions.text import normalize_text
from martwright.functions.times import MICROS_PER_SECOND, epoch_micros
from martwright.operators.distances import with_nearest_site
from martwright.operators.joins import join_dimension
from martwright.plans.sites.places import get_city_sites, get_order_points
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

DUPLICATE_MATCH_COLUMNS = ("user_id", "total_amount", "address")


def double_submitted_orders(
    spark: SparkSession, source: Location, within_seconds: int = 120
) -> DataFrame:
    """Find duplicate orders with the same user, amount and address placed in quick succession.

    Matching orders are sessionized with a maximum gap of ``within_seconds``. Every order after the
    first in its session is returned, with the first order's ID and the time elapsed since it.

    Timestamps are bucketed by that gap. Matching orders in a bucket always share a session, so
    they are aggregated before sessionizing. This avoids sorting a burst of duplicates in one task.
    """
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    candidates = materialize(_find_duplicate_candidates(Tables(spark, source).orders))
    orders = candidates.withColumn("slot", col("at") - pmod("at", lit(max_gap_micros)))
    time_buckets = orders.groupBy(*DUPLICATE_MATCH_COLUMNS, "slot").agg(
        count("*").alias("orders"),
        F.min(struct("at", "order_id")).alias("earliest"),
        F.max("at").alias("latest_at"),
    )

    bucket_window = Window.partitionBy(*DUPLICATE_MATCH_COLUMNS).orderBy("slot")
    continues_session = (
        col("earliest.at") - lag("latest_at").over(bucket_window) <= max_gap_micros
    )
    session_start = when(col("continues"), None).otherwise(col("earliest"))
    duplicate_buckets = (
        time_buckets.withColumn("continues", continues_session)
        .withColumn("first", last(session_start, ignorenulls=True).over(bucket_window))
        .filter(col("continues") | (col("orders") > 1))
        .select(*DUPLICATE_MATCH_COLUMNS, "slot", "first")
    )
    return (
        join_dimension(
            orders,
            materialize(duplicate_buckets),
            [*DUPLICATE_MATCH_COLUMNS, "slot"],
            spread_by="order_id",
        )
        .filter(col("order_id") != col("first.order_id"))
        .select(
            "order_id",
            "user_id",
            "total_amount",
            col("first.order_id").alias("first_order_id"),
            ((col("at") - col("first.at")) / MICROS_PER_SECOND).alias(
                "seconds_after_first"
            ),
        )
    )


def _find_duplicate_candidates(orders: DataFrame) -> DataFrame:
    """Prefilter orders to potential duplicates without shuffling addresses.

    Orders are matched by hash, so collisions can cause false positives but not false negatives.
    """
    hashed_orders = (
        orders.dropna(subset=["user_id", "total_amount", "created_at"])
        .withColumn("address", coalesce(normalize_text("address"), lit("")))
        .select(
            "order_id", *DUPLICATE_MATCH_COLUMNS, epoch_micros("created_at").alias("at")
        )
        .withColumn("likeness", xxhash64(*DUPLICATE_MATCH_COLUMNS))
    )
    duplicate_hashes = (
        hashed_orders.groupBy("likeness").count().filter(col("count") > 1).drop("count")
    )
    return join_dimension(
        hashed_orders, materialize(duplicate_hashes), "likeness", spread_by="order_id"
    )


def order_city_backfill(
    spark: SparkSession, source: Location, max_km: float = 100.0
) -> DataFrame:
    """Find the nearest city within ``max_km`` for orders with coordinates but no known city."""
    tables = Tables(spark, source)
    geolocated_orders = get_order_points(tables).filter(is_valid_coordinate())
    city_ids = tables.cities.select("city_id")
    unmatched_orders = join_dimension(
        geolocated_orders, city_ids, "city_id", "left_anti", spread_by="order_id"
    )
    sites = get_city_sites(tables)
    is_within_radius = col("distance_km") <= max_km
    nearest_cities = with_nearest_site(
        unmatched_orders.select("order_id", "lat", "lon"), sites
    ).select(
        "order_id",
        when(is_within_radius, col("site_id")).alias("nearest_city_id"),
        when(is_within_radius, col("distance_km")).alias("distance_km"),
    )
    country_lookup = sites.selectExpr(
        "site_id AS nearest_city_id", "country_iso AS nearest_country_iso"
    )
    backfilled_orders = join_dimension(
        nearest_cities, country_lookup, "nearest_city_id", "left", spread_by="order_id"
    )
    return backfilled_orders.select(
        "order_id", "nearest_city_id", "nearest_country_iso", "distance_km"
    )
