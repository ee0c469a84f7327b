"""Per-customer order anomaly detection, so outliers can be reviewed before they skew the marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide
from martwright.functions.geo import (
    AXES,
    chord_distance,
    chord_to_km,
    is_valid_coordinate,
    to_unit_vector,
    nullify_invalid_coordinates,
)
from martwright.functions.times import truncate_to_day, truncate_to_hour
from martwright.operators.joins import join_dimension, with_summary
from martwright.plans.sites.places import get_order_points
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

# Order size features: log total amount and log unit count.
SIZE_COLUMNS = ("amount", "units")
# Weight, in orders, of the shop-wide prior used to smooth each customer's size statistics.
PRIOR_ORDERS = 3
# Floor on the standard deviation, so that near-constant data does not inflate z-scores.
MIN_STDDEV = 0.1
# Deliveries within about this distance of a customer's other locations are considered normal.
NEARBY_KM = 50.0
# Minimum number of days over which a customer's order rate is estimated.
MIN_ACTIVE_DAYS = 30
# Score assigned to invalid data: a non-positive total, an order without units, out-of-range
# coordinates, or an order that predates the account's registration.
IMPOSSIBLE_ORDER_SCORE = 6.0


def order_anomaly_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Score each order's amount, basket, location and timing against the customer's other orders.

    Each component scores 0 if normal or unknown, and 6 if invalid. ``anomaly_score`` is their L2
    norm and ``main_reason`` names the highest. Baselines are leave-one-out statistics derived from
    per-customer sums, which avoids collecting all of a customer's orders in one task.
    """
    tables = Tables(spark, source)
    orders = materialize(_build_order_features(tables))
    hourly_counts = orders.groupBy("user_id", "hour").agg(count("*").alias("in_hour"))
    bursts = materialize(hourly_counts.filter(col("in_hour") > 1))
    global_stats = orders.agg(
        *[avg(size_col).alias(f"{size_col}_shop_mean") for size_col in SIZE_COLUMNS],
        *[
            avg(F.pow(size_col, 2)).alias(f"{size_col}_shop_square")
            for size_col in SIZE_COLUMNS
        ],
    )
    enriched = join_dimension(
        orders, bursts, ["user_id", "hour"], "left", spread_by="order_id"
    )
    profiles = materialize(_build_customer_profiles(orders, tables))
    enriched = join_dimension(
        enriched, profiles, "user_id", "left", spread_by="order_id", probe=orders
    )

    components = {
        "amount": (col("no_amount"), _size_z_score("amount")),
        "basket": (col("units").isNull(), _size_z_score("units")),
        "place": (col("off_globe"), _location_anomaly_score()),
        "timing": (col("created_at") < col("registered_at"), _burst_score()),
    }
    scores = {
        f"{component}_score": when(is_invalid, IMPOSSIBLE_ORDER_SCORE).otherwise(
            coalesce_zero(score)
        )
        for component, (is_invalid, score) in components.items()
    }
    reasons = [
        when(col(f"{name}_score") == greatest(*scores), name) for name in components
    ]
    scored = with_summary(enriched, global_stats).withColumns(scores)
    return scored.select(
        "order_id",
        "user_id",
        *scores,
        sqrt(sum(F.pow(name, 2) for name in scores)).alias("anomaly_score"),
        when(greatest(*scores) > 0, coalesce(*reasons)).alias("main_reason"),
    )


def _build_order_features(tables: Tables) -> DataFrame:
    """Return each order's size features, hour, and location as a unit vector."""
    baskets = tables.order_items.groupBy("order_id").agg(
        log(F.sum("quantity")).alias("units")
    )
    orders = get_order_points(tables).withColumn("off_globe", ~is_valid_coordinate())
    orders = orders.withColumns(nullify_invalid_coordinates()).withColumns(
        to_unit_vector()
    )
    return orders.join(baskets, "order_id", "left").select(
        "order_id",
        "user_id",
        "created_at",
        truncate_to_hour("created_at").alias("hour"),
        log("total_amount").alias("amount"),
        (col("total_amount") <= 0).alias("no_amount"),
        "units",
        "off_globe",
        *AXES,
    )


def _build_customer_profiles(orders: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate order sizes, locations (including sign-up) and hourly order rate per customer."""
    active_days = (
        datediff(truncate_to_day(F.max("hour")), truncate_to_day(F.min("hour"))) + 1
    )
    customer_stats = orders.groupBy("user_id").agg(
        *[count(name).alias(f"{name}_count") for name in (*SIZE_COLUMNS, "x")],
        *[F.sum(name).alias(f"{name}_sum") for name in (*SIZE_COLUMNS, *AXES)],
        *[
            F.sum(F.pow(size_col, 2)).alias(f"{size_col}_squares")
            for size_col in SIZE_COLUMNS
        ],
        (count("hour") / 24 / greatest(active_days, lit(MIN_ACTIVE_DAYS))).alias(
            "per_hour"
        ),
    )
    signup_cols = ("signup_lat", "signup_lon")
    accounts = tables.users.withColumns(
        nullify_invalid_coordinates(*signup_cols)
    ).withColumns(to_unit_vector(*signup_cols))
    return (
        customer_stats.join(
            accounts.select("user_id", "registered_at", *AXES), "user_id", "left"
        )
        .withColumn("places", col("x_count") + col("x").isNotNull().cast("int"))
        .withColumns(
            {f"{axis}_sum": col(f"{axis}_sum") + coalesce_zero(axis) for axis in AXES}
        )
        .drop("x_count", *AXES)
    )


def _size_z_score(size_col: str) -> Column:
    """Return the smoothed absolute z-score of order size against the customer's other orders."""
    value = col(size_col)
    weight = coalesce_zero(col(f"{size_col}_count") - 1) + PRIOR_ORDERS

    def smooth_with_prior(leave_one_out_sum: Column, prior_col: str) -> Column:
        return (
            coalesce_zero(leave_one_out_sum) + PRIOR_ORDERS * col(prior_col)
        ) / weight

    mean = smooth_with_prior(col(f"{size_col}_sum") - value, f"{size_col}_shop_mean")
    mean_square = smooth_with_prior(
        col(f"{size_col}_squares") - value**2, f"{size_col}_shop_square"
    )
    return F.abs(value - mean) / sqrt(
        greatest(mean_square - mean**2, lit(MIN_STDDEV**2))
    )


def _location_anomaly_score() -> Column:
    """Score the distance to the centroid of the customer's other locations, given their spread."""
    centroid = [
        safe_divide(col(f"{axis}_sum") - col(axis), col("places") - 1) for axis in AXES
    ]
    spread = sqrt(F.abs(1 - sum(coord**2 for coord in centroid)))
    return log1p(
        chord_to_km(chord_distance(AXES, centroid)) / (NEARBY_KM + chord_to_km(spread))
    )


def _burst_score() -> Column:
    """Score the customer's excess orders in the same hour as a Poisson deviance residual."""
    observed = col("in_hour") - 1
    expected = col("per_hour")
    deviance = 2 * (
        observed * log(safe_divide(observed, expected)) - observed + expected
    )
    return when(observed > expected, sqrt(F.abs(deviance)))
