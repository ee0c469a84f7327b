"""Predict parcel transit times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
)

from martwright.functions.arithmetic import coalesce_zero
from martwright.functions.geo import (
    haversine_km,
    is_valid_coordinate,
    nullify_invalid_coordinates,
)
from martwright.functions.text import normalize_text
from martwright.functions.times import MICROS_PER_HOUR, timestamp_literal
from martwright.models.linear import LinearModel
from martwright.models.quality import write_quality_metrics
from martwright.operators.joins import join_dimension
from martwright.plans.fulfilment.carriers import get_transit_times
from martwright.plans.sites.places import get_order_points
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

CUTOFF = date(2025, 10, 1)
# Prior weight, in parcels, for smoothing each carrier's mean toward the global mean.
PRIOR_PARCELS = 10


def transit_time_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return predicted and actual transit hours for parcels shipped on or after ``cutoff``.

    Regresses log transit hours on a carrier effect, distance and a cross-border indicator.
    Inverting the log transform gives a typical transit time that rare delays do not inflate.
    """
    lake = Lake(spark, target)
    parcels = materialize(_get_timed_deliveries(Tables(spark, source)))
    is_training = col("delivered_at") < timestamp_literal(cutoff)
    log_hours = log1p("actual_hours")
    train_df = parcels.filter(is_training)
    mean_log_hours, median_hours = train_df.agg(
        avg(log_hours), percentile_approx("actual_hours", 0.5)
    ).first()

    carrier_effect = F.sum(log_hours - lit(mean_log_hours)) / (
        count("*") + PRIOR_PARCELS
    )
    carrier_effects = train_df.groupBy("carrier_id").agg(
        carrier_effect.alias("carrier_pace")
    )
    carrier_effects = lake.table("model.transit_time_carriers").replace(carrier_effects)
    features = _build_features()
    features_df = join_dimension(
        parcels, carrier_effects, "carrier_id", "left", spread_by="shipment_id"
    )
    features_df = features_df.withColumns(features)
    model = LinearModel.fit(features_df.filter(is_training), list(features), log_hours)
    model.store(lake.table("model.transit_time"))

    predicted_hours = greatest(expm1(model.predict()), lit(0.0))
    predictions = features_df.filter(
        col("shipped_at") >= timestamp_literal(cutoff)
    ).select("shipment_id", "actual_hours", predicted_hours.alias("predicted_hours"))
    metrics = predictions.agg(
        count("*").alias("rows"),
        avg(F.abs(col("actual_hours") - col("predicted_hours"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("actual_hours") - lit(median_hours))).alias(
            "error_of_training_median"
        ),
    )
    write_quality_metrics(lake, "transit_time", metrics)
    return predictions


def _build_features() -> dict[str, Column]:
    return {
        "carrier_pace": coalesce_zero("carrier_pace"),
        "root_km": coalesce_zero(sqrt("km")),
        "fourth_root_km": coalesce_zero(F.pow("km", 0.25)),
        "log_km": coalesce_zero(log1p("km")),
        "unknown_km": col("km").isNull().cast("double"),
        "abroad": coalesce(col("abroad").cast("double"), lit(0.5)),
    }


def _get_timed_deliveries(tables: Tables) -> DataFrame:
    """Return deliveries with transit hours, plus ``km`` and ``abroad`` (null where unknown)."""
    origins = tables.warehouses.withColumns(nullify_invalid_coordinates()).selectExpr(
        "warehouse_id",
        "country_iso AS origin_country",
        "lat AS origin_lat",
        "lon AS origin_lon",
    )
    destinations = (
        get_order_points(tables)
        .filter(is_valid_coordinate())
        .select("order_id", "lat", "lon")
    )
    transit_times = get_transit_times(tables)
    parcels = join_dimension(
        transit_times, destinations, "order_id", "left", spread_by="shipment_id"
    )
    parcels = join_dimension(
        parcels,
        origins,
        "warehouse_id",
        "left",
        spread_by="shipment_id",
        probe=transit_times,
    )
    return parcels.select(
        "shipment_id",
        "carrier_id",
        "shipped_at",
        "delivered_at",
        (col("transit") / MICROS_PER_HOUR).alias("actual_hours"),
        haversine_km("origin_lat", "origin_lon", "lat", "lon").alias("km"),
        (
            normalize_text("origin_country") != normalize_text("destination_country")
        ).alias("abroad"),
    )
