"""Optimal location for a single warehouse in each country, not restricted to cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2

from martwright.functions.geo import (
    AXES,
    chord_distance,
    chord_to_km,
    vector_to_lat_lon,
    km_to_chord,
    to_unit_vector,
)
from martwright.kernels.median import median_point
from martwright.operators.joins import with_summary
from martwright.plans.sites.places import aggregate_demand_points
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

CENTRE = tuple(f"centre_{axis}" for axis in AXES)
REFINEMENT_ITERATIONS = 3
# A cell's width is at most 1/16 of its distance from the centre, with a minimum of about 25 m.
# This bounds each country to 16 rings of a few thousand cells, regardless of its order count.
CELLS_PER_DISTANCE = 16
INNER_RING_KM = 0.4


def demand_median_point(spark: SparkSession, source: Location) -> DataFrame:
    """Return each country's approximate geometric median of demand and the mean distance to it.

    Demand is aggregated into a coreset of cells that widen with distance from the current centre
    (Har-Peled and Mazumdar, STOC 2004). Its median becomes the next centre, around which the
    coreset is rebuilt. The returned mean distance is computed from the original order locations.
    """
    demand_points = aggregate_demand_points(
        Tables(spark, source), "country_iso"
    ).filter("country_iso IS NOT NULL")
    demand_points = demand_points.withColumns(to_unit_vector()).selectExpr(
        "country_iso AS region", "weight", *AXES
    )
    demand_points = materialize(demand_points)
    weight = col("weight")
    weighted_means = [
        (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis) for axis in AXES
    ]

    def join_centres(centres: DataFrame) -> DataFrame:
        return with_summary(demand_points, centres, ["region"], spread_by=AXES)

    ring = floor(
        log2(greatest(chord_distance(AXES, CENTRE), lit(km_to_chord(INNER_RING_KM))))
    )
    cell_width = F.pow(2.0, "ring") / CELLS_PER_DISTANCE
    cell_key = [floor(col(axis) / cell_width).alias(f"cell_{axis}") for axis in AXES]
    centres = (
        demand_points.groupBy("region").agg(*weighted_means).toDF("region", *CENTRE)
    )
    for _ in range(REFINEMENT_ITERATIONS):
        coreset = (
            join_centres(centres)
            .withColumn("ring", ring)
            .groupBy("region", *CENTRE, "ring", *cell_key)
            .agg(F.sum(weight).alias("weight"), *weighted_means)
        )
        centres = coreset.groupBy("region").applyInArrow(median_point, centres.schema)

    mean_km = F.sum(weight * chord_to_km(chord_distance(AXES, CENTRE))) / F.sum(weight)
    return (
        join_centres(centres)
        .groupBy("region", *CENTRE)
        .agg(F.sum(weight).alias("orders"), mean_km.alias("mean_km"))
        .withColumns(vector_to_lat_lon(*CENTRE))
        .selectExpr("region AS country_iso", "orders", "lat", "lon", "mean_km")
    )
