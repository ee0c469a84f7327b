"""Candidate city analyses: corrected and domestic ranks, weight sensitivity, approximate distance."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, floor, lit, sequence

from martwright.functions.geo import is_valid_coordinate
from martwright.operators.distances import compute_mean_distances
from martwright.plans.marts.candidates import (
    CORRECTED,
    FINAL_WEIGHTS,
    city_measures,
    demand_totals,
    demand_with_lines,
    warehouse_candidates,
    with_scaled_measures,
)
from martwright.plans.sites.places import get_city_sites, get_demand_orders
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import create_small_df
from martwright.sources.tables import Location, Tables

# Scenario weights are multiples of 1/20.
WEIGHT_STEPS = 20
# At this grid resolution, half of a cell's diagonal is under 2 km.
SUMMARY_CELLS_PER_DEGREE = 40


def warehouse_candidates_corrected(spark: SparkSession, source: Location) -> DataFrame:
    """Rank cities, counting each order once, using fractional counts and sorting null scores last."""
    ranked_df = warehouse_candidates(Tables(spark, source), CORRECTED)
    return ranked_df.orderBy("candidate_rank", "city_id", "country_name")


def site_weight_sensitivity(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize each city's corrected rank across all 969 final score weighting scenarios.

    Each scenario weights the four measures with positive multiples of 0.05 that sum to 1.
    """
    tables = Tables(spark, source)
    measures_df = city_measures(demand_totals(tables), tables, CORRECTED)
    scaled_cols = [col(f"scaled_{name}").cast("double") for name in FINAL_WEIGHTS]
    cities_df = with_scaled_measures(measures_df, CORRECTED).select(
        "city_id", "country_name", *scaled_cols
    )

    weight_grid = product(range(1, WEIGHT_STEPS), repeat=len(FINAL_WEIGHTS))
    weight_sets = [weights for weights in weight_grid if sum(weights) == WEIGHT_STEPS]
    schema = ", ".join(f"{name} int" for name in ("scenario", *FINAL_WEIGHTS))
    scenarios_df = create_small_df(
        spark, [(i, *weights) for i, weights in enumerate(weight_sets)], schema
    )
    score = (
        sum(col(name) * col(f"scaled_{name}") for name in FINAL_WEIGHTS) / WEIGHT_STEPS
    )
    # Compare scores to nine decimal places; the epsilon ensures that exact halves round up.
    quantized_score = floor(score * 1e9 + 0.500001)
    rank = F.rank().over(Window.partitionBy("scenario").orderBy(quantized_score.desc()))
    return (
        cities_df.dropna(subset=[f"scaled_{name}" for name in FINAL_WEIGHTS])
        .withColumn("scenario", explode(sequence(lit(0), lit(len(weight_sets) - 1))))
        .repartition(get_shuffle_partitions(spark), "scenario")
        .join(scenarios_df, "scenario")
        .withColumn("rank", rank)
        .groupBy("city_id", "country_name")
        .agg(
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            avg("rank").alias("mean_rank"),
            count_if(col("rank") <= 10).cast("int").alias("top_ten_scenarios"),
        )
    )


def domestic_site_ranking(spark: SparkSession, source: Location) -> DataFrame:
    """Rank the cities within each country by mean distance to domestic demand."""
    tables = Tables(spark, source)
    cities_df = get_city_sites(tables).filter(col("country_iso").isNotNull())
    demand_df = get_demand_orders(tables).filter(col("country_iso").isNotNull())
    distances_df = compute_mean_distances(
        demand_df.withColumn("weight", lit(1)), cities_df, within="country_iso"
    )
    city_distances_df = distances_df.join(cities_df, "site_id").select(
        col("site_id").alias("city_id"),
        "country_iso",
        col("weight").alias("domestic_orders"),
        col("mean_km").cast("decimal(9,2)").alias("avg_distance_km"),
    )
    country_window = Window.partitionBy("country_iso").orderBy("avg_distance_km")
    return city_distances_df.withColumn("country_rank", F.rank().over(country_window))


def approx_site_distance(spark: SparkSession, source: Location) -> DataFrame:
    """Approximate each city's mean distance to all demand order lines, to within 2 km.

    Order lines are aggregated to their centroid in each grid cell, which moves them by less than
    half the cell's diagonal on average. The number of distance calculations therefore scales with
    the populated area rather than the order count.
    """
    tables = Tables(spark, source)
    line_count = col("line_count")
    centroids_df = (
        demand_with_lines(tables)
        .filter(is_valid_coordinate())
        .groupBy(
            *[floor(col(axis) * SUMMARY_CELLS_PER_DEGREE) for axis in ("lat", "lon")]
        )
        .agg(
            F.sum(line_count).alias("weight"),
            *[
                (F.sum(col(axis) * line_count) / F.sum(line_count)).alias(axis)
                for axis in ("lat", "lon")
            ],
        )
    )
    distances_df = compute_mean_distances(centroids_df, get_city_sites(tables))
    return distances_df.selectExpr(
        "site_id city_id", "weight demand_lines", "mean_km avg_distance_km"
    )
