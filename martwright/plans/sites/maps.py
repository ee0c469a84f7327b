"""Spatial aggregation of demand by grid cell, connected region and radius around each city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, sum_or_zero
from martwright.functions.geo import km_to_chord
from martwright.functions.money import from_cents, sum_money, to_cents
from martwright.operators.components import connected_components
from martwright.operators.distances import join_within_distance
from martwright.operators.joins import join_dimension
from martwright.plans.sites.places import (
    get_city_sites,
    get_demand_orders,
    aggregate_demand_points,
)
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

ZOOM_LEVELS = (1, 4, 16)
RADII_KM = (50, 150, 300)
REGION_CELLS_PER_DEGREE = 16
# Size in degrees of the grid tiles within which cities share a bitmask.
MASK_DEGREES = 10
MASK_BITS = 64


def demand_grid(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate orders, distinct customers and revenue in grid cells of 1, 1/4 and 1/16 degree."""
    cell_key = ["cells_per_degree", "cell_row", "cell_col"]
    return (
        get_demand_orders(Tables(spark, source))
        .withColumn("cents", to_cents("total_amount"))
        .withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .withColumns(_grid_cell(F.col("cells_per_degree")))
        .groupBy(*cell_key)
        .agg(
            count("*").alias("orders"),
            count_distinct("user_id").alias("customers"),
            from_cents(sum_or_zero("cents")).alias("revenue"),
        )
    )


def demand_regions(
    spark: SparkSession, source: Location, min_orders: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_orders`` orders into connected regions.

    Cells are adjacent if they share an edge or a corner, even across country borders or the
    antimeridian. A region is identified by its first cell, ordered by row and then by column.
    """
    grid_width = 360 * REGION_CELLS_PER_DEGREE

    def wrap_cell_col(col: Column) -> Column:
        return pmod(col + grid_width // 2, lit(grid_width)) - grid_width // 2

    def get_node_id(row_offset: int = 0, col_offset: int = 0) -> Column:
        row = F.col("cell_row") + row_offset
        col = wrap_cell_col(F.col("cell_col") + col_offset)
        return row.cast("bigint") * grid_width + col

    dense_cells = materialize(
        get_demand_orders(Tables(spark, source))
        .withColumns(_grid_cell(lit(REGION_CELLS_PER_DEGREE)))
        .groupBy("cell_row", wrap_cell_col(F.col("cell_col")).alias("cell_col"))
        .agg(count("*").alias("orders"), sum_money("total_amount").alias("revenue"))
        .filter(F.col("orders") >= min_orders)
        .withColumn("node", get_node_id())
    )
    forward_neighbours = explode(
        array(
            get_node_id(0, 1), get_node_id(1, -1), get_node_id(1, 0), get_node_id(1, 1)
        )
    )
    edges = dense_cells.select(F.col("node").alias("a"), forward_neighbours.alias("b"))
    edges = edges.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("region"))
        .agg(
            min_by("cell_row", "node").alias("cell_row"),
            min_by("cell_col", "node").alias("cell_col"),
            count("*").alias("cells"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
        .drop("region")
    )


def site_radius_coverage(
    spark: SparkSession, source: Location, *, radii_km: Sequence[int] = RADII_KM
) -> DataFrame:
    """Aggregate orders, distinct customers and revenue within each radius of each city.

    A direct distinct count would shuffle one row per customer and city in range. Instead, nearby
    cities share a bitmask, and each customer has one row per mask with a bit set per city in range.
    """
    tables = Tables(spark, source)
    cities = materialize(_with_mask_bits(get_city_sites(tables)))
    demand_points = materialize(aggregate_demand_points(tables, "user_id"))
    point_city_pairs = join_within_distance(
        demand_points, cities, max(radii_km), spread_by=["user_id"]
    )
    radius_filters = {
        radius: F.col("chord") <= km_to_chord(radius) for radius in radii_km
    }

    sales = point_city_pairs.groupBy("site_id").agg(
        *[
            F.sum(when(in_range, F.col(measure))).alias(f"{measure}_{radius}")
            for radius, in_range in radius_filters.items()
            for measure in ("weight", "cents")
        ]
    )
    mask_aggs = [
        bit_or(when(in_range, F.col("bit"))).alias(f"mask_{r}")
        for r, in_range in radius_filters.items()
    ]
    customer_masks = (
        point_city_pairs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "mask_id")
        .agg(*mask_aggs)
    )
    customer_counts = (
        join_dimension(customer_masks, cities, "mask_id", spread_by="user_id")
        .groupBy("site_id")
        .agg(
            *[expr(f"count_if(mask_{r} & bit != 0) AS customers_{r}") for r in radii_km]
        )
    )
    radius_metrics = [
        struct(
            lit(radius).alias("radius_km"),
            coalesce_zero(f"weight_{radius}").alias("orders"),
            coalesce_zero(f"customers_{radius}").alias("customers"),
            from_cents(coalesce_zero(f"cents_{radius}")).alias("revenue"),
        )
        for radius in radii_km
    ]
    coverage = cities.join(sales, "site_id", "left").join(
        customer_counts, "site_id", "left"
    )
    return coverage.select(
        F.col("site_id").alias("city_id"), inline(array(*radius_metrics))
    )


def _with_mask_bits(cities: DataFrame) -> DataFrame:
    """Assign each city a ``mask_id``, shared with up to 63 nearby cities, and its own ``bit``."""
    tile_id = floor(F.col("lat") / MASK_DEGREES) * 360 + floor(
        F.col("lon") / MASK_DEGREES
    )
    index_in_tile = (
        row_number().over(Window.partitionBy(tile_id).orderBy("lon", "site_id")) - 1
    )
    return cities.withColumns({"square": tile_id, "number": index_in_tile}).selectExpr(
        "site_id",
        "lat",
        "lon",
        f"shiftleft(square, 32) + number div {MASK_BITS} AS mask_id",
        f"shiftleft(1L, number % {MASK_BITS}) AS bit",
    )


def _grid_cell(cells_per_degree: Column) -> dict[str, Column]:
    return {
        "cell_row": floor(F.col("lat") * cells_per_degree).cast("int"),
        "cell_col": floor(F.col("lon") * cells_per_degree).cast("int"),
    }
