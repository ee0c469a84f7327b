"""Compute point-to-site distances without materializing a cross join.

Points and sites have the columns ``lat`` and ``lon``; sites also have an integer ``site_id``.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from martwright.functions.geo import AXES, chord_distance, km_to_chord, to_unit_vector
from martwright.kernels import distances as kernels
from martwright.operators.joins import join_dimension
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

type Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Maximum number of sites (about 3 MB) passed to a task at once. Larger tables are not broadcast.
MAX_SITES_PER_TASK = 100_000
POINTS_PER_TILE = 200_000


def map_point_site_blocks(
    points: DataFrame, sites: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to blocks of points and sites, processing each pair exactly once.

    Returns the kernel's partial results for the caller to aggregate.
    """
    collected_sites = _collect_sites_if_small(sites)
    if collected_sites is None:
        return _map_with_tiles(points, sites, kernel, schema)
    return _map_with_broadcast(points, collected_sites, kernel, schema)


def compute_mean_distances(
    points: DataFrame, sites: DataFrame, within: str | None = None
) -> DataFrame:
    """Return the total point ``weight`` and weighted mean distance ``mean_km`` per ``site_id``.

    If ``within`` names a non-null column on both sides, only points and sites that match on it
    are paired.
    """
    region_cols = [col(within).alias("region")] if within else []
    weighted_points = points.groupBy("lat", "lon", *region_cols).agg(
        F.sum("weight").alias("weight")
    )
    partial_totals = map_point_site_blocks(
        weighted_points.sortWithinPartitions("region") if within else weighted_points,
        sites.select("site_id", "lat", "lon", *region_cols),
        kernels.regional_distance_totals if within else kernels.distance_totals,
        "site_id bigint, weight bigint, total_km double",
    )
    return partial_totals.groupBy("site_id").agg(
        F.sum("weight").alias("weight"),
        (F.sum("total_km") / F.sum("weight")).alias("mean_km"),
    )


def with_nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``site_id`` and ``distance_km`` of each point's nearest site.

    Ties go to the lowest id. Both columns are null if the point has no coordinates or there are
    no sites.
    """
    sites = sites.select("site_id", "lat", "lon")
    added_schema = "site_id bigint, distance_km double"
    collected_sites = _collect_sites_if_small(sites)
    if collected_sites is None:
        coordinates = points.select("lat", "lon").dropna().distinct()
        candidates = _map_with_tiles(
            coordinates,
            sites,
            kernels.nearest_sites,
            f"lat double, lon double, {added_schema}",
        )
        sort_key = struct(
            F.round(col("distance_km") / kernels.TIE_TOLERANCE_KM), "site_id"
        )
        nearest_sites = candidates.groupBy("lat", "lon").agg(
            min_by("site_id", sort_key).alias("site_id"),
            F.min("distance_km").alias("distance_km"),
        )
        joined_df = join_dimension(
            points, nearest_sites, ["lat", "lon"], "left", spread_by=points.columns
        )
        return joined_df.select(*points.columns, "site_id", "distance_km")
    if not len(collected_sites):
        return points.selectExpr(
            "*", "bigint(null) site_id", "double(null) distance_km"
        )
    return _map_with_broadcast(
        points,
        collected_sites,
        kernels.nearest_sites,
        f"{points.schema.toDDL()}, {added_schema}",
    )


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float, spread_by: list[str]
) -> DataFrame:
    """Join points to sites at most ``radius_km`` away, adding their ``chord`` distance.

    Uses a 3D grid with cells as wide as the search radius. Each site is replicated to its
    neighbouring cells, so an equi-join compares each point with nearby sites only. The coordinates
    of both sides are dropped; other site columns are kept.
    """
    max_chord = km_to_chord(radius_km)
    cells_per_axis = 2 * math.ceil(1 / max_chord) + 4

    def encode_cell(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
        return (x * cells_per_axis + y) * cells_per_axis + z

    def with_grid_cell(df: DataFrame) -> DataFrame:
        cell_id = encode_cell(*[floor(col(axis) / max_chord) for axis in AXES])
        return (
            df.withColumns(to_unit_vector())
            .withColumn("_cube", cell_id)
            .drop("lat", "lon")
        )

    site_axes = {axis: f"site_{axis}" for axis in AXES}
    neighbour_offsets = lit(
        [encode_cell(*offset) for offset in product((-1, 0, 1), repeat=3)]
    )
    site_cells = (
        with_grid_cell(sites)
        .withColumnsRenamed(site_axes)
        .withColumn("_step", explode(neighbour_offsets))
    )
    site_cells = materialize(
        site_cells.withColumn("_cube", col("_cube") + col("_step")).drop("_step")
    )
    return (
        join_dimension(
            with_grid_cell(points), site_cells, "_cube", spread_by=[*spread_by, *AXES]
        )
        .withColumn("chord", chord_distance(AXES, list(site_axes.values())))
        .filter(col("chord") <= max_chord)
        .drop("_cube", *AXES, *site_axes.values())
    )


def _collect_sites_if_small(sites: DataFrame) -> pa.Table | None:
    """Collect the sites as an Arrow table, or return None if there are too many to broadcast."""
    collected_sites = sites.limit(MAX_SITES_PER_TASK + 1).toArrow()
    return collected_sites if len(collected_sites) <= MAX_SITES_PER_TASK else None


def _map_with_broadcast(
    points: DataFrame, sites: pa.Table, kernel: Kernel, schema: str
) -> DataFrame:
    broadcast_sites = points.sparkSession.sparkContext.broadcast(sites)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_sites.value):
                yield from kernel(
                    pa.Table.from_batches([batch]), broadcast_sites.value
                ).to_batches()

    return points.mapInArrow(apply_kernel, schema)


def _map_with_tiles(
    points: DataFrame, sites: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Hash both sides into blocks and apply ``kernel`` to every pair of point and site blocks."""
    num_site_blocks = math.ceil(sites.count() / MAX_SITES_PER_TASK)
    num_point_blocks = max(
        points.count() // POINTS_PER_TILE, get_shuffle_partitions(points.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        blocked_df = df.withColumn(
            block_col, pmod(F.hash(*df.columns), lit(num_blocks))
        )
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        return blocked_df.withColumn(other_block_col, other_block_ids).groupBy(
            "_point_block", "_site_block"
        )

    def apply_kernel(point_block: pa.Table, site_block: pa.Table) -> pa.Table:
        if not len(point_block) or not len(site_block):
            return pa.table({})
        return kernel(
            point_block.drop_columns(["_point_block", "_site_block"]), site_block
        )

    point_tiles = group_by_tile(
        points, "_point_block", num_point_blocks, "_site_block", num_site_blocks
    )
    site_tiles = group_by_tile(
        sites, "_site_block", num_site_blocks, "_point_block", num_point_blocks
    )
    return point_tiles.cogroup(site_tiles).applyInArrow(apply_kernel, schema)
