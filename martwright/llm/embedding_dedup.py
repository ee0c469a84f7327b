"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., SoCG 2004).

Unit vectors with high cosine similarity are close together, so their Gaussian projections tend to
fall into the same cells of a randomly shifted grid. Each hash table is one such grid, and vectors
that share a cell are compared exactly. Matching pairs are counted inside the tasks and are never
materialized as rows.
"""

import math
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    transform,
    xxhash64,
)

from martwright.functions.arithmetic import coalesce_zero
from martwright.llm.buckets import assign_bucket_tiles, with_component_ids
from martwright.llm.corpus import store
from martwright.llm.kernels.projections import hash_to_grid_cells, link_vectors
from martwright.operators.joins import join_dimension, union_all
from martwright.sources.scratch import materialize

WIDTH_PER_DISTANCE = 4
MIN_PROJECTIONS = 4
UNRELATED_PER_BUCKET = 128
TABLES_PER_PASS = 8


@dataclass(frozen=True)
class Grids:
    """LSH parameters: the number of hash tables, projections per table, and cell width."""

    tables: int
    projections: int
    width: float

    @classmethod
    def for_recall(cls, recall: float, min_cosine: float, num_vectors: int) -> "Grids":
        """Choose parameters that find a pair at the threshold with probability ``recall``.

        This holds at any size: more vectors need more projections to separate unrelated ones, and
        therefore more tables.
        """
        distance = math.sqrt(2 - 2 * min_cosine)
        width = WIDTH_PER_DISTANCE * distance
        p_near = _collision_probability(width / distance)
        p_far = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            UNRELATED_PER_BUCKET / max(num_vectors, 1), p_far
        )
        projections = max(MIN_PROJECTIONS, math.ceil(required_projections))
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)), projections, width
        )


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability, given the ratio of cell width to distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is found with
    probability ``recall``, more similar pairs with higher probability, and identical vectors
    always. ``block_rows`` bounds the work per task and does not affect the result.

    Returns one row per input row (empty for empty input): ``vec_id``, ``n_links`` (the number of
    other rows directly linked), ``component_id`` (the lowest id in the connected component) and
    ``kept`` (whether that is the row's own id). Other columns are ignored. A vector is never linked
    if its label is null, or if it is null, empty, zero or has a null or non-finite element. Vectors
    of different dimensions are never linked, and duplicate rows are linked to each other. A null id
    is used as the component id only if the component has no other id.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie strictly between 0 and 1")
    input_df = vectors.select("vec_id", "label", "embedding")
    valid_df = input_df.filter(_is_valid_embedding())
    nodes = materialize(
        valid_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    max_label_size = (
        nodes.groupBy("label").count().agg(coalesce_zero(F.max("count"))).first()[0]
    )
    grids = Grids.for_recall(recall, min_cosine, max_label_size)
    matches = _find_similar_pairs(nodes, grids, min_cosine, seed, block_rows)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = materialize(
        with_component_ids(
            nodes, matches.select(col("node").alias("a"), col("root").alias("b"))
        )
        .join(link_counts, "node", "left")
        .withColumn("n_links", coalesce_zero("links") + col("copies") - 1)
    )
    grouped_df = join_dimension(
        valid_df, components, ["label", "embedding"], spread_by="vec_id"
    )
    invalid_df = input_df.filter(~_is_valid_embedding()).select(
        "vec_id", lit(0), "vec_id"
    )
    return (
        grouped_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_valid_embedding() -> Column:
    # NaN sorts above infinity, so one comparison rules out both.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _find_similar_pairs(
    nodes: DataFrame, grids: Grids, min_cosine: float, seed: int, block_rows: int
) -> DataFrame:
    """Return the ``links`` and ``root`` of each ``node`` for the tiles where it has new matches.

    Each hash table shuffles all vectors, so tables are searched in batches to bound disk usage.
    """
    lsh_params = (*astuple(grids), seed)
    hash_udf = arrow_udf(
        lambda vectors: hash_to_grid_cells(vectors, *lsh_params), "array<bigint>"
    )
    buckets = transform("cells", lambda cell: xxhash64("label", cell))
    hashed = materialize(
        nodes.withColumn("cells", hash_udf("embedding")).select(
            "node", "copies", "embedding", buckets.alias("buckets")
        )
    )
    compare = partial(link_vectors, min_cosine=min_cosine)
    results = []
    for start in range(0, grids.tables, TABLES_PER_PASS):
        tiled = assign_bucket_tiles(
            hashed, partial(_explode_buckets, first_table=start), block_rows
        )
        results.append(
            store(tiled.mapInArrow(compare, "node bigint, links bigint, root bigint"))
        )
    return union_all(results)


def _explode_buckets(hashed: DataFrame, first_table: int) -> DataFrame:
    pass_buckets = posexplode(F.slice("buckets", first_table + 1, TABLES_PER_PASS))
    prior_buckets = F.slice("buckets", 1, col("table") + first_table)
    return hashed.select("*", pass_buckets.alias("table", "bucket")).select(
        "node", "copies", "embedding", "bucket", prior_buckets.alias("earlier")
    )
