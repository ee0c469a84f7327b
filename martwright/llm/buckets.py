"""Cluster near-duplicates from hash buckets, splitting skewed buckets across tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from martwright.operators.components import connected_components
from martwright.operators.joins import join_dimension
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

PROBES_PER_BLOCK = 16


def assign_bucket_tiles(
    nodes: DataFrame, assign_buckets: Callable[[DataFrame], DataFrame], block_size: int
) -> DataFrame:
    """Assign each bucket's members to tiles so that every pair is compared in exactly one tile.

    ``assign_buckets`` emits one row per distinct ``node`` and ``bucket`` it belongs to. A bucket
    with up to about ``block_size`` members is a single tile. Larger buckets are split into blocks
    of that size, with one tile per block and one per pair of blocks. Bucket sizes are estimated
    from a sample, which affects how work is distributed but never which rows are compared.

    The result is partitioned and sorted by ``bucket`` and ``tile``. In a two-block tile, ``side``
    is -1 for one block and 1 for the other; in a single-block tile it is 0.
    """
    stride = max(1, block_size // PROBES_PER_BLOCK)
    sample = assign_buckets(nodes.filter(xxhash64("node") % stride == 0))
    sizes = sample.groupBy("bucket").agg(
        ceil(count("*") * stride / block_size).alias("blocks")
    )
    skewed_buckets = materialize(sizes.filter(col("blocks") > 1))

    members = assign_buckets(nodes)
    num_blocks = coalesce("blocks", lit(1))
    block = pmod(F.hash("node"), num_blocks)
    other_block = col("other")
    return (
        join_dimension(
            members, skewed_buckets, "bucket", "left", spread_by="node", probe=sample
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *members.columns,
            (
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("tinyint").alias("side"),
        )
        .repartition(get_shuffle_partitions(nodes.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component."""
    components = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels = join_dimension(components, min_ids, "component", spread_by="node").select(
        "node", "component_id"
    )
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
