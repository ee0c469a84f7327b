"""Exact level-wise frequent itemset mining (Zaki, IEEE TKDE 2000).

An occurrence records that a basket contains a frequent itemset. Two occurrences in one basket that
differ only in their last item form a candidate one item larger, so infrequent itemsets are never
extended.

Pair generation is quadratic in basket size. Three optimizations limit its cost:

* Baskets with the same frequent items are deduplicated and weighted by their count.
* The largest baskets (oversized baskets, ranked in the ``giant`` column) are counted with bitmasks
  instead of pairs. Each itemset has one bit per oversized basket that contains it. An itemset found
  only in oversized baskets must be in ``min_baskets`` of them, so each only needs to emit itemsets
  that are also in ``min_baskets - 1`` larger ones. The bitmask grows by 64-bit words for as long as
  they save more pair generation than they cost.
* Any basket with more than ``tile`` items (``DEFAULT_TILE_SIZE`` by default) is hashed into tiles
  of about that size, which are paired across many tasks.
"""

from itertools import batched, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from martwright.functions.arithmetic import coalesce_zero
from martwright.operators.joins import join_dimension, union_all
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

DEFAULT_TILE_SIZE = 256
WORD_BITS = 64
# Counting a candidate costs about as much as attaching this many bitmask words to it.
WORDS_PER_CANDIDATE = 16


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    tile: int = DEFAULT_TILE_SIZE,
) -> list[DataFrame]:
    """Find itemsets of 1 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``basket_items`` must have distinct pairs of non-null integers ``basket`` and ``item``, and
    should be materialized. Returns one DataFrame per size k, with the columns
    ``item_1`` < ... < ``item_k`` and the support count ``baskets``.
    """
    annotated_items, mask_cols = _with_basket_sizes(basket_items, tile)
    oversized_rank = col("giant")
    basket_bit = expr(f"shiftleft(1L, giant % {WORD_BITS})")
    mask_aggs = [
        coalesce_zero(
            bit_or(when(floor(oversized_rank / WORD_BITS) == word_index, basket_bit))
        ).alias(mask_col)
        for word_index, mask_col in enumerate(mask_cols)
    ]
    item_counts = annotated_items.groupBy("item_1").agg(
        count("*").alias("baskets"), *mask_aggs
    )
    levels = [materialize(item_counts.filter(col("baskets") >= min_baskets))]

    should_emit = oversized_rank.isNull() | (
        _count_larger_baskets(mask_cols) >= min_baskets - 1
    )
    occurrences = (
        join_dimension(
            annotated_items, levels[0].drop("baskets"), "item_1", spread_by="basket"
        )
        .filter(should_emit)
        .withColumn("weight", oversized_rank.isNull().cast("bigint"))
    )
    support = sum(
        (bit_count(F.max(mask_col)) for mask_col in mask_cols), F.sum("weight")
    )
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        tiles = materialize(_group_into_tiles(occurrences, item_cols[:-1], mask_cols))
        candidates = _generate_candidates(tiles, item_cols, mask_cols).filter(
            should_emit
        )
        if size < max_size:
            candidates = materialize(candidates)
        counts = candidates.groupBy(*item_cols).agg(support.alias("baskets"))
        levels.append(materialize(counts.filter(col("baskets") >= min_baskets)))
        if size < max_size:
            occurrences = join_dimension(
                candidates, levels[-1].select(*item_cols), item_cols, spread_by="basket"
            )
    return [level.drop(*mask_cols) for level in levels]


def _with_basket_sizes(
    basket_items: DataFrame, tile: int
) -> tuple[DataFrame, list[str]]:
    """Add each basket's tile count (``tiles``) and, if oversized, its 0-based size rank (``giant``).

    Also returns a column name for each word of the oversized-basket bitmask.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > tile)
    )
    basket_groups = _group_oversized_baskets(large_baskets)
    oversized_ids = [row.basket for group in basket_groups for row in group]
    position = array_position(
        lit(oversized_ids).cast("array<bigint>"), col("basket")
    ).cast("int")
    basket_sizes = large_baskets.select(
        "basket",
        ceil(col("count") / tile).cast("int").alias("tiles"),
        when(position > 0, position - 1).alias("giant"),
    )
    annotated_items = join_dimension(
        basket_items, basket_sizes, "basket", "left", spread_by="item"
    ).fillna({"tiles": 1})
    mask_cols = [f"giants_{word_index}" for word_index in range(len(basket_groups))]
    return annotated_items.withColumnRenamed("item", "item_1"), mask_cols


def _group_oversized_baskets(large_baskets: DataFrame) -> list[tuple]:
    """Batch the largest baskets into groups of 64 while their pair count justifies a bitmask word."""
    pair_count = F.pow("count", 2).alias("pairs")
    min_pairs = (
        large_baskets.agg(coalesce_zero(F.sum(pair_count))).first()[0]
        / WORDS_PER_CANDIDATE
    )
    # At most WORDS_PER_CANDIDATE groups can each reach that fraction of all pairs.
    max_baskets = WORDS_PER_CANDIDATE * WORD_BITS
    top_baskets = (
        large_baskets.select("basket", pair_count)
        .orderBy(desc("pairs"), "basket")
        .take(max_baskets)
    )
    groups = batched(top_baskets, WORD_BITS)
    return list(
        takewhile(lambda group: sum(row.pairs for row in group) >= min_pairs, groups)
    )


def _count_larger_baskets(mask_cols: list[str]) -> Column:
    """Count the oversized baskets that contain a row's itemset and rank ahead of its basket."""
    total = lit(0)
    for word_index, mask_col in enumerate(mask_cols):
        bit_offset = col("giant") - word_index * WORD_BITS
        low_bits = bitwise_not(
            call_function("shiftleft", lit(-1).cast("bigint"), bit_offset)
        )
        preceding_mask = (
            when(bit_offset >= WORD_BITS, -1)
            .when(bit_offset > 0, low_bits)
            .otherwise(0)
        )
        total += bit_count(col(mask_col).bitwiseAND(preceding_mask))
    return total


def _group_into_tiles(
    occurrences: DataFrame, item_cols: list[str], mask_cols: list[str]
) -> DataFrame:
    """Group occurrences by basket, prefix and tile, collecting their last items as ``endings``."""
    *prefix_cols, last_col = item_cols
    suffixes = collect_list(struct(col(last_col).alias("item"), *mask_cols))
    split_basket = when(col("tiles") > 1, col("basket")).alias("split_basket")
    return (
        occurrences.withColumn("tile", pmod(F.hash(last_col), col("tiles")))
        .groupBy("basket", *prefix_cols, "tile", "tiles", "giant", "weight")
        .agg(sort_array(suffixes).alias("endings"))
        .filter("tiles > 1 OR size(endings) > 1")
        .groupBy(split_basket, *prefix_cols, "tile", "tiles", "giant", "endings")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
        .drop("split_basket")
    )


def _generate_candidates(
    tiles: DataFrame, item_cols: list[str], mask_cols: list[str]
) -> DataFrame:
    """Generate a candidate occurrence for each pair of suffixes with the same basket and prefix."""
    *prefix_cols, last_col, new_col = item_cols
    join_keys = ["basket", *prefix_cols, "tile"]
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    right = tiles.filter("tiles > 1").select(*join_keys, col("endings").alias("others"))
    preceding_tile_ids = explode(sequence(lit(0), col("tile") - 1))
    left = tiles.filter("tile > 0").withColumn("tile", preceding_tile_ids)
    # Pair generation multiplies the row count, so repartition explicitly rather than by input size.
    tile_pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )

    passthrough_cols = ["basket", "tiles", "giant", "weight", *prefix_cols]
    cross_tile_df = tile_pairs.select(
        *passthrough_cols, explode("endings").alias("one"), "others"
    )
    later_suffixes = F.slice("endings", col("place") + 2, F.size("endings")).alias(
        "others"
    )
    exploded_df = tiles.select("*", posexplode("endings").alias("place", "one"))
    pairs = union_all(
        [cross_tile_df, exploded_df.select(*passthrough_cols, "one", later_suffixes)]
    )
    left_suffix = col("one")
    right_suffix = col("other")
    return pairs.withColumn("other", explode("others")).select(
        *passthrough_cols,
        least(left_suffix.item, right_suffix.item).alias(last_col),
        greatest(left_suffix.item, right_suffix.item).alias(new_col),
        *(
            left_suffix[mask_col].bitwiseAND(right_suffix[mask_col]).alias(mask_col)
            for mask_col in mask_cols
        ),
    )
