"""Market basket analysis. A basket is the set of distinct products in one delivered order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.arithmetic import safe_divide
from martwright.operators.distinct import count_distinct_ids
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.joins import join_dimension
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

PRODUCT_COLUMNS = ("product_a", "product_b", "product_c", "product_d")


def product_pair_affinity(
    spark: SparkSession, source: Location, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items, basket_count = _build_baskets(Tables(spark, source))
    item_counts, pairs = find_frequent_itemsets(basket_items, min_baskets, max_size=2)
    pairs = pairs.toDF("product_a", "product_b", "baskets")
    pairs_with_a_count = join_dimension(
        pairs,
        item_counts.toDF("product_a", "with_a"),
        "product_a",
        spread_by="product_b",
    )
    pairs_with_counts = join_dimension(
        pairs_with_a_count,
        item_counts.toDF("product_b", "with_b"),
        "product_b",
        spread_by="product_a",
        probe=pairs,
    )
    return pairs_with_counts.select(
        *pairs.columns,
        safe_divide("baskets", "with_a").alias("confidence_a_to_b"),
        safe_divide("baskets", "with_b").alias("confidence_b_to_a"),
        safe_divide(
            col("baskets") * float(basket_count),
            col("with_a").cast("double") * col("with_b"),
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: Location, min_baskets: int = 5, one_in: int = 50_000
) -> DataFrame:
    """Return frequent itemsets of three or four products.

    Each must appear in at least ``min_baskets`` baskets, with support of at least ``1 / one_in``.
    """
    basket_items, basket_count = _build_baskets(Tables(spark, source))
    min_support_count = max(min_baskets, math.ceil(basket_count / one_in))
    _, _, triples, quadruples = find_frequent_itemsets(
        basket_items, min_support_count, max_size=4
    )
    itemsets = quadruples.unionByName(triples, allowMissingColumns=True).toDF(
        *PRODUCT_COLUMNS, "baskets"
    )
    return itemsets.withColumn("support", safe_divide("baskets", lit(basket_count)))


def _build_baskets(tables: Tables) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the number of non-empty baskets."""
    lines = get_delivered_lines(tables).filter(col("product_id").isNotNull())
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    return (
        basket_items,
        count_distinct_ids(basket_items, [], "basket", "baskets").first().baskets,
    )
