"""Product recommendations based on customer subcategory affinity and product popularity.

The model assumes a customer chooses a subcategory in proportion to their past purchases, smoothed
towards the global distribution, and then a product within it in proportion to its buyer count.

A shelf is a popularity ranking: there is one per subcategory and a global one for the catalogue. A
customer's top n products are always among the first n unpurchased ones on the global shelf or on a
shelf they have bought from. Scoring only those candidates is equivalent to scoring every product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide
from martwright.functions.text import normalize_text
from martwright.functions.times import timestamp_literal
from martwright.models.quality import write_quality_metrics
from martwright.operators.joins import join_dimension, with_summary
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

CUTOFF = date(2025, 10, 1)
# Weight of the global popularity prior, as an equivalent number of purchased products.
PRIOR_PRODUCTS = 5
GLOBAL_SHELF_ID = 0
# Shelves are joined in pages of this many products.
PAGE_SIZE = 16


def product_recommendations(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = CUTOFF,
    slots: int = 10,
) -> DataFrame:
    """Overwrite ``mart.recommendations`` with unpurchased products for each pre-cutoff buyer."""
    tables = Tables(spark, source)
    lake = Lake(spark, target)
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    purchases = materialize(
        get_delivered_lines(tables, ["user_id", "created_at"], ["subcategory"])
        .filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id", "product_id", _subcategory_shelf_id())
        .agg(bool_or(is_before_cutoff).alias("earlier"))
    )
    recommendations = recommend(
        purchases.filter("earlier").drop("earlier"), tables.products, slots
    )
    stored = lake.table("mart.recommendations").replace(recommendations)

    holdout = purchases.filter(~col("earlier")).select(
        "user_id", "product_id", lit(1).alias("hit")
    )
    metrics = stored.join(holdout, ["user_id", "product_id"], "left").agg(
        count("*").alias("rows"),
        count("hit").alias("hits"),
        avg(coalesce_zero("hit")).alias("precision"),
    )
    write_quality_metrics(lake, "recommendations", metrics)
    return stored


def recommend(purchases: DataFrame, products: DataFrame, slots: int) -> DataFrame:
    """Return the top ``slots`` unpurchased products for each customer.

    ``purchases`` must contain distinct rows of ``user_id``, ``product_id`` and ``own_shelf``.
    """
    rankings = _rank_products_by_shelf(purchases, products)
    candidate_depths = materialize(_compute_candidate_depth(purchases, rankings, slots))
    page = explode(sequence(lit(0), floor((col("depth") - 1) / PAGE_SIZE)))
    candidates = (
        join_dimension(
            candidate_depths.withColumn("page", page),
            rankings,
            ["shelf", "page"],
            spread_by="user_id",
        )
        .filter((col("position") <= col("depth")) & (_score() >= col("assured")))
        .select("user_id", "product_id", _score().alias("score"))
    )
    # Purchases are unioned in with a null score, which marks the user-product pair for exclusion.
    eligible = (
        candidates.unionByName(
            purchases.select("user_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    slot = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    ranked = eligible.select("user_id", slot.alias("slot"), "product_id")
    return ranked.filter(col("slot") <= slots)


def _compute_candidate_depth(
    purchases: DataFrame, rankings: DataFrame, slots: int
) -> DataFrame:
    """Compute the ``depth`` per customer and shelf that covers ``slots`` unpurchased products.

    Every higher-ranked product scores at least as high as the one at that depth. The maximum such
    score across a customer's shelves (``assured``) is therefore a lower bound on the score of any
    recommendation, and candidates below it can be pruned.
    """
    depths = (
        purchases.withColumn("shelf", _explode_shelf_ids())
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("owned"))
        .withColumn("depth", col("owned") + slots)
    )
    products_by_depth = rankings.withColumnRenamed("position", "depth")
    score_threshold = coalesce_zero(F.max(_score()).over(Window.partitionBy("user_id")))
    boundary_products = join_dimension(
        depths, products_by_depth, ["shelf", "depth"], "left", spread_by="user_id"
    )
    return boundary_products.select(*depths.columns, score_threshold.alias("assured"))


def _score() -> Column:
    affinity_score = when(
        col("shelf") != GLOBAL_SHELF_ID, col("owned") * col("shelf_share")
    )
    return PRIOR_PRODUCTS * col("overall_share") + coalesce_zero(affinity_score)


def _subcategory_shelf_id() -> Column:
    return xxhash64(normalize_text("subcategory")).alias("own_shelf")


def _explode_shelf_ids() -> Column:
    return explode(array("own_shelf", lit(GLOBAL_SHELF_ID)))


def _rank_products_by_shelf(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's ``position`` and buyer share on its subcategory and global shelves."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    shelf_products = (
        products.select("product_id", _subcategory_shelf_id())
        .join(buyer_counts, "product_id", "left")
        .select(
            "product_id",
            coalesce_zero("buyers").alias("buyers"),
            _explode_shelf_ids().alias("shelf"),
        )
    )
    popularity_order = [desc("buyers"), col("product_id")]
    bucketed = with_range_bucket(shelf_products, ["shelf"], popularity_order)
    ranked = with_running_sums(bucketed, ["shelf"], popularity_order, position=lit(1))
    totals = bucketed.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    return materialize(
        with_summary(ranked, totals, ["shelf"], ["product_id"]).select(
            "shelf",
            floor((col("position") - 1) / PAGE_SIZE).alias("page"),
            "position",
            "product_id",
            safe_divide("buyers", "shelf_buyers").alias("shelf_share"),
            safe_divide("buyers", lit(purchases.count())).alias("overall_share"),
        )
    )
