"""Sales performance by product, brand and category."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    regr_intercept,
    regr_slope,
    row_number,
    spark_partition_id,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.money import from_cents, line_amount, sum_money, to_cents
from martwright.functions.text import normalize_text
from martwright.functions.times import truncate_to_month
from martwright.operators.distinct import count_distinct_ids
from martwright.operators.joins import union_all, with_summary
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.plans.sales.lines import get_delivered_lines
from martwright.sources.scratch import materialize, create_small_df
from martwright.sources.tables import Location, Tables

HIERARCHY = ("category", "subcategory", "brand")
# Class A and B cutoffs, as the cumulative revenue percentage of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
# Pre-merge the per-task sketches into this many groups to avoid merging them all in one task.
SKETCH_GROUPS = 256


def sales_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Roll up delivered sales by category, subcategory and brand, with subtotals and a grand total.

    ``depth`` is the number of hierarchy levels a row is grouped by. Distinct order and customer
    counts are exact. They are non-additive across groups, so they are computed at every depth.
    """
    lines = materialize(
        get_delivered_lines(Tables(spark, source), ["user_id"], HIERARCHY).select(
            *HIERARCHY, "order_id", "user_id", "quantity", line_amount().alias("amount")
        )
    )
    leaf_totals = lines.groupBy(*HIERARCHY).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        sum_money("amount").alias("revenue"),
    )
    group_cols = ["depth", *HIERARCHY]
    count_cols = ("line_count", "orders", "customers", "units")
    partial_aggs = [
        create_small_df(spark, [(0,)], "depth int"),
        _expand_rollup_levels(leaf_totals),
        count_distinct_ids(
            _expand_rollup_levels(lines), group_cols, "order_id", "orders"
        ),
        count_distinct_ids(
            _expand_rollup_levels(lines), group_cols, "user_id", "customers"
        ),
    ]
    return (
        union_all(partial_aggs, fill_missing=True)
        .groupBy(*group_cols)
        .agg(
            *[sum_or_zero(c).alias(c) for c in count_cols],
            sum_money("revenue").alias("revenue"),
        )
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``depth``, nulling the hierarchy columns below it."""
    levels = {
        name: when(col("depth") > i, col(name)) for i, name in enumerate(HIERARCHY)
    }
    depths = lit(list(range(len(HIERARCHY) + 1)))
    return df.withColumn("depth", explode(depths)).withColumns(levels)


def top_products_by_country(
    spark: SparkSession, source: Location, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by delivered revenue for each country and month.

    Spark keeps only each task's top rows per group before the ranking shuffle.
    """
    tables = Tables(spark, source)
    sales = (
        get_delivered_lines(tables, ["country_iso", "created_at"], [])
        .filter("country_iso IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(
            "country_iso", truncate_to_month("created_at").alias("month"), "product_id"
        )
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_money(line_amount()).alias("revenue"),
        )
    )
    rank_window = Window.partitionBy("country_iso", "month").orderBy(
        desc("revenue"), "product_id"
    )
    ranked = sales.withColumn("sales_rank", row_number().over(rank_window))
    titles = tables.products.selectExpr("product_id", "title AS product_title")
    return (
        ranked.filter(col("sales_rank") <= top)
        .join(titles, "product_id")
        .select(
            "country_iso", "month", "sales_rank", *titles.columns, "units", "revenue"
        )
    )


def product_abc_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Rank the whole catalogue by delivered revenue and assign each product an ABC class."""
    tables = Tables(spark, source)
    sales = (
        get_delivered_lines(tables)
        .groupBy("product_id")
        .agg(F.sum(to_cents(line_amount())).alias("cents"))
    )
    catalogue = tables.products.join(sales, "product_id", "left")
    sort_order = [desc("cents"), col("product_id")]
    bucketed = with_range_bucket(
        catalogue.select("product_id", coalesce_zero("cents").alias("cents")),
        [],
        sort_order,
    )

    clamped_cents = greatest("cents", lit(0))
    ranked = with_running_sums(
        bucketed, [], sort_order, sales_rank=lit(1), so_far=clamped_cents
    )
    preceding_cents_x100 = (col("so_far") - clamped_cents).cast("decimal(20,0)") * 100
    total_cents = col("total").cast("decimal(20,0)")
    abc_class = (
        when(clamped_cents == 0, "C")
        .when(preceding_cents_x100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents_x100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return with_summary(
        ranked, bucketed.agg(F.sum(clamped_cents).alias("total"))
    ).select(
        "product_id",
        from_cents("cents").alias("revenue"),
        "sales_rank",
        safe_divide("so_far", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def discount_response(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the price elasticity of line quantity per category, relative to the list price.

    ``elasticity`` and ``intercept`` come from a least-squares regression of log quantity on log
    relative price (paid / list). Both are null when every line has the same relative price.
    """
    lines = get_delivered_lines(Tables(spark, source), [], ["category", "price"])
    # Divide integer cents so that equal ratios, such as 9/10 and 2.70/3, yield identical doubles.
    log_price_ratio = log(to_cents("unit_price") / to_cents("price"))
    log_quantity = log("quantity")
    price_varies = F.min(log_price_ratio) < F.max(log_price_ratio)
    return (
        lines.filter("quantity > 0 AND unit_price > 0 AND price > 0")
        .groupBy(normalize_text("category").alias("category"))
        .agg(
            count("*").alias("line_count"),
            count_if(col("unit_price") < col("price")).alias("discounted_lines"),
            when(price_varies, regr_slope(log_quantity, log_price_ratio)).alias(
                "elasticity"
            ),
            when(price_varies, regr_intercept(log_quantity, log_price_ratio)).alias(
                "intercept"
            ),
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: Location, min_share: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of all order lines, in one pass with fixed memory.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the line count. m is
    chosen to bound that error by ``min_share / 4``, so every qualifying product is returned and
    no false positive has a share below ``min_share / 2``.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    threshold = min_share * 3 / 4
    lines = Tables(spark, source).order_items.filter(col("product_id").isNotNull())
    partial_sketches = lines.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(
        expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias("sketch"),
        count("*").alias("lines"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {num_counters})"
    top_k = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate({combine_expr}, {math.ceil(2 / min_share)})"
        ).alias("top"),
        F.sum("lines").alias("total_lines"),
    )
    candidates = top_k.select(
        inline("top").alias("product_id", "line_count"), "total_lines"
    )
    return candidates.filter(col("line_count") >= col("total_lines") * threshold)
