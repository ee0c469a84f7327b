"""Predict the return probability of delivered parcels."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, log1p, when

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.text import normalize_text
from martwright.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_literal,
)
from martwright.models.linear import LinearModel
from martwright.models.quality import evaluate_classifier, write_quality_metrics
from martwright.operators.joins import join_dimension
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

# Prior weight, in parcels, for smoothing customer and category return rates toward the base rate.
PRIOR_PARCELS = 10


def return_risk_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = date(2025, 7, 1),
    until: date = date(2025, 12, 1),
    return_window_days: int = 30,
) -> DataFrame:
    """Predict return probabilities for parcels delivered from ``cutoff`` to ``until``.

    Fits a logistic regression on customer return rate, product category return rates and transit
    time. Training uses only parcels delivered more than ``return_window_days`` before the cutoff,
    as more recent ones would understate the risk. The result includes each parcel's actual outcome.
    """
    tables = Tables(spark, source)
    lake = Lake(spark, target)
    parcels = materialize(
        _label_delivered_parcels(tables, cutoff, until, return_window_days)
    )
    train_df = parcels.filter(col("label").isNotNull())
    (base_rate,) = train_df.agg((sum_or_zero("label") + 0.5) / (count("*") + 1)).first()
    customer_stats = lake.table("model.return_risk_customers").replace(
        _aggregate_returns_by(train_df, "user_id")
    )
    basket_risks = _fit_basket_risks(tables, train_df, base_rate, lake)

    features = _build_features(base_rate)
    joined_df = join_dimension(
        parcels, customer_stats, "user_id", "left", spread_by="shipment_id"
    )
    joined_df = join_dimension(
        joined_df,
        basket_risks,
        "order_id",
        "left",
        spread_by="shipment_id",
        probe=parcels,
    )
    features_df = materialize(
        joined_df.withColumns(features).select(*parcels.columns, *features)
    )
    labelled_df = features_df.filter(col("label").isNotNull())
    model = LinearModel.fit(labelled_df, list(features), col("label"), logistic=True)
    model.store(lake.table("model.return_risk"))

    predictions = features_df.filter(
        col("delivered_at") >= timestamp_literal(cutoff)
    ).select("shipment_id", "returned", model.predict().alias("probability"))
    write_quality_metrics(
        lake, "return_risk", evaluate_classifier(predictions, "returned")
    )
    return predictions


def _label_delivered_parcels(
    tables: Tables, cutoff: date, until: date, window_days: int
) -> DataFrame:
    """Return delivered parcels with their outcome and their training ``label`` as of the cutoff.

    The label is null unless the parcel's return window closed before the cutoff.
    """
    returns = tables.returns.groupBy("shipment_id").agg(
        count_if(col("returned_at") < timestamp_literal(cutoff)).alias("known_returns")
    )
    delivered = tables.shipments.filter(col("delivered_at") < timestamp_literal(until))
    order_customers = tables.orders.select("order_id", "user_id")
    is_window_closed = col("delivered_at") < timestamp_literal(
        cutoff - timedelta(window_days)
    )
    transit_hours = micros_between("shipped_at", "delivered_at") / MICROS_PER_HOUR
    return (
        join_dimension(
            delivered, order_customers, "order_id", "left", spread_by="shipment_id"
        )
        .join(returns, "shipment_id", "left")
        .select(
            "shipment_id",
            "order_id",
            "user_id",
            "delivered_at",
            when(transit_hours >= 0, transit_hours).alias("hours"),
            col("known_returns").isNotNull().alias("returned"),
            when(is_window_closed, coalesce_zero("known_returns") > 0)
            .cast("int")
            .alias("label"),
        )
    )


def _aggregate_returns_by(train_df: DataFrame, key: str) -> DataFrame:
    return train_df.groupBy(key).agg(
        F.sum("label").alias("returns"), count("*").alias("parcels")
    )


def _smoothed_log_odds(
    return_count: Column, parcel_count: Column, base_rate: float
) -> Column:
    rate = (return_count + PRIOR_PARCELS * base_rate) / (parcel_count + PRIOR_PARCELS)
    return log(rate / (1 - rate))


def _fit_basket_risks(
    tables: Tables, train_df: DataFrame, base_rate: float, lake: Lake
) -> DataFrame:
    """Fit and store category risks, then return the maximum and mean line risk per order."""
    categories = tables.products.select(
        "product_id", normalize_text("category").alias("category")
    ).dropna()
    order_categories = materialize(
        join_dimension(
            tables.order_items, categories, "product_id", spread_by="order_item_id"
        )
        .groupBy("order_id", "category")
        .agg(count("*").alias("lines"))
    )
    category_risks = lake.table("model.return_risk_categories").replace(
        join_dimension(
            order_categories,
            _aggregate_returns_by(train_df, "order_id"),
            "order_id",
            spread_by="category",
        )
        .groupBy("category")
        .agg(
            _smoothed_log_odds(F.sum("returns"), F.sum("parcels"), base_rate).alias(
                "risk"
            )
        )
    )
    return (
        join_dimension(
            order_categories, category_risks, "category", spread_by="order_id"
        )
        .groupBy("order_id")
        .agg(
            F.max("risk").alias("top_risk"),
            safe_divide(F.sum(col("risk") * col("lines")), F.sum("lines")).alias(
                "mean_risk"
            ),
        )
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    # Leave-one-out encoding: exclude a training parcel from its customer's totals to avoid leakage.
    other_parcels = coalesce_zero(col("parcels") - col("label").isNotNull().cast("int"))
    other_returns = coalesce_zero(col("returns") - coalesce_zero("label"))
    prior_log_odds = _smoothed_log_odds(lit(0), lit(0), base_rate)
    return {
        "customer_risk": _smoothed_log_odds(other_returns, other_parcels, base_rate),
        "top_risk": coalesce("top_risk", prior_log_odds),
        "mean_risk": coalesce("mean_risk", prior_log_odds),
        "log_hours": coalesce_zero(log1p("hours")),
        "unknown_hours": col("hours").isNull().cast("double"),
    }
