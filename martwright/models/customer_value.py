"""Predict each customer's repurchase probability and spend over the next 90 days.

Both models train on point-in-time snapshots. Features are computed as of the start of each of the
last ``horizons`` 90-day periods before the cutoff, and labels come from purchases in that period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from martwright.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from martwright.functions.money import from_cents, to_cents
from martwright.functions.times import MICROS_PER_DAY, micros_between, timestamp_literal
from martwright.models.linear import LinearModel
from martwright.models.quality import evaluate_classifier, write_quality_metrics
from martwright.operators.ordered import with_percent_ranks
from martwright.plans.customers.activity import get_purchases
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

CUTOFF = date(2025, 10, 1)
HORIZON_DAYS = 90
NUM_TRAINING_HORIZONS = 2
# Time constants, in days, for the exponentially decayed order counts.
DECAY_DAYS = (30, 90, 270)
# Priors that smooth short histories: extra days with no orders, and extra orders of average value.
PRIOR_DAYS = 60
PRIOR_ORDERS = 5
FEATURES = (
    "frequency",
    "recency",
    "tenure",
    "lateness",
    *(f"activity_{d}" for d in DECAY_DAYS),
)


def build_customer_histories(
    tables: Tables, cutoff: date, horizons: int = NUM_TRAINING_HORIZONS
) -> DataFrame:
    """Build customer snapshots as of the cutoff (``horizons_back`` 0) and each earlier horizon.

    Each row has features from purchases before the snapshot and labels from the following horizon.
    """
    days_to_cutoff = (
        micros_between("created_at", timestamp_literal(cutoff)) / MICROS_PER_DAY
    )
    age = col("age")
    is_past = age > 0
    in_horizon = (age <= 0) & (age > -HORIZON_DAYS)
    histories = (
        get_purchases(tables)
        .select(
            "user_id",
            days_to_cutoff.alias("age"),
            to_cents("total_amount").alias("cents"),
        )
        .withColumn("horizons_back", explode(lit(list(range(horizons + 1)))))
        .withColumn("age", age - col("horizons_back") * HORIZON_DAYS)
        .groupBy("user_id", "horizons_back")
        .agg(
            count_if(is_past).alias("past_orders"),
            from_cents(sum_or_zero(when(is_past, col("cents")))).alias("past_spend"),
            F.min(when(is_past, age)).alias("newest"),
            F.max(when(is_past, age)).alias("oldest"),
            *[
                F.sum(when(is_past, exp(-age / d))).alias(f"faded_{d}")
                for d in DECAY_DAYS
            ],
            count_if(in_horizon).alias("actual_orders"),
            from_cents(sum_or_zero(when(in_horizon, col("cents")))).alias(
                "actual_spend"
            ),
        )
        .filter(col("past_orders") > 0)
    )
    avg_order_interval = (col("oldest") - col("newest") + HORIZON_DAYS) / col(
        "past_orders"
    )
    return materialize(histories).withColumns(
        {
            "repurchased": col("actual_orders") > 0,
            "frequency": log("past_orders"),
            "recency": log1p("newest"),
            "tenure": log1p("oldest"),
            "lateness": log1p(col("newest") / avg_order_interval),
            **{f"activity_{days}": log1p(f"faded_{days}") for days in DECAY_DAYS},
        }
    )


def repurchase_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = CUTOFF,
    horizons: int = NUM_TRAINING_HORIZONS,
) -> DataFrame:
    """Return each customer's repurchase probability and outcome for the 90 days from ``cutoff``."""
    lake = Lake(spark, target)
    histories = build_customer_histories(Tables(spark, source), cutoff, horizons)
    histories = _with_probability(histories, lake, "model.repurchase")
    predictions = histories.filter(~_is_training()).select(
        "user_id", "past_orders", "repurchased", "probability"
    )
    write_quality_metrics(
        lake, "repurchase", evaluate_classifier(predictions, "repurchased")
    )
    return predictions


def customer_value_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = CUTOFF,
    horizons: int = NUM_TRAINING_HORIZONS,
) -> DataFrame:
    """Return each customer's predicted and actual spend for the 90 days from ``cutoff``.

    Expected orders are the repurchase probability times the expected count given a repurchase,
    calibrated to the training total. They are valued at the customer's smoothed average order
    value. Predictions scale with each customer's own order rate, so a very large account such as
    the guest checkout does not distort the others.
    """
    lake = Lake(spark, target)
    histories = build_customer_histories(Tables(spark, source), cutoff, horizons)
    histories = _with_probability(histories, lake, "model.customer_value_chance")
    past_spend = greatest(col("past_spend").cast("double"), lit(0.0))
    expected_orders = col("probability") * _expected_orders_if_active()
    model_params = histories.filter(_is_training()).agg(
        coalesce_zero(avg(past_spend / col("past_orders"))).alias("order_value"),
        coalesce(
            safe_divide(F.sum("actual_orders"), F.sum(expected_orders)), lit(1.0)
        ).alias("scale"),
    )
    prior_order_value, scale = (
        lake.table("model.customer_value").replace(model_params).first()
    )

    order_value = (past_spend + PRIOR_ORDERS * prior_order_value) / (
        col("past_orders") + PRIOR_ORDERS
    )
    predicted_spend = scale * expected_orders * order_value
    predictions = histories.filter(~_is_training()).select(
        "user_id",
        "past_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )
    write_quality_metrics(
        lake, "customer_value", _evaluate_spend_predictions(predictions)
    )
    return predictions


def _is_training() -> Column:
    return col("horizons_back") > 0


def _with_probability(histories: DataFrame, lake: Lake, model_name: str) -> DataFrame:
    training_df = histories.filter(_is_training())
    model = LinearModel.fit(training_df, FEATURES, col("repurchased"), logistic=True)
    model.store(lake.table(model_name))
    return histories.withColumn("probability", model.predict())


def _expected_orders_if_active() -> Column:
    """Return the zero-truncated Poisson mean at the customer's recent order rate."""
    decay_days = max(DECAY_DAYS)
    exposure_days = -decay_days * expm1(-col("oldest") / decay_days)
    order_rate = (
        col(f"faded_{decay_days}") / (exposure_days + PRIOR_DAYS) * HORIZON_DAYS
    )
    return coalesce(safe_divide(order_rate, -expm1(-order_rate)), lit(1.0))


def _evaluate_spend_predictions(predictions: DataFrame) -> DataFrame:
    spend_cents = {
        "predicted": to_cents("predicted_spend"),
        "actual": to_cents("actual_spend"),
    }
    ranked = with_percent_ranks(
        predictions, spend_cents, spread_by="user_id", mean_of_ties=True
    )
    stddev_product = stddev_pop("predicted") * stddev_pop("actual")
    return ranked.agg(
        count("*").alias("rows"),
        safe_divide(covar_pop("predicted", "actual"), stddev_product).alias(
            "rank_correlation"
        ),
        safe_divide(F.sum("predicted_spend"), F.sum("actual_spend")).alias(
            "predicted_over_actual"
        ),
    )
