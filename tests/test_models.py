"""Test the models for holdout accuracy, temporal leakage, and valid output on edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from martwright.models import recommendations
from martwright.models.anomalies import order_anomaly_scores
from martwright.models.categories import (
    load_category_model,
    predict_categories,
    product_category_model,
    extract_product_words,
)
from martwright.models.clusters import customer_clusters
from martwright.models.customer_value import (
    CUTOFF,
    build_customer_histories,
    customer_value_model,
    repurchase_model,
)
from martwright.models.forecast import weekly_demand_forecast
from martwright.models.linear import LinearModel
from martwright.models.quality import evaluate_classifier
from martwright.models.recommendations import product_recommendations
from martwright.models.returns import return_risk_model
from martwright.models.transit import transit_time_model
from martwright.plain_sql import load_sql
from martwright.sources.tables import Tables
from tests.support import (
    SPECS,
    assert_same_rows,
    read_export,
    collect_dicts,
    run_sql,
    sorted_rows,
)

# Model -> (reference query for the non-prediction columns, prediction column, upper bound).
MODELS = {
    repurchase_model: ("repurchase_outcomes", "probability", 1),
    customer_value_model: ("spend_outcomes", "predicted_spend", 1e12),
    transit_time_model: ("transit_outcomes", "predicted_hours", 1e12),
    return_risk_model: ("return_outcomes", "probability", 1),
    weekly_demand_forecast: ("weekly_units", "forecast_units", 1e12),
    customer_clusters: ("clustered_customers", "cluster_label", 7),
}


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.1")


def read_model_metrics(lake, model_name):
    return dict(sorted_rows(lake.read(f"model_quality.{model_name}")))


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    ranks = probabilities.rank()
    return 0.5 + (ranks[labels].mean() - ranks[~labels].mean()) / len(ranks)


def split_purchases_at_cutoff(folder):
    """Return train and holdout products per user, and the train buyer count per product.

    Purchases on or after the cutoff belong to the holdout set.
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in sorted_rows(
        run_sql(folder, load_sql("bought_products"))
    ):
        (train if is_train else holdout)[user].add(product)
    return (
        train,
        holdout,
        Counter(product for history in train.values() for product in history),
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_rows_match_reference_and_predictions_are_in_range(
    spark, any_exports, lake, model
):
    query_name, prediction_col, upper_bound = MODELS[model]
    result = model(spark, any_exports, lake.location).toArrow()
    assert_same_rows(
        result.drop_columns(prediction_col), run_sql(any_exports, load_sql(query_name))
    )
    assert all(
        0 <= value <= upper_bound for value in result[prediction_col].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "table", "time", "cutoff", "outcomes"),
    [
        (repurchase_model, "orders", "created_at", "2025-10-01", ["repurchased"]),
        (customer_value_model, "orders", "created_at", "2025-10-01", ["actual_spend"]),
        (product_recommendations, "orders", "created_at", "2025-10-01", []),
        (
            weekly_demand_forecast,
            "orders",
            "created_at",
            "2025-11-10",
            ["actual_units"],
        ),
        (
            transit_time_model,
            "shipments",
            "delivered_at",
            "2025-10-01",
            ["actual_hours"],
        ),
        (return_risk_model, "returns", "returned_at", "2025-07-01", ["returned"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_no_temporal_leakage(
    spark, samples, exports, model, table, time, cutoff, outcomes
):
    source = str(samples / "sf0.01")
    tables = {name: read_export(source, name) for name in SPECS}
    rows = [
        row
        for row in tables[table]
        if row[time] and row[time] < datetime.fromisoformat(cutoff)
    ]
    if table == "shipments":
        holdout = [
            row for row in tables[table] if row[time] and str(row[time]) >= cutoff
        ]
        valid = [
            row
            for row in holdout
            if row["shipped_at"] and row["shipped_at"] <= row[time]
        ]
        rows += [
            row | {time: row[time] + timedelta(9), "status": "lost"} for row in valid
        ]
    modified_source = exports(**tables | {table: rows})
    assert_same_rows(
        model(spark, modified_source).drop(*outcomes),
        model(spark, source).drop(*outcomes),
    )


def test_repurchase_accuracy_and_saved_model(spark, sample, lake):
    result_df = repurchase_model(spark, sample, lake.location)
    pdf = result_df.toArrow().to_pandas()
    auc = area_under_roc(pdf.repurchased, pdf.probability)
    assert auc >= 0.8
    assert pdf.probability.mean() == pytest.approx(pdf.repurchased.mean(), abs=0.03)
    assert read_model_metrics(lake, "repurchase")["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )

    prediction = (
        LinearModel.load(lake.table("model.repurchase")).predict().alias("probability")
    )
    features_df = build_customer_histories(Tables(spark, sample), CUTOFF).where(
        "horizons_back = 0"
    )
    assert_same_rows(
        features_df.select("user_id", prediction),
        result_df.select("user_id", "probability"),
    )


def test_customer_value_accuracy(spark, sample, lake):
    pdf = (
        customer_value_model(spark, sample, lake.location)
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    correlation = pdf.predicted_spend.rank().corr(pdf.actual_spend.rank())
    assert correlation >= 0.48
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.15)
    metrics = read_model_metrics(lake, "customer_value")
    assert metrics["rank_correlation"] == pytest.approx(correlation, abs=1e-3)


def test_transit_time_accuracy(spark, sample, lake):
    pdf = transit_time_model(spark, sample, lake.location).toArrow().to_pandas()
    mae = (pdf.actual_hours - pdf.predicted_hours).abs().mean()
    assert mae <= 0.5 * (pdf.actual_hours - pdf.actual_hours.median()).abs().mean()
    assert read_model_metrics(lake, "transit_time")[
        "mean_absolute_error"
    ] == pytest.approx(mae)


def test_return_risk_accuracy(spark, sample, lake):
    pdf = return_risk_model(spark, sample, lake.location).toArrow().to_pandas()
    assert area_under_roc(pdf.returned, pdf.probability) >= 0.71
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.015)


def test_forecast_outperforms_recent_mean_baseline(spark, sample, lake):
    pdf = weekly_demand_forecast(spark, sample, lake.location).toArrow().to_pandas()
    pdf = pdf.merge(run_sql(sample, load_sql("recent_mean_units")).to_pandas())
    totals = pdf.groupby(["week_start", "category"], dropna=False).sum()
    error, baseline_error = (
        (totals[c] - totals.actual_units).abs().sum()
        for c in ("forecast_units", "mean")
    )
    assert error <= 0.6 * baseline_error
    expected = {"absolute_error": error, "error_of_recent_mean": baseline_error}
    assert read_model_metrics(lake, "demand_forecast") == pytest.approx(expected)


def test_recommendations_outperform_popularity_baseline(spark, sample, lake):
    train, holdout, buyer_counts = split_purchases_at_cutoff(sample)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        u: [p for p in popular[: len(history) + 10] if p not in history][:10]
        for u, history in train.items()
    }
    recommended = sorted_rows(product_recommendations(spark, sample, lake.location))
    hits = sum(product in holdout[user] for user, _, product in recommended)
    assert hits >= 1.3 * sum(
        len(holdout[user] & set(items)) for user, items in baseline.items()
    )
    assert read_model_metrics(lake, "recommendations")["hits"] == hits


def test_recommendations_match_brute_force_scoring(spark, any_exports, lake):
    train, _, buyer_counts = split_purchases_at_cutoff(any_exports)
    subcategory_by_product = {
        product["id"]: product["subcategory"]
        for product in read_export(any_exports, "products")
    }
    subcategory_counts = Counter(
        subcategory_by_product[product] for product in buyer_counts.elements()
    )
    recommended = defaultdict(list)
    result_df = product_recommendations(spark, any_exports, lake.location)
    for user, rank, product in sorted_rows(result_df):
        recommended[user].append(product)
        assert rank == len(set(recommended[user]))

    assert recommended.keys() <= train.keys()
    for user, history in train.items():
        affinity = Counter(subcategory_by_product[product] for product in history)
        prior = recommendations.PRIOR_PRODUCTS / buyer_counts.total()
        scores = {
            product: buyer_counts[product]
            * (prior + affinity[subcat] / max(subcategory_counts[subcat], 1))
            for product, subcat in subcategory_by_product.items()
            if product not in history
        }
        assert [scores[p] for p in recommended[user]] == pytest.approx(
            sorted(scores.values())[:-11:-1]
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_have_low_inertia_and_match_saved_centroids(
    spark, samples, lake, scale
):
    pdf = (
        customer_clusters(spark, str(samples / scale), lake.location)
        .toArrow()
        .to_pandas()
    )
    log_rfm = np.log1p(
        pdf[["frequency", "monetary", "recency_days"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    residuals = features - features.groupby(pdf.cluster_label).transform("mean")
    assert (residuals**2).values.sum() <= 0.23 * (features**2).values.sum()

    model = lake.read("model.customer_clusters").toArrow().to_pandas()
    centroids = model.pivot(
        index="cluster_label", columns="measure", values="centre"
    ).values
    nearest = np.linalg.norm(features.values[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert list(nearest) == list(pdf.cluster_label)


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_fewer_distinct_customers_than_clusters(spark, exports, lake, amounts):
    defaults = {"status": "delivered", "created_at": "2025-01-01"}
    orders = [
        defaults | {"user_id": user, "total_amount": a}
        for user, a in enumerate(amounts, 1)
    ]
    result_df = customer_clusters(
        spark, exports(orders=orders, users=[{}] * 3), lake.location
    )
    spend_by_cluster = dict(
        set(sorted_rows(result_df.select("cluster_label", "monetary")))
    )
    assert sorted(spend_by_cluster.values()) == sorted(set(amounts))


def test_category_accuracy_and_saved_model(spark, sample, lake):
    result_df = product_category_model(spark, sample, lake.location)
    pdf = result_df.toArrow().to_pandas().dropna(subset="known_category")
    accuracy = (pdf.known_category == pdf.predicted_category).mean()
    assert (
        accuracy >= 0.95
        and read_model_metrics(lake, "product_category")["accuracy"] == accuracy
    )

    products_df = Tables(spark, sample).products.select(
        "product_id", extract_product_words()
    )
    rescored_df = predict_categories(load_category_model(lake), products_df).drop(
        "words"
    )
    assert result_df.drop("known_category").subtract(rescored_df).isEmpty()


def test_predicted_categories_are_training_categories(spark, any_exports, lake):
    train_categories, holdout = set(), []
    for product in read_export(any_exports, "products"):
        category = (product["category"] or "").strip(" ").lower() or None
        if (
            category
            and product["created_at"]
            and product["created_at"].date() < date(2023, 6, 1)
        ):
            train_categories.add(category)
        else:
            holdout.append((product["id"], category))
    rows = sorted_rows(product_category_model(spark, any_exports, lake.location))
    assert [row[:2] for row in rows] == sorted(holdout)
    assert {row[2] for row in rows} <= train_categories


@pytest.mark.parametrize(
    ("created_at", "predicted"), [("2020-01-01", "hats"), (None, None)]
)
def test_category_model_with_one_or_no_training_rows(
    spark, exports, lake, created_at, predicted
):
    source = exports(products=[{}, {"category": "Hats", "created_at": created_at}])
    result_df = product_category_model(spark, source, lake.location)
    assert sorted_rows(result_df)[0] == (1, None, predicted)


def test_injected_anomalies_score_highest_with_expected_reason(spark, exports):
    rng, orders, items = random.Random(0), [], []

    def add_order(user, units=2, **overrides):
        created_at = datetime(2025, 1, 1) + timedelta(hours=7 * len(orders))
        defaults = {
            "total_amount": 10 * user + rng.randint(1, 5),
            "order_lat": user,
            "order_lon": user,
        }
        orders.append(
            {"user_id": user, "created_at": created_at, **defaults, **overrides}
        )
        items.append({"order_id": len(orders), "quantity": units})
        return len(orders)

    for user in list(range(1, 21)) * 20:
        add_order(user, units=rng.randint(2, 3))
    anomalies = {
        add_order(3, total_amount=2000): "amount",
        add_order(4, units=300): "basket",
        add_order(5, order_lat=-40): "place",
        **{add_order(6, created_at="2025-06-01 03:00"): "timing" for _ in range(3)},
    }
    source = exports(orders=orders, order_items=items, users=[{}] * 20)
    scores = sorted(
        collect_dicts(order_anomaly_scores(spark, source)),
        key=lambda r: -r["anomaly_score"],
    )
    assert {
        row["order_id"]: row["main_reason"] for row in scores[: len(anomalies)]
    } == anomalies


def test_every_order_has_finite_anomaly_score(spark, any_exports):
    scores = sorted_rows(
        order_anomaly_scores(spark, any_exports).select("order_id", "anomaly_score")
    )
    assert [key for key, _ in scores] == sorted(
        o["id"] for o in read_export(any_exports, "orders")
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_category_model_predicts_minority_class(spark, exports, lake):
    examples = [("leather boot", "shoes"), ("wool coat", "coats")] * 15_000
    examples += [("silk kimono", "robes")] * 25
    products = [
        {"title": t, "category": c, "created_at": "2022-01-01"} for t, c in examples
    ]
    source = exports(products=[*products, {"title": "silk kimono"}])
    assert product_category_model(spark, source, lake.location).first()[2] == "robes"


def test_logistic_regression_fits_small_dataset(spark):
    df = spark.range(30).selectExpr(
        "id", "id % 2 AS a", "id % 3 AS b", "id % 5 AS c", "1 AS d"
    )
    model = LinearModel.fit(df, df.columns, df.id >= 15, logistic=True)
    probabilities = [
        probability for (probability,) in df.select(model.predict()).collect()
    ]
    assert max(probabilities[:10]) < 0.4 and min(probabilities[20:]) > 0.6


def test_roc_auc_distinguishes_near_equal_probabilities(spark):
    df = spark.range(100).selectExpr(
        "0.5D + id / 1e12 AS probability", "id >= 50 AS outcome"
    )
    assert evaluate_classifier(df, "outcome").first().area_under_roc == 1
