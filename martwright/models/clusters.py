"""Customer clustering on recency, frequency and spend, as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from martwright.plans.marts.rfm import (
    MEASURES,
    compute_customer_totals,
    filter_known_customers,
    with_recency,
)
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize, create_small_df
from martwright.sources.tables import Location, Tables

MODEL_SCHEMA = (
    "cluster_label int, measure string, centre double, mean double, deviation double"
)


def customer_clusters(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    groups: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardised RFM measures.

    ``model.customer_clusters`` stores the centroids and each measure's scaling parameters.
    """
    tables = Tables(spark, source)
    totals = with_recency(materialize(compute_customer_totals(tables.orders)))
    customers = materialize(
        filter_known_customers(totals, tables).select("user_id", *MEASURES).dropna()
    )
    model_table = Lake(spark, target).table("model.customer_clusters")
    if customers.isEmpty():
        model_table.replace(create_small_df(spark, [], MODEL_SCHEMA))
        return customers.withColumn("cluster_label", lit(0))

    log_cols = [log1p(greatest(F.col(measure), lit(0))) for measure in MEASURES]
    scaling_stats = customers.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    scaled_cols = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_cols, scaling_stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=groups, seed=seed, maxIter=30, tol=0.005, solver="row")
    model = k_means.setPredictionCol("cluster_label").fit(features_df)

    centroid_rows = [
        (label, measure, float(value), *stats)
        for label, centroid in enumerate(model.clusterCenters())
        for measure, value, stats in zip(MEASURES, centroid, scaling_stats)
    ]
    model_table.replace(create_small_df(spark, centroid_rows, MODEL_SCHEMA))
    return model.transform(features_df).drop("features")
