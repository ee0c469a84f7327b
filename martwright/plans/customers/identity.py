"""Identity resolution for accounts that belong to the same person or household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from martwright.functions.text import normalize_text_or_null
from martwright.operators.components import connected_components
from martwright.operators.joins import join_dimension, with_summary
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables


def customer_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by the same email or address and city.

    Each user gets a ``cluster_id`` (the lowest user id in the cluster) and a ``cluster_size``.
    """
    tables = Tables(spark, source)
    users = tables.users.select("user_id")
    emails = tables.users.select(
        "user_id", normalize_text_or_null("email").alias("trait")
    )
    addresses = tables.orders.select(
        "user_id", "city_id", normalize_text_or_null("address").alias("trait")
    )
    addresses = join_dimension(
        addresses.dropna().distinct(),
        users,
        "user_id",
        spread_by="trait",
        probe=tables.orders,
    )
    # Emails have a null city_id, so they cannot collide with addresses.
    identifiers = addresses.unionByName(emails.dropna(), allowMissingColumns=True)
    match_keys = materialize(
        identifiers.select("user_id", struct("city_id", "trait").alias("trait"))
    )

    components = connected_components(_build_star_edges(match_keys)).withColumnRenamed(
        "node", "user_id"
    )
    clusters = components.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = with_summary(components, clusters, ["component"], ["user_id"])
    return users.join(members, "user_id", "left").select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_star_edges(match_keys: DataFrame) -> DataFrame:
    """Link users sharing a match key to the lowest id among them, for n edges instead of n^2."""
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("user_id").alias("a"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_dimension(
        match_keys, materialize(shared_keys), "trait", spread_by="user_id"
    )
    return edges.select("a", col("user_id").alias("b"))
