"""Column-level snapshot comparison, to detect differences that row counts miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, when

from martwright.sources.tables import Location, Tables


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` that was ``added``, ``removed`` or ``modified``.

    For modified rows, ``changed_columns`` lists the columns that differ, in schema order.
    Comparisons are null-safe.
    """
    value_columns = [name for name in old.columns if name != key]
    before = old.select(key, struct(*value_columns).alias("old"))
    after = new.select(key, struct(*value_columns).alias("new"))
    old_row, new_row = col("old"), col("new")
    change_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("modified")
    )
    changed_columns = concat_ws(
        ",", *[when(~old_row[c].eqNullSafe(new_row[c]), c) for c in value_columns]
    )
    return (
        before.join(after, key, "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            key,
            change_type.alias("change_type"),
            when(change_type == "modified", changed_columns).alias("changed_columns"),
        )
    )


def diff_orders(
    spark: SparkSession, source: Location, newer_source: Location
) -> DataFrame:
    """List the orders that were added, removed or modified between two snapshots."""
    old_tables = Tables(spark, source)
    new_tables = Tables(spark, newer_source)
    return diff_snapshots(old_tables.orders, new_tables.orders, "order_id")
