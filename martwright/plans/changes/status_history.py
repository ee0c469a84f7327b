"""SCD Type 2 order status history, preserving the transitions that full reloads lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from martwright.functions.statuses import is_delete
from martwright.operators.ordered import (
    with_running_sums,
    with_range_bucket,
    with_previous_row,
)
from martwright.sources.lake import Lake
from martwright.sources.schemas import conform_to_schema
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

HISTORY_COLUMNS = {
    "order_id": "bigint",
    "version": "int",
    "status": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def build_status_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per status period from a snapshot and its subsequent changes.

    A period starts when an order appears or its status changes, and ends at the next status change
    or delete. Orders without changes have a single open period and skip the sort.
    """
    changed_ids = materialize(changes.select("order_id").distinct())
    snapshot = orders.select("order_id", "status")
    is_live = (~is_delete()).alias("live")
    events = changes.select("order_id", "change_id", "changed_at", "status", is_live)
    # The snapshot row has a null change_id, so it sorts before the order's changes.
    initial_events = snapshot.join(changed_ids, "order_id", "left_semi").withColumn(
        "live", lit(True)
    )
    periods = _events_to_periods(
        events.distinct().unionByName(initial_events, allowMissingColumns=True)
    )
    unchanged = snapshot.join(changed_ids, "order_id", "left_anti").withColumn(
        "version", lit(1)
    )
    history = periods.unionByName(unchanged, allowMissingColumns=True)
    return conform_to_schema(
        history.withColumn("is_current", col("valid_to").isNull()), HISTORY_COLUMNS
    )


def _events_to_periods(events: DataFrame) -> DataFrame:
    keys, order_by = ["order_id"], ["change_id"]
    lagged = with_previous_row(
        with_range_bucket(events, keys, order_by), keys, order_by, ["live", "status"]
    )
    was_open = coalesce("previous.live", lit(False))
    is_unchanged = (
        was_open & col("live") & col("status").eqNullSafe(col("previous.status"))
    )
    transitions = materialize(
        lagged.filter(~is_unchanged).withColumn("closes", was_open).drop("previous")
    )

    # A transition opens a period (numbered by the running count), closes the previous one, or both.
    opens_period = col("live").cast("int")
    numbered = with_running_sums(transitions, keys, order_by, opened=opens_period)
    boundary_structs = array(
        when(col("live"), struct(col("opened"), lit(True))),
        when(
            col("closes"),
            struct((col("opened") - opens_period).alias("opened"), lit(False)),
        ),
    )
    boundaries = numbered.select(
        "*", inline(boundary_structs).alias("version", "is_start")
    )
    return (
        boundaries.filter(col("version").isNotNull())
        .groupBy("order_id", "version")
        .agg(
            F.max(when(col("is_start"), col("status"))).alias("status"),
            F.max(when(col("is_start"), col("changed_at"))).alias("valid_from"),
            F.max(when(~col("is_start"), col("changed_at"))).alias("valid_to"),
        )
    )


def orders_status_history(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``history.order_statuses`` with the status periods of all orders and return it."""
    tables = Tables(spark, source)
    periods = build_status_periods(tables.orders, tables.order_changes)
    return Lake(spark, target).table("history.order_statuses").replace(periods)
