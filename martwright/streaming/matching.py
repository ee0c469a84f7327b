"""Streaming jobs that join two streams, regardless of arrival order or delay."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import line_amount
from martwright.functions.times import truncate_to_day, timestamp_literal, add_hours
from martwright.operators.joins import (
    join_dimension,
    union_all,
    estimate_num_partitions,
)
from martwright.operators.ranges import RangePartitionedLog
from martwright.sources.lake import Lake, StoredTable
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import MicroBatch, union_streams, start_foreach_batch

MONITORED_STATUSES = ("paid", "shipped", "delivered")


class OrderLines:
    """Enrich order lines with order attributes and append each once to ``mart.order_lines``.

    Spark's built-in stream-stream join would keep every line in state indefinitely and send all
    lines of an order to one task. This job buffers a line only until its order arrives.
    """

    def __init__(self, lake: Lake):
        self.orders = RangePartitionedLog(lake, "state.order_lines_orders", "order_id")
        self.waiting = lake.table("state.order_lines_waiting")
        self.matched = lake.table("mart.order_lines")

    @staticmethod
    def feed(orders: DataFrame, items: DataFrame) -> DataFrame:
        """Union both streams, keeping only the columns that the job needs."""
        dated_orders = orders.withColumn("order_date", truncate_to_day("created_at"))
        priced_items = items.withColumn("line_amount", line_amount()).drop("unit_price")
        return union_streams(
            orders=dated_orders.selectExpr(
                "order_id", "user_id", "status AS order_status", "order_date"
            ),
            lines=priced_items.filter(col("order_id").isNotNull()),
        )

    def apply(self, batch: MicroBatch) -> None:
        """Join new lines to all orders seen so far, and pending lines to the new orders.

        Pending lines are committed last, so a replayed batch starts from the same pending set.
        """
        if not batch.is_new_to(self.waiting):
            return
        orders = batch.part("orders")
        lines = batch.part("lines")
        if batch.is_new_to(self.orders.table):
            self.orders.append(orders, batch.tags)
        pending_lines = _read_or_empty(lines, self.waiting)
        join_inputs = [(lines, self.orders.around(lines)), (pending_lines, orders)]
        matched = union_all(
            join_dimension(*sides, "order_id", spread_by="order_item_id")
            for sides in join_inputs
        )
        matched = materialize(
            matched.select(*lines.columns, *orders.drop("order_id").columns)
        )
        if batch.is_new_to(self.matched):
            self.matched.append(matched, batch.tags)
        unmatched = union_all([lines, pending_lines]).join(
            matched, "order_item_id", "left_anti"
        )
        self.waiting.replace(unmatched, batch.tags)


def start_order_lines(
    orders: DataFrame, items: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Join lines to their orders as both arrive and append the result to ``mart.order_lines``."""
    job = OrderLines(lake)
    return start_foreach_batch(
        job.feed(orders, items), lake, "order_lines", job.apply, every
    )


class UnshippedOrders:
    """Paid orders that left no warehouse in time, kept in ``alerts.unshipped_orders``.

    An order waits until a dispatch between its creation and its deadline is seen, and is an alert
    while it waits past the deadline. So a dispatch that is reported late withdraws its alert.
    ``clock`` fixes the wall-clock time; without it each batch uses the present.
    """

    def __init__(self, lake: Lake, clock: datetime | None = None, hours: int = 72):
        self.dispatches = RangePartitionedLog(
            lake, "state.unshipped_dispatches", "order_id"
        )
        self.waiting = lake.table("state.unshipped_waiting")
        self.alerts = lake.table("alerts.unshipped_orders")
        self.clock = clock
        self.hours = hours

    def feed(self, orders: DataFrame, shipments: DataFrame) -> DataFrame:
        """Union both streams, keeping only the rows and columns that the job needs."""
        monitored_orders = orders.filter(
            col("status").isin(*MONITORED_STATUSES)
        ).dropna(subset="created_at")
        deadline = add_hours("created_at", self.hours).alias("deadline")
        return union_streams(
            orders=monitored_orders.select(
                "order_id", "user_id", "created_at", deadline
            ),
            dispatches=shipments.select(
                "shipment_id", "order_id", "shipped_at"
            ).dropna(),
        )

    def apply(self, batch: MicroBatch) -> None:
        """Check new and pending orders against the dispatches in the batch's id ranges."""
        orders = batch.part("orders")
        dispatches = batch.part("dispatches")
        if batch.is_new_to(self.dispatches.table):
            self.dispatches.append(dispatches, batch.tags)
        if batch.is_new_to(self.waiting):
            monitored_orders = union_all([orders, _read_or_empty(orders, self.waiting)])
            dispatch_history = self.dispatches.around(
                union_all([orders, dispatches], fill_missing=True)
            )
            num_partitions = estimate_num_partitions(dispatch_history, monitored_orders)
            on_time_ids = (
                join_dimension(
                    dispatch_history,
                    monitored_orders,
                    "order_id",
                    spread_by="shipment_id",
                    tasks=num_partitions,
                )
                .filter("shipped_at BETWEEN created_at AND deadline")
                .select("order_id")
                .distinct()
            )
            pending_orders = monitored_orders.repartition(
                num_partitions, "order_id"
            ).join(
                on_time_ids.repartition(num_partitions, "order_id"),
                "order_id",
                "left_anti",
            )
            self.waiting.replace(pending_orders, batch.tags)
        self.alerts.replace(self.overdue())

    def overdue(self) -> DataFrame:
        """Return the pending orders whose deadline has passed."""
        now = localtimestamp() if self.clock is None else timestamp_literal(self.clock)
        return self.waiting.read().filter(col("deadline") < now)


def start_unshipped_orders(
    orders: DataFrame,
    shipments: DataFrame,
    lake: Lake,
    every: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Alert on paid orders that are not dispatched within 72 hours."""
    job = UnshippedOrders(lake, clock)
    return start_foreach_batch(
        job.feed(orders, shipments), lake, "unshipped_orders", job.apply, every
    )


def overdue_orders(spark: SparkSession, target: str) -> DataFrame:
    """Return currently overdue orders, including those that became overdue since the last batch.

    This is read-only, so it can be polled while the stream runs, even when the feeds are idle.
    """
    return UnshippedOrders(Lake(spark, target)).overdue()


def _read_or_empty(template_df: DataFrame, table: StoredTable) -> DataFrame:
    """Read the table if it exists, else return an empty DataFrame with ``template_df``'s schema."""
    return table.read() if table.exists() else template_df.filter(lit(False))
