"""Streaming jobs that consume the change data capture (CDC) feed for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.arithmetic import coalesce_zero, sum_or_zero
from martwright.functions.money import sum_money
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_day
from martwright.operators.joins import null_safe_join
from martwright.operators.ranges import ID_RANGE, with_id_range, compute_range_bounds
from martwright.operators.upsert import KeyedTable, get_partition_values
from martwright.plans.changes.replica import OrdersReplica
from martwright.sources.lake import Lake
from martwright.sources.schemas import ORDER_CHANGES
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import MicroBatch, start_foreach_batch


def start_change_ingest(
    changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated changes to ``raw.order_changes``, partitioned by ``change_date``.

    A duplicate has the same date as its original, so each batch is checked only against the
    matching partitions. This catches duplicates of any age without keeping every id in memory.
    """
    change_log = lake.table(ORDER_CHANGES.raw_name, partition_by="change_date")

    def append_new_changes(batch: MicroBatch) -> None:
        new_changes = batch.rows.distinct()
        if change_log.exists():
            existing_changes = change_log.read(
                get_partition_values(batch.rows, "change_date")
            )
            new_changes = new_changes.join(existing_changes, "change_id", "left_anti")
        change_log.append(new_changes.repartitionByRange("change_date", "change_id"))

    dated_changes = changes.withColumn("change_date", truncate_to_day("changed_at"))
    return start_foreach_batch(
        dated_changes, lake, "change_ingest", append_new_changes, every
    )


def start_orders_upsert(
    snapshot: DataFrame, changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Seed the replica behind ``current_orders`` from ``snapshot`` and upsert changes into it."""
    replica = OrdersReplica(lake)
    replica.seed(snapshot)
    return start_foreach_batch(
        changes, lake, "orders_upsert", lambda batch: replica.merge(batch.rows), every
    )


class CityDemand:
    """Maintain delivered orders, distinct customers and revenue per city in ``mart.city_demand``.

    Each change retracts the old version of an order and adds the new one, and only the resulting
    deltas are applied. To do this, the job stores each order's latest state and each customer's
    order count per city, which determines when a city gains or loses a distinct customer.
    """

    PAIR = ["city_id", "user_id"]

    def __init__(self, lake: Lake):
        columns = (*self.PAIR, "status", "total_amount")
        self.orders = OrdersReplica(lake, "state.city_orders", columns)
        self.customers = KeyedTable(
            lake, "state.city_customers", self.PAIR, ["revision"], ID_RANGE
        )
        self.cities = lake.table("mart.city_demand")

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the state tables and the mart from a snapshot, unless the mart exists."""
        if self.cities.exists():
            return
        self.orders.seed(snapshot)
        customer_deltas = materialize(
            self._differences(snapshot.withColumn("sign", lit(1)))
        )
        bounds = compute_range_bounds(customer_deltas, "user_id")
        customer_deltas = with_id_range(customer_deltas, "user_id", bounds).selectExpr(
            "*", "0L before", "0L revision"
        )
        order_counts = self._as_counts(customer_deltas).hint("rebalance", ID_RANGE)
        self.customers.main.replace(order_counts, {"bounds": bounds})
        self.cities.replace(self._per_city(self._as_figures(customer_deltas)))

    def apply(self, batch: MicroBatch) -> None:
        """Apply a batch of changes.

        Each table is committed before the tables its update is derived from, so a batch replayed
        after a failure sees unchanged inputs for the remaining commits.
        """
        if batch.is_new_to(self.customers):
            deltas = self._differences(self.orders.preview(batch.rows))
            bounds = self.customers.main.tags()["bounds"]
            deltas = materialize(with_id_range(deltas, "user_id", bounds))
            stored_counts = self.customers.read_keys(deltas)
            previous_counts = stored_counts.selectExpr(
                *self.PAIR, "orders AS before", "revision"
            )
            customer_deltas = null_safe_join(deltas, previous_counts, self.PAIR, "left")
            customer_deltas = materialize(
                customer_deltas.fillna(0, ["before", "revision"])
            )
            if batch.is_new_to(self.cities):
                metrics = self.cities.read().unionByName(
                    self._as_figures(customer_deltas)
                )
                self.cities.replace(self._per_city(metrics), batch.tags)
            self.customers.upsert(self._as_counts(customer_deltas), batch.tags)
        self.orders.merge(batch.rows)

    def _differences(self, signed_orders: DataFrame) -> DataFrame:
        return (
            signed_orders.filter(is_delivered())
            .groupBy(*self.PAIR)
            .agg(
                F.sum("sign").alias("orders"),
                sum_money(col("sign") * col("total_amount")).alias("revenue"),
            )
        )

    def _as_counts(self, customer_deltas: DataFrame) -> DataFrame:
        update_exprs = ["before + orders AS orders", "revision + 1 AS revision"]
        return customer_deltas.selectExpr(*self.PAIR, *update_exprs, ID_RANGE)

    @staticmethod
    def _as_figures(customer_deltas: DataFrame) -> DataFrame:
        had_orders = col("before") > 0
        has_orders = col("before") + col("orders") > 0
        net_new_customers = when(
            col("user_id").isNotNull(),
            has_orders.cast("bigint") - had_orders.cast("bigint"),
        )
        return customer_deltas.select(
            "city_id",
            col("orders").alias("delivered_orders"),
            coalesce_zero(net_new_customers).alias("customers"),
            "revenue",
        )

    @staticmethod
    def _per_city(metrics: DataFrame) -> DataFrame:
        city_totals = metrics.groupBy("city_id").agg(
            sum_or_zero("delivered_orders").alias("delivered_orders"),
            sum_or_zero("customers").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
        return city_totals.filter(col("delivered_orders") > 0)


def start_city_demand(
    snapshot: DataFrame, changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep ``mart.city_demand`` up to date, handling corrections, cancellations and deletes."""
    job = CityDemand(lake)
    job.seed(snapshot)
    return start_foreach_batch(changes, lake, "city_demand", job.apply, every)
