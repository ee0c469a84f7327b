"""Replicas of the orders and order lines, maintained from the change feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.statuses import is_delete
from martwright.operators.joins import union_all
from martwright.operators.ranges import ID_RANGE, with_id_range, compute_range_bounds
from martwright.operators.upsert import KeyedTable, newest
from martwright.sources.lake import Lake
from martwright.sources.schemas import ORDER_VALUE_COLUMNS
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables


def get_latest_changes(changes: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the change with the highest ``change_id`` for each key."""
    return newest(changes, [key], ["change_id"])


class Replica:
    """A CDC replica of a table's ``columns``, range-partitioned by ``key``.

    Most changes affect recent rows, so compaction rewrites few partitions. Each row stores its
    ``last_change_id`` and deleted rows are kept as tombstones, so late, duplicate and out-of-order
    changes are safe.
    """

    def __init__(self, lake: Lake, name: str, key: str, columns: Sequence[str]):
        self.table = KeyedTable(lake, name, [key], ["last_change_id"], ID_RANGE)
        self.key = key
        self.columns = columns

    def seed(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot and set permanent range bounds, unless the replica exists."""
        if self.table.main.exists():
            return
        bounds = compute_range_bounds(snapshot, self.key)
        rows = snapshot.select(self.key, *self.columns).withColumns(
            {"last_change_id": lit(None).cast("bigint"), "is_deleted": lit(False)}
        )
        partitioned = with_id_range(rows, self.key, bounds).repartitionById(
            len(bounds) + 1, ID_RANGE
        )
        self.table.main.replace(partitioned, {"bounds": bounds})

    def merge(self, changes: DataFrame) -> None:
        """Atomically apply inserts, updates and deletes."""
        self.table.upsert(self._incoming(changes))

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, excluding changes already applied or superseded."""
        latest = materialize(get_latest_changes(changes, self.key))
        applied = self.table.read_keys(self._ranged(latest)).select(
            self.key, "last_change_id"
        )
        is_newer = "last_change_id IS NULL OR change_id > last_change_id"
        return materialize(
            latest.join(applied, self.key, "left")
            .filter(is_newer)
            .select(latest.columns)
        )

    def preview(self, changes: DataFrame) -> DataFrame:
        """Return the changed keys' non-deleted rows before (``sign`` -1) and after (1) a merge."""
        incoming = self._incoming(changes)
        before = materialize(self.table.read_keys(incoming))
        after = newest(
            union_all([before, incoming]), self.table.keys, self.table.version
        )
        signed = union_all(
            [before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))]
        )
        return signed.filter(~col("is_deleted")).select(self.key, *self.columns, "sign")

    def live(self) -> DataFrame:
        """Return the non-deleted rows. ``last_change_id`` is null for rows that never changed."""
        rows = self.table.read().filter(~col("is_deleted"))
        return rows.select(col(self.key).alias("id"), *self.columns, "last_change_id")

    def live_after(self, new_changes: DataFrame) -> DataFrame:
        """Return the non-deleted rows as they will be after merging ``new_changes``."""
        unchanged = (
            self.live()
            .withColumnRenamed("id", self.key)
            .join(new_changes, self.key, "left_anti")
        )
        upserts = new_changes.filter(~is_delete())
        return union_all(
            df.select(self.key, *self.columns) for df in (unchanged, upserts)
        )

    def _incoming(self, changes: DataFrame) -> DataFrame:
        changes = changes.select(self.key, "change_id", "op", *self.columns)
        rows = get_latest_changes(changes, self.key).select(
            self.key,
            *self.columns,
            col("change_id").alias("last_change_id"),
            is_delete().alias("is_deleted"),
        )
        return self._ranged(rows)

    def _ranged(self, df: DataFrame) -> DataFrame:
        return with_id_range(df, self.key, self.table.main.tags()["bounds"])


class OrdersReplica(Replica):
    """A replica of the orders table, optionally limited to a subset of ``columns``."""

    def __init__(
        self,
        lake: Lake,
        name: str = "replica.orders",
        columns: Sequence[str] = tuple(ORDER_VALUE_COLUMNS),
    ):
        super().__init__(lake, name, "order_id", columns)


def orders_incremental_merge(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the orders replica and return the non-deleted orders.

    The first run seeds the replica from the snapshot. The job is idempotent.
    """
    tables = Tables(spark, source)
    replica = OrdersReplica(Lake(spark, target))
    replica.seed(tables.orders)
    replica.merge(tables.order_changes)
    replica.table.fold()
    return replica.live()


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """Read the current orders from a lake's replica, using the snapshot schema."""
    return OrdersReplica(Lake(spark, target)).live().drop("last_change_id")
