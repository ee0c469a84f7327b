"""Orders and sales items marts, partitioned by month and refreshed from the change feeds.

Replicas track which changes have been applied to a mart, so each refresh needs only the new
changes, in any order. The mart is committed before its replicas, so a failed refresh can be
recovered by rerunning it. A refresh with no new changes rewrites nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    shiftright,
    struct,
)

from martwright.functions.statuses import is_delete
from martwright.functions.times import truncate_to_month
from martwright.operators.joins import join_dimension
from martwright.operators.upsert import get_partition_values
from martwright.plans.changes.replica import OrdersReplica, Replica
from martwright.plans.marts.facts import enrich_order_items, enrich_orders
from martwright.session import small_splits
from martwright.sources.lake import Lake, StoredTable
from martwright.sources.schemas import ORDER_ITEM_VALUE_COLUMNS, ORDER_VALUE_COLUMNS
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

MONTH = "order_month"
# A deletion vector page holds 64 words, each covering 64 consecutive rows of a file (~1 KB max).
_PAGE_KEY = ["_file", "_page"]
MAX_BROADCAST_PAGES = 100_000
# Each write task sorts its rows by month, which takes over ten times their on-disk size.
REWRITE_TASK_BYTES = 32 << 20


def mart_orders_incremental(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Apply a source's order changes to ``mart.orders_by_month``, and return all of that mart.

    The first run builds it from the snapshot. A late change neither overwrites nor revives an order.
    """
    tables = Tables(spark, source)
    lake = Lake(spark, target)
    mart = lake.table("mart.orders_by_month", MONTH)
    replica = OrdersReplica(lake, "state.orders_by_month", columns=())
    replica.seed(tables.orders)
    if not mart.exists():
        mart.replace(_with_order_month(enrich_orders(tables.orders, tables)))

    new_changes = replica.news(tables.order_changes)
    if not new_changes.isEmpty():
        incoming = _with_order_month(
            enrich_orders(new_changes.filter(~is_delete()), tables)
        )
        _rewrite_months(
            mart, incoming, _build_touched_marker("order_id", order_id=new_changes)
        )
        replica.merge(new_changes)
    return mart.read().drop(MONTH)


class SalesItemsByMonth:
    """``mart.sales_items_by_month``, which is built from the snapshots if it does not exist.

    Its replicas also hold the lines that are not in the mart, so these appear when they qualify.
    """

    def __init__(self, tables: Tables, lake: Lake):
        self.tables = tables
        self.mart = lake.table("mart.sales_items_by_month", MONTH)
        order_columns = [name for name in ORDER_VALUE_COLUMNS if name != "address"]
        self.orders = OrdersReplica(lake, "state.sales_orders", order_columns)
        self.lines = Replica(
            lake, "state.sales_lines", "order_item_id", tuple(ORDER_ITEM_VALUE_COLUMNS)
        )
        self.orders.seed(tables.orders)
        self.lines.seed(tables.order_items)
        if not self.mart.exists():
            self.mart.replace(_with_order_month(enrich_order_items(tables)))

    def refresh(self, order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
        """Rewrite the month partitions affected by the changes and return the full mart."""
        new_order_changes = self.orders.news(order_changes)
        new_line_changes = self.lines.news(line_changes)
        if not (new_order_changes.isEmpty() and new_line_changes.isEmpty()):
            mark_touched = _build_touched_marker(
                "order_item_id",
                order_id=new_order_changes,
                order_item_id=new_line_changes,
            )
            lines = mark_touched(self.lines.live_after(new_line_changes))
            lines = materialize(lines.filter("touched").drop("touched"))
            order_ids = materialize(lines.select("order_id").distinct())
            orders = self.orders.live_after(new_order_changes).join(
                order_ids, "order_id", "left_semi"
            )
            incoming = enrich_order_items(self.tables, lines, materialize(orders))
            _rewrite_months(self.mart, _with_order_month(incoming), mark_touched)
            self.orders.merge(new_order_changes)
            self.lines.merge(new_line_changes)
        return self.mart.read().drop(MONTH)


def refresh_sales_items(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Apply a source's order and line changes to ``mart.sales_items_by_month``, and return it."""
    tables = Tables(spark, source)
    mart = SalesItemsByMonth(tables, Lake(spark, target))
    return mart.refresh(tables.order_changes, tables.order_item_changes)


def _build_touched_marker(
    row_id: str, **changes_by_key: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that flags a row as ``touched`` if any of its keys matches a change."""

    def mark_touched(df: DataFrame) -> DataFrame:
        result = df.withColumn("touched", lit(False))
        for key, changes in changes_by_key.items():
            changed_keys = changes.select(key, lit(True).alias("changed"))
            result = join_dimension(
                result, changed_keys, key, "left", spread_by=row_id, probe=df
            )
            touched = coalesce("changed", "touched").alias("touched")
            result = result.select(*df.columns, touched)
        return result

    return mark_touched


def _rewrite_months(
    mart: StoredTable,
    incoming: DataFrame,
    mark_touched: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the rows flagged as ``touched`` with ``incoming`` in a single commit.

    Scans only the id columns to build deletion vectors: bitmaps of row positions per file. These
    can still be broadcast when the changed keys are too large, so unchanged rows are not shuffled.
    """
    incoming = materialize(incoming)
    stale_rows = mark_touched(_with_row_positions(mart.read())).filter("touched")
    bitmap_words = stale_rows.groupBy(MONTH, *_PAGE_KEY, "_word").agg(
        bit_or("_bit").alias("bits")
    )
    deletion_bitmap = map_from_entries(collect_list(struct("_word", "bits"))).alias(
        "_marks"
    )
    pages = materialize(bitmap_words.groupBy(MONTH, *_PAGE_KEY).agg(deletion_bitmap))
    months = get_partition_values(
        pages.select(MONTH).union(incoming.select(MONTH)), MONTH
    )
    if pages.count() <= MAX_BROADCAST_PAGES:
        pages = broadcast(pages)
    existing = _with_row_positions(mart.read(months)).join(
        pages.drop(MONTH), _PAGE_KEY, "left"
    )
    unchanged = existing.filter("(ifnull(try_element_at(_marks, _word), 0) & _bit) = 0")
    with small_splits(mart.spark, REWRITE_TASK_BYTES):
        mart.replace_partitions(
            unchanged.select(incoming.columns).unionByName(incoming), months
        )


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's file and bitmap page, word and bit. Tables with no files lack ``_metadata``."""
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    if not df.inputFiles():
        file_path = lit("")
        row_index = lit(0).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (row_index % 64).cast("int")
    )
    page = shiftright(row_index, 12)
    word = shiftright(row_index, 6)
    return df.withColumns(
        {"_file": file_path, "_page": page, "_word": word, "_bit": bit_mask}
    )


def _with_order_month(df: DataFrame) -> DataFrame:
    """Add the month partition column. Tasks write their own files to avoid shuffling wide rows."""
    return df.withColumn(MONTH, truncate_to_month("order_date"))
