import re
from datetime import date

import pytest

from martwright.operators import ranges
from martwright.plain_sql import load_sql
from martwright.plans.changes.monthly_mart import (
    mart_orders_incremental,
    refresh_sales_items,
)
from martwright.plans.changes.replica import orders_incremental_merge
from martwright.plans.changes.snapshot_diff import diff_orders
from martwright.plans.changes.stock import load_stock
from tests.support import (
    assert_same_rows,
    plans_written_to,
    read_export,
    run_sql,
    sorted_rows,
)


def make_change(change_id, order_id, op="update", **values):
    base_fields = {
        "change_id": change_id,
        "op": op,
        "changed_at": "2026-01-02",
        "order_id": order_id,
    }
    return base_fields | values


def test_late_changes_do_not_overwrite_updates_or_undo_deletes(spark, exports, lake):
    def merge(*changes):
        source = exports(orders=[{"status": "paid"}] * 3, order_changes=list(changes))
        merged_df = orders_incremental_merge(spark, source, lake.location)
        return sorted_rows(merged_df.select("id", "status", "last_change_id"))

    first_batch = [
        make_change(5, 1, status="shipped"),
        make_change(6, 2, "delete"),
        make_change(7, 3, "delete"),
    ]
    assert merge(*first_batch) == [(1, "shipped", 5)]
    second_batch = [
        make_change(1, 1, status="old"),
        make_change(2, 2, status="old"),
        make_change(8, 3, status="back"),
    ]
    assert merge(*second_batch, first_batch[0]) == [(1, "shipped", 5), (3, "back", 8)]


def test_rewrites_only_affected_month_partitions(spark, exports, lake):
    days = ["2025-01-05", "2025-02-05", "2025-03-05", None]
    tables = {
        "users": [{}],
        "orders": [{"user_id": 1, "created_at": day} for day in days],
    }
    mart_orders_incremental(spark, exports(**tables), lake.location)
    mart = lake.table("mart.orders_by_month")
    january_files = mart.read([date(2025, 1, 1)]).inputFiles()

    changes = [
        make_change(1, 2, user_id=1, created_at="2025-03-09"),
        make_change(2, 4, user_id=99),
    ]
    for _ in range(2):
        mart_df = mart_orders_incremental(
            spark, exports(**tables, order_changes=changes), lake.location
        )
        assert sorted_rows(mart_df.select("order_id", "order_date")) == [
            (1, date(2025, 1, 5)),
            (2, date(2025, 3, 9)),
            (3, date(2025, 3, 5)),
        ]
    assert mart.read([date(2025, 1, 1)]).inputFiles() == january_files


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1)])
def test_stock_load_is_idempotent_and_independent_of_batch_order(
    spark, awkward, exports, lake, order
):
    rows = read_export(awkward, "inventory")
    for batch_index in order:
        stock_df = load_stock(
            spark, exports(inventory=rows[batch_index::3]), lake.location
        )
    assert_same_rows(stock_df, run_sql(awkward, load_sql("current_stock")))
    null_key_ids = [
        (row["id"],) for row in rows if None in (row["warehouse_id"], row["product_id"])
    ]
    assert sorted_rows(lake.read("quarantine.stock").select("inventory_id")) == sorted(
        null_key_ids
    )


def test_diff_distinguishes_null_from_empty_string(spark, exports):
    old_orders = [{"id": 1}, {"id": 2, "status": "paid"}, {"id": 3}]
    new_orders = [{"id": 1}, {"id": 2, "status": "Paid", "address": ""}, {"id": 4}]
    assert sorted_rows(
        diff_orders(spark, exports(orders=old_orders), exports(orders=new_orders))
    ) == [
        (2, "modified", "status,address"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_orders_mart_ignores_stale_and_duplicate_changes(spark, exports, lake):
    def refresh(*changes):
        orders = [{"user_id": 1, "status": "paid"}] * 2
        source = exports(users=[{}], orders=orders, order_changes=list(changes))
        return mart_orders_incremental(spark, source, lake.location)

    first_batch = [
        make_change(5, 1, user_id=1, status="delivered"),
        make_change(6, 2, "delete"),
    ]
    original_files = refresh(*first_batch).inputFiles()
    mart_df = refresh(
        make_change(1, 1, user_id=1, status="shipped"),
        make_change(2, 2, user_id=1),
        first_batch[0],
    )
    assert sorted_rows(mart_df.select("order_id", "status")) == [(1, "delivered")]
    assert mart_df.inputFiles() == original_files


def test_order_changes_propagate_to_sales_items_without_rewriting_other_months(
    spark, exports, lake
):
    def refresh(**changes):
        orders = [
            {"user_id": 1, "created_at": day} for day in ("2025-01-05", "2025-02-05")
        ]
        order_items = [
            {"order_id": order_id, "product_id": 1} for order_id in (1, 2, 3)
        ]
        source = exports(
            users=[{}], products=[{}], orders=orders, order_items=order_items, **changes
        )
        return refresh_sales_items(spark, source, lake.location)

    item_delete = {"change_id": 9, "op": "delete", "order_item_id": 2}
    january_files = refresh(order_item_changes=[item_delete]).inputFiles()
    stale_update = {
        "change_id": 3,
        "op": "update",
        "order_item_id": 2,
        "order_id": 1,
        "product_id": 1,
    }
    order_insert = make_change(1, 3, "insert", user_id=1)
    mart_df = refresh(order_item_changes=[stale_update], order_changes=[order_insert])
    item_dates = sorted_rows(mart_df.select("order_item_id", "order_date"))
    assert item_dates == [(1, date(2025, 1, 5)), (3, None)]
    assert set(january_files) < set(mart_df.inputFiles())
    assert set(refresh(order_changes=[order_insert]).inputFiles()) == set(
        mart_df.inputFiles()
    )


def test_fully_joined_sales_items_are_not_shuffled(spark, exports, lake, no_broadcast):
    orders = [{"user_id": 1, "created_at": "2025-01-05"}] * 2500
    order_items = [{"order_id": 1 + i // 2, "product_id": 1} for i in range(5000)]
    changes = [
        make_change(order_id, order_id, user_id=order_id % 2)
        for order_id in range(1, 2500, 3)
    ]
    source = exports(
        users=[{}],
        products=[{}],
        orders=orders,
        order_items=order_items,
        order_changes=changes,
    )
    with plans_written_to("mart.sales_items_by_month") as plans:
        mart_df = refresh_sales_items(spark, source, lake.location)
    assert_same_rows(mart_df, run_sql(source, load_sql("refresh_sales_items")))
    assert len(plans) == 2
    assert not re.search(
        r"\) Exchange\nInput (?=.*email)(?=.*product_title)", "".join(plans)
    )


def test_small_stock_batch_does_not_rewrite_existing_files(
    spark, awkward, exports, lake
):
    original_files = load_stock(spark, awkward, lake.location).inputFiles()
    batch_dir = exports(inventory=[{"warehouse_id": 1, "product_id": 1}])
    assert set(original_files) < set(
        load_stock(spark, batch_dir, lake.location).inputFiles()
    )


def test_range_partitioned_log_prunes_reads_and_compacts_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(ranges, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 100)
    log = ranges.RangePartitionedLog(lake, "state.log", "id")
    for start, end in (0, 0), (0, 10), (10, 800), (800, 802), (802, 804), (804, 806):
        log.append(spark.range(start, end), {})
        assert max(log.table.folder_counts().values(), default=0) <= 2
    assert sorted_rows(log.table.read().select("id")) == [(key,) for key in range(806)]
    scanned_rows = sorted_rows(log.around(spark.range(3, 806, 802)))
    assert {(3,), (805,)} <= set(scanned_rows) and len(scanned_rows) < 250
