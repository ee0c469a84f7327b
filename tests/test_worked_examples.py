"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from martwright.plans.changes.status_history import orders_status_history
from martwright.plans.fulfilment.inventory import open_order_allocation
from martwright.plans.fulfilment.throughput import warehouse_daily_backlog
from martwright.plans.quality.orders import double_submitted_orders
from martwright.sources.schemas import SHIPMENTS
from tests.support import sorted_rows


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def at(day: int, *time_parts: int) -> datetime:
    return datetime(2025, 3, day, *time_parts)


@pytest.fixture
def shop(exports):
    return exports(
        countries=table(
            "iso_code name", ("AA", "First"), ("AA", "Second"), (None, "Nowhere")
        ),
        cities=table("id name", (7, "Town")),
        users=table("id email", (1, "a@example.com")),
        products=table("id title", (5, "Hat")),
        orders=table(
            "id user_id status city_id country_iso created_at",
            (1, 1, "delivered", 7, "AA", at(1, 23, 59, 59)),
            (2, 1, "Delivered", 8, "aa", at(2)),
            (3, 1, None, None, None, None),
            (4, 9, "delivered", 7, "AA", at(1)),
        ),
        order_items=table(
            "id order_id product_id quantity unit_price",
            (1, 1, 5, 3, "1.10"),
            (2, 2, 5, -2, "4.00"),
            (3, 3, 5, None, "4.00"),
            (4, 4, 5, 1, "1.00"),
            (5, 2, 6, 1, "1.00"),
            (6, 9, 5, 1, "1.00"),
        ),
    )


def test_status_history_handles_out_of_order_changes(spark, exports):
    changes = table(
        "change_id op changed_at order_id status",
        (5, "insert", at(5), 1, "shipped"),
        (2, "update", at(2), 1, "shipped"),
        (1, "update", at(1), 1, "paid"),
        (3, "delete", at(2), 1, None),
        (2, "update", at(2), 1, "shipped"),
        (6, "update", at(6), 2, None),
        (7, "delete", at(7), 3, None),
    )
    source = exports(
        orders=table("id status", (1, "paid"), (2, None)), order_changes=changes
    )
    assert sorted_rows(orders_status_history(spark, source)) == [
        (1, 1, "paid", None, at(2), False),
        (1, 2, "shipped", at(2), at(2), False),
        (1, 3, "shipped", at(5), None, True),
        (2, 1, None, None, None, True),
    ]


def test_duplicate_order_chain_can_span_longer_than_max_gap(spark, exports):
    orders = table(
        "id user_id total_amount address created_at",
        (1, 1, 5, " Öd 1 ", at(1)),
        (2, 1, 5, "öd 1", at(1, 0, 2)),
        (3, 1, 5, "ÖD 1", at(1, 0, 3, 59, 500_000)),
        (4, 1, 5, "öd 1", at(1, 0, 5, 59, 500_001)),
        (5, 1, 6, None, at(1)),
        (6, 1, 6, "", at(1)),
        (7, None, 6, "", at(1)),
        (8, None, 6, "", at(1)),
    )
    assert sorted_rows(double_submitted_orders(spark, exports(orders=orders))) == [
        (2, 1, 5, 1, 120.0),
        (3, 1, 5, 1, 239.5),
        (6, 1, 6, 5, 0.0),
    ]


def test_simultaneous_arrival_and_departure_do_not_increase_peak_backlog(
    spark, exports
):
    shipments = table(
        "warehouse_id status created_at shipped_at",
        (1, "shipped", at(1, 8), at(1, 12)),
        (1, None, at(1, 12), at(3)),
        (1, "shipped", at(2, 9), at(3, 10)),
        (1, "cancelled", at(1, 9), None),
        (1, "shipped", at(2), at(1)),
        (None, "created", at(1), None),
        (2, "created", at(1), None),
    )
    assert sorted_rows(
        warehouse_daily_backlog(spark, exports(shipments=shipments))
    ) == [
        (1, date(2025, 3, 1), 2, 1, 1, 1),
        (1, date(2025, 3, 2), 1, 0, 2, 2),
        (1, date(2025, 3, 3), 0, 2, 0, 1),
        (2, date(2025, 3, 1), 1, 0, 1, 1),
    ]


def test_available_stock_is_allocated_to_oldest_open_orders_first(spark, exports):
    source = exports(
        inventory=table(
            "warehouse_id product_id quantity_on_hand reserved_qty updated_at",
            (1, 5, 99, 0, at(2)),
            (1, 5, 6, 2, at(2)),
            (1, 5, 99, 0, None),
            (2, 5, 1, None, None),
            (3, 5, 1, 8, at(1)),
        ),
        orders=table(
            "id status created_at",
            (1, "paid", None),
            (2, "pending", at(2)),
            (3, "paid", at(1)),
            (4, "Paid", at(1)),
        ),
        order_items=table(
            "order_id product_id quantity",
            *((order_id, 5, 3) for order_id in (1, 2, 3, 4)),
            (3, 6, 1),
            (3, 5, 0),
        ),
    )
    assert sorted_rows(open_order_allocation(spark, source)) == [
        (1, 1, 5, 3, 0, 3),
        (2, 2, 5, 3, 2, 1),
        (3, 3, 5, 3, 3, 0),
        (5, 3, 6, 1, 0, 1),
    ]
