"""Test the marts against a hand-calculated example and on edge cases."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from martwright.plans.marts.rfm import mart_rfm_customers
from martwright.plans.sites.ranking import warehouse_candidates_corrected
from martwright.sources.tables import Tables
from tests.support import session_settings, sorted_rows, write_exports

# All coordinates are on the equator, where one degree of longitude is 111.194927 km.
COUNTRIES = [
    {"iso_code": "AA", "lat": 0, "lon": 0},
    {"iso_code": "BB", "lat": 0, "lon": 3},
]
CITIES = [
    {"country_iso": c, "lat": 0, "lon": lon}
    for c, lon in [("AA", 0), ("AA", 1), ("BB", 3)]
]
METRIC_COLUMNS = (
    "delivered_orders revenue customers units_sold avg_order_value order_share revenue_share"
    " avg_distance_km demand_score distance_score final_score candidate_rank"
).split()


def order(user_id, total, city_id=1, at="2026-01-01", **overrides):
    city = CITIES[city_id - 1]
    location = {
        "country_iso": city["country_iso"],
        "order_lat": 0,
        "order_lon": city["lon"],
    }
    values = {
        "user_id": user_id,
        "status": "delivered",
        "total_amount": total,
        "created_at": at,
    }
    return {**values, "city_id": city_id, **location, **overrides}


def make_shop_tables(orders, cities=CITIES):
    """Build the shop tables with one line item per order and six users."""
    items = [
        {"order_id": n, "product_id": 1, "quantity": 1}
        for n in range(1, len(orders) + 1)
    ]
    tables = {
        "countries": COUNTRIES,
        "cities": cities,
        "users": [{}] * 6,
        "products": [{}] * 3,
    }
    return {**tables, "orders": orders, "order_items": items}


def format_rows(df, *columns):
    return [" ".join(map(str, row)) for row in sorted_rows(df.select(*columns))]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    orders = [
        order(1, 100, 1, "2026-01-31 23:30"),
        order(2, 50, 1, "2026-01-10"),
        order(3, 50, 1, "2026-01-30"),
        order(4, 120, 2, "2026-01-25"),
        order(5, 40, 2, "2026-01-01"),
        order(6, 60, 3, "2026-01-20"),
        {
            "user_id": 1,
            "status": "cancelled",
            "total_amount": 30,
            "created_at": "2026-03-01",
        },
        order(1, 40, 1, "2026-01-05", order_lat=None),
        order(2, 20, 1, "2026-01-02"),
    ]
    quantities = [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 3),
        (5, 1),
        (6, 2),
        (7, 1),
        (8, 1),
    ]
    items = [
        {"order_id": order_id, "product_id": 1, "quantity": qty}
        for order_id, qty in quantities
    ]
    return write_exports(
        tmp_path_factory.mktemp("example"),
        **make_shop_tables(orders) | {"order_items": items}
    )


def test_corrected_candidates_count_orders_once_and_keep_fractional_scores(
    spark, example
):
    first, second, _ = warehouse_candidates_corrected(spark, example).collect()
    assert first.revenue == Decimal("200.00")
    scores = second.demand_score, second.distance_score, second.final_score
    assert scores == (Decimal("0.5643"), Decimal("1.0000"), Decimal("0.6143"))


@pytest.mark.parametrize(
    ("orders", "codes"),
    [
        pytest.param([order(1, 10)], ["1 511"], id="a single customer"),
        pytest.param(
            [order(1, 10), order(2, None)],
            ["1 511", "2 515"],
            id="null spend is highest",
        ),
        pytest.param(
            [order(1, 10), order(2, 10, at=None)], ["1 511", "2 111"], id="undated"
        ),
        pytest.param(
            [order(1, 10), order(99, 5), order(None, 20)], ["1 513"], id="unknown users"
        ),
    ],
)
def test_rfm_score_edge_cases(spark, exports, lake, orders, codes):
    mart_df = mart_rfm_customers(
        spark, exports(**make_shop_tables(orders)), lake.location
    )
    assert format_rows(mart_df, "user_id", "rfm_code") == codes


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("job", "total", "message"),
    [(mart_rfm_customers, "999999999999.99", "overflows")],
)
def test_amount_overflow_fails_refresh(spark, exports, lake, job, total, message, ansi):
    table = lake.table(job.__name__.replace("_", ".", 1))
    table.replace(spark.range(1))
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=message):
            job(
                spark, exports(**make_shop_tables([order(1, total)] * 2)), lake.location
            )
    assert sorted_rows(table.read()) == [(0,)]
