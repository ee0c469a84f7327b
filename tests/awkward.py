"""Random test tables sampled from small pools of edge-case values. All data is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

FLOAT_UNSAFE_INT = 2**53 + 1
# Midnight reporting cutoffs, and times in New York's daylight saving gap.
TIMESTAMPS = (
    "2024-03-10 02:30:00",
    "2024-10-02 00:00:00",
    "2025-03-09 02:00:00",
    "2025-06-15 12:00:00",
    "2025-10-01 00:00:00",
    "2025-11-17 00:00:00",
    "2025-12-04 00:00:00",
    "2025-12-29 00:00:00",
    "2026-01-01 00:00:00",
)
OFFSET_SECONDS = (
    0,
    0,
    0,
    -1e-6,
    1e-6,
    60,
    120,
    120.000001,
    240,
    86400,
    259200,
    -604800,
    -2419200,
)
# The poles, both sides of the antimeridian, antipodes, midpoints and out-of-range coordinates.
COORDINATES = (
    (0.0, 0.0),
    (-0.0, 1.0),
    (0.0, 2.0),
    (0.0, 180.0),
    (0.01, -180.0),
    (0.02, 179.97),
    (-0.03, -179.92),
    (90.0, 10.0),
    (89.6, -170.0),
    (-90.0, 0.0),
    (48.85005, 2.35005),
    (48.9, 2.4),
    (50.1, 3.7),
    (120.0, 45.0),
    (10.0, 181.0),
)
COUNTRY_CODES = ("AA", "AA", "BB", "CC", "DD", "aa", "ZZ", "")
ORDER_STATUSES = ("delivered",) * 7 + (
    "Delivered",
    "delivered ",
    "pending",
    "paid",
    "shipped",
    "",
)
AMOUNTS = ("0", "0.01", "-5.25", "10", "10", "10", "19.99", "100.50", "99999.99")
ADDRESSES = (
    "1 Elm St",
    " 1 ELM ST ",
    "1 Elm St\t",
    "",
    " ",
    'a,"b"\\\r\nc',
    "\\N",
    "Улица É",
    "улица é",
)


def generate_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_ids(count: int) -> list[int]:
        return [
            FLOAT_UNSAFE_INT + n if n % 5 == 0 else 3 * n - 20 for n in range(count)
        ]

    def pick_foreign_key(keys: list[int]):
        """Return a skewed foreign key: the hot key a third of the time, sometimes null or orphaned."""
        return (
            keys[0]
            if rng.random() < 1 / 3
            else pick_or_null(*keys, *[-999] * (len(keys) // 15 + 1))
        )

    def pick_timestamp():
        if base_time := pick_or_null(*TIMESTAMPS):
            return datetime.fromisoformat(base_time) + timedelta(
                seconds=rng.choice(OFFSET_SECONDS)
            )
        return None

    def pick_coordinates(lat_col: str = "lat", lon_col: str = "lon") -> dict:
        return {
            name: pick_or_null(value)
            for name, value in zip((lat_col, lon_col), rng.choice(COORDINATES))
        }

    def make_table(keys: list[int], make_row) -> list[dict]:
        return [{"id": key, **make_row()} for key in rng.sample(keys, len(keys))]

    city_ids = make_ids(30)
    user_ids = make_ids(size // 8)
    product_ids = make_ids(25)
    order_ids = make_ids(size)
    shipment_ids = make_ids(size)
    warehouse_ids = make_ids(10)
    carrier_ids = make_ids(4)

    def make_order() -> dict:
        return {
            "user_id": pick_foreign_key(user_ids),
            "status": pick_or_null(*ORDER_STATUSES),
            "total_amount": pick_or_null(*AMOUNTS),
            "address": pick_or_null(
                *ADDRESSES, *[f"{rng.randrange(size)} Oak Rd" for _ in range(9)]
            ),
            "city_id": pick_foreign_key(city_ids),
            "country_iso": pick_or_null(*COUNTRY_CODES),
            "created_at": pick_timestamp(),
            **pick_coordinates("order_lat", "order_lon"),
        }

    def make_change(change_id: int) -> dict:
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        order_id = pick_foreign_key(order_ids[: size // 6]) or rng.randrange(
            10**6, 10**6 + 20
        )
        metadata = {
            "change_id": change_id,
            "op": op,
            "changed_at": pick_timestamp() or TIMESTAMPS[0],
        }
        return {
            **metadata,
            "order_id": order_id,
            **({} if op == "delete" else make_order()),
        }

    def make_user() -> dict:
        random_emails = [f"u{rng.randrange(size)}@example.com" for _ in range(30)]
        return {
            "email": pick_or_null(
                "ann@example.com", " ANN@example.com ", "", " ", *random_emails
            ),
            "full_name": pick_or_null("Zoë", "Zoë", "", " Al "),
            "registered_at": pick_timestamp(),
            "last_login_at": pick_timestamp(),
            **pick_coordinates("signup_lat", "signup_lon"),
        }

    def make_product() -> dict:
        return {
            "title": pick_or_null("Wool hat", "Silk top", ""),
            "category": pick_or_null("Hats", " hats", "Tops", "ТОПЫ", ""),
            "subcategory": pick_or_null("A", "B"),
            "brand": pick_or_null("X", "x", "Y"),
            "description": pick_or_null('Soft "knit"\nwith a brim', ""),
            "price": pick_or_null(*AMOUNTS),
            "stock": pick_or_null(-3, 0, 5, 2**31 - 1),
            "created_at": pick_or_null(
                "2022-01-01", "2023-05-31 23:59:59.999999", "2023-06-01"
            ),
        }

    def make_order_item() -> dict:
        return {
            "order_id": pick_foreign_key(order_ids),
            "product_id": pick_foreign_key(product_ids),
            "quantity": pick_or_null(-1, 0, 1, 1, 2, 7),
            "unit_price": pick_or_null(*AMOUNTS),
        }

    def make_carrier() -> dict:
        return {
            "service_level": pick_or_null("economy", "express"),
            "base_cost": pick_or_null("9.99", "-5.25"),
            "per_kg_cost": pick_or_null("0.01", "0.50"),
        }

    def make_warehouse() -> dict:
        return {
            "country_iso": pick_or_null(*COUNTRY_CODES),
            "capacity_units": pick_or_null(-1, 0, 10, 10, 500, 2**31 - 1),
            "is_active": pick_or_null(True, True, True, True, False),
            **pick_coordinates(),
        }

    def make_shipment() -> dict:
        timestamp_columns = (
            "created_at",
            "picked_at",
            "packed_at",
            "shipped_at",
            "delivered_at",
        )
        return {
            "order_id": pick_foreign_key(order_ids),
            "warehouse_id": pick_foreign_key(warehouse_ids),
            "carrier_id": pick_foreign_key(carrier_ids),
            "tracking_number": pick_or_null("", "T1", "t1", f"T{rng.randrange(size)}"),
            "status": pick_or_null("delivered", "shipped", "cancelled", "CANCELLED"),
            "weight_kg": pick_or_null("0", "0.500", "1.010", "2420"),
            "total_cost": pick_or_null(*AMOUNTS),
            "destination_country": pick_or_null(*COUNTRY_CODES),
            **{column: pick_timestamp() for column in timestamp_columns},
        }

    def make_inventory_row() -> dict:
        return {
            "warehouse_id": pick_foreign_key(warehouse_ids),
            "product_id": pick_foreign_key(product_ids),
            "quantity_on_hand": pick_or_null(-4, 0, 3, 5, 8, 12),
            "reserved_qty": pick_or_null(-1, 0, 0, 5),
            "reorder_threshold": pick_or_null(0, 3, 5),
            "updated_at": pick_or_null(*TIMESTAMPS[:3]),
        }

    def make_return() -> dict:
        return {
            "shipment_id": pick_foreign_key(shipment_ids),
            "refund_amount": pick_or_null(*map(Decimal, AMOUNTS)),
            "status": pick_or_null("refunded", "refunded", "Refunded", "rejected"),
            "returned_at": pick_timestamp(),
        }

    changes = [make_change(change_id) for change_id in make_ids(size // 2)]
    countries = [
        ("AA", "Aland"),
        ("AA", "Aland"),
        ("BB", "Bree"),
        ("BB", "Brie"),
        ("CC", None),
    ]
    countries += [("DD", None), (None, "Nowhere")]
    return {
        "countries": [
            {"iso_code": code, "name": name, **pick_coordinates()}
            for code, name in countries
        ],
        "cities": make_table(
            city_ids,
            lambda: {
                "name": pick_or_null("É", "O'Hare"),
                "country_iso": pick_or_null(*COUNTRY_CODES),
                **pick_coordinates(),
            },
        ),
        "users": make_table(user_ids, make_user),
        "products": make_table(product_ids, make_product),
        "orders": make_table(order_ids, make_order),
        "order_items": make_table(make_ids(4 * size), make_order_item),
        "order_changes": rng.choices(changes, k=size // 2),
        "carriers": make_table(carrier_ids, make_carrier),
        "warehouses": make_table(warehouse_ids, make_warehouse),
        "shipments": make_table(shipment_ids, make_shipment),
        "inventory": make_table(make_ids(size // 4), make_inventory_row),
        "returns": make_table(make_ids(size // 4), make_return),
    }
