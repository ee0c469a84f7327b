"""Schema definitions for all source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a shop (``system="shop"``) or warehouse system (``system="wms"``) table.

    ``key`` is the foreign key column name that other tables use to reference this table's ``id``.
    """

    system: str
    table: str
    key: str
    columns: dict[str, str]

    @property
    def name(self) -> str:
        """The table name used in exports, such as ``shop_orders``."""
        return f"{self.system}_{self.table}"

    @property
    def raw_name(self) -> str:
        """The table name in the lake's raw layer, where only WMS tables keep their prefix."""
        return f"raw.{self.table if self.system == 'shop' else self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def conform_to_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name, in order, and cast each to its declared type."""
    return df.selectExpr(
        *[f"cast({name} as {data_type}) {name}" for name, data_type in columns.items()]
    )


COUNTRIES = TableSpec(
    "shop",
    "countries",
    "country_id",
    {
        "id": "bigint",
        "iso_code": "string",
        "name": "string",
        "lat": "double",
        "lon": "double",
    },
)
CITIES = TableSpec(
    "shop",
    "cities",
    "city_id",
    {
        "id": "bigint",
        "name": "string",
        "country_iso": "string",
        "population": "bigint",
        "lat": "double",
        "lon": "double",
    },
)
USERS = TableSpec(
    "shop",
    "users",
    "user_id",
    {
        "id": "bigint",
        "email": "string",
        "full_name": "string",
        "registered_at": "timestamp_ntz",
        "last_login_at": "timestamp_ntz",
        "signup_lat": "double",
        "signup_lon": "double",
    },
)
PRODUCTS = TableSpec(
    "shop",
    "products",
    "product_id",
    {
        "id": "bigint",
        "title": "string",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
        "color": "string",
        "sizes": "string",
        "material": "string",
        "price": "decimal(14,2)",
        "stock": "int",
        "image_url": "string",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
)

# Order columns other than the primary key, shared with the change feed.
ORDER_VALUE_COLUMNS = {
    "user_id": "bigint",
    "status": "string",
    "total_amount": "decimal(14,2)",
    "address": "string",
    "city_id": "bigint",
    "country_iso": "string",
    "order_lat": "double",
    "order_lon": "double",
    "created_at": "timestamp_ntz",
}
ORDERS = TableSpec(
    "shop", "orders", "order_id", {"id": "bigint", **ORDER_VALUE_COLUMNS}
)
ORDER_CHANGES = TableSpec(
    "shop",
    "order_changes",
    "change_id",
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "order_id": "bigint",
        **ORDER_VALUE_COLUMNS,
    },
)
ORDER_ITEM_VALUE_COLUMNS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(14,2)",
}
ORDER_ITEMS = TableSpec(
    "shop", "order_items", "order_item_id", {"id": "bigint", **ORDER_ITEM_VALUE_COLUMNS}
)
ORDER_ITEM_CHANGES = TableSpec(
    "shop",
    "order_item_changes",
    "change_id",
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "order_item_id": "bigint",
        **ORDER_ITEM_VALUE_COLUMNS,
    },
)
CARRIERS = TableSpec(
    "wms",
    "carriers",
    "carrier_id",
    {
        "id": "bigint",
        "name": "string",
        "service_level": "string",
        "base_cost": "decimal(14,2)",
        "per_kg_cost": "decimal(14,2)",
        "is_active": "boolean",
    },
)
WAREHOUSES = TableSpec(
    "wms",
    "warehouses",
    "warehouse_id",
    {
        "id": "bigint",
        "code": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "country_iso": "string",
        "lat": "double",
        "lon": "double",
        "capacity_units": "int",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
    },
)
SHIPMENTS = TableSpec(
    "wms",
    "shipments",
    "shipment_id",
    {
        "id": "bigint",
        "order_id": "bigint",
        "warehouse_id": "bigint",
        "carrier_id": "bigint",
        "tracking_number": "string",
        "status": "string",
        "weight_kg": "decimal(10,3)",
        "total_cost": "decimal(14,2)",
        "destination_city": "string",
        "destination_country": "string",
        "created_at": "timestamp_ntz",
        "picked_at": "timestamp_ntz",
        "packed_at": "timestamp_ntz",
        "shipped_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
    },
)
INVENTORY = TableSpec(
    "wms",
    "inventory",
    "inventory_id",
    {
        "id": "bigint",
        "warehouse_id": "bigint",
        "product_id": "bigint",
        "quantity_on_hand": "int",
        "reserved_qty": "int",
        "reorder_threshold": "int",
        "updated_at": "timestamp_ntz",
    },
)
RETURNS = TableSpec(
    "wms",
    "returns",
    "return_id",
    {
        "id": "bigint",
        "shipment_id": "bigint",
        "reason": "string",
        "refund_amount": "decimal(14,2)",
        "status": "string",
        "returned_at": "timestamp_ntz",
        "processed_at": "timestamp_ntz",
    },
)

# These two tables are also expected to exist in the WMS, but no job loads them.
SHIPMENT_ITEMS = TableSpec(
    "wms", "shipment_items", "shipment_item_id", {"id": "bigint"}
)
STOCK_MOVEMENTS = TableSpec(
    "wms", "stock_movements", "stock_movement_id", {"id": "bigint"}
)

SHOP_TABLES = (COUNTRIES, CITIES, USERS, PRODUCTS, ORDERS, ORDER_ITEMS)
WMS_TABLES = (CARRIERS, WAREHOUSES, SHIPMENTS, INVENTORY, RETURNS)
