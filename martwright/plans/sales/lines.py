"""Delivered order lines used by the sales reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.statuses import is_delivered
from martwright.operators.joins import join_dimension
from martwright.sources.tables import Tables


def get_delivered_lines(
    tables: Tables,
    order_cols: Sequence[str] = (),
    product_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the lines of delivered orders with ``order_cols`` added, without deduplicating.

    Passing ``product_cols``, even as an empty list, also inner joins products to add those
    columns, which drops lines with unknown products.
    """
    order_items = tables.order_items
    orders = tables.orders.filter(is_delivered()).select("order_id", *order_cols)
    lines = join_dimension(order_items, orders, "order_id", spread_by="order_item_id")
    if product_cols is None:
        return lines
    products = tables.products.select("product_id", *product_cols)
    return join_dimension(
        lines, products, "product_id", spread_by="order_item_id", probe=order_items
    )
