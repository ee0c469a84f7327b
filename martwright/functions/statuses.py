"""Column expressions that interpret the status of orders, change records and returns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_delivered() -> Column:
    """Check if ``status`` is ``'delivered'`` (case- and whitespace-sensitive); nulls propagate."""
    return col("status") == "delivered"


def is_delete() -> Column:
    """Check if a change record is a delete. Any other ``op`` contains the full new order row."""
    return col("op") == "delete"


def paid_refund() -> Column:
    """Return ``refund_amount`` if the return has been refunded, otherwise null."""
    return when(col("status") == "refunded", col("refund_amount"))
