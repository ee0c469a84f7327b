"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when

from martwright.functions import ColumnOrName, to_column
from martwright.functions.arithmetic import sum_or_zero

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(18,2)"


def line_amount() -> Column:
    """Return ``quantity * unit_price``, or null if either is null."""
    return (col("quantity") * col("unit_price")).cast(TOTAL_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents: as exact as a decimal, but cheaper to sum and sort."""
    return (to_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a ``TOTAL_TYPE`` decimal."""
    return (to_column(cents).cast("decimal(20,0)") * expr("0.01")).cast(TOTAL_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a group's amounts exactly, returning 0 if it has no non-null values."""
    return from_cents(sum_or_zero(to_cents(amount)))


def cents_to_amount_checked(cents: Column, label: str) -> Column:
    """Convert cents to ``AMOUNT_TYPE``, raising on overflow regardless of ANSI mode."""
    overflow = raise_error(lit(f"{label} overflows {AMOUNT_TYPE}"))
    return when(F.abs(cents) >= 10**14, overflow).otherwise(
        from_cents(cents).cast(AMOUNT_TYPE)
    )
