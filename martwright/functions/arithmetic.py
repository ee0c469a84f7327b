"""Arithmetic helpers that handle nulls, empty groups and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from martwright.functions import ColumnOrName, to_column


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
