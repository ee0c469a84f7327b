"""Helpers for operators implemented purely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a ``transform`` or ``filter`` lambda is otherwise re-evaluated
    for every element, which makes text processing quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))
