"""Date and time arithmetic on timezone-naive timestamps.

Source timestamps have no time zone. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros``
would apply the session time zone, including its daylight-saving gaps; these expressions do not.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, lit, month, trunc, year

from martwright.functions import ColumnOrName, to_column

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return to_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(truncate_to_day(timestamp).cast("timestamp_ntz"), hour(timestamp))


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return to_column(timestamp) + expr("INTERVAL 1 HOUR") * hours


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end`` as an integer."""
    return call_function(
        "div", to_column(end) - to_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_literal(date(1970, 1, 1)), timestamp)
