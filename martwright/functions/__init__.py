"""Column expressions shared across jobs. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value
