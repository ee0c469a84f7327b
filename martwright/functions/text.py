"""Text normalization for comparing manually entered values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim

from martwright.functions import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim spaces. Tabs, accents and Unicode forms are unchanged."""
    return lower(trim(text))


def normalize_text_or_null(text: ColumnOrName) -> Column:
    """Apply ``normalize_text`` and convert empty strings to null."""
    return nullif(normalize_text(text), lit(""))
