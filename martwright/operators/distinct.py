"""Exact distinct counts of integer ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, expr, shiftright

from martwright.functions.arithmetic import sum_or_zero


def count_distinct_ids(
    df: DataFrame, group_cols: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null ids in each group as ``output_col``.

    Each range of 64 consecutive ids is packed into one bitmask. When a group's ids are dense, this
    shuffles up to 64 times fewer rows than ``count_distinct``, and it never shuffles more.
    """
    bitmasks = df.groupBy(*group_cols, shiftright(id_col, 6).alias("_range")).agg(
        expr(f"bit_or(shiftleft(1L, int({id_col} & 63)))").alias("_mask")
    )
    return bitmasks.groupBy(*group_cols).agg(
        sum_or_zero(bit_count("_mask")).alias(output_col)
    )
