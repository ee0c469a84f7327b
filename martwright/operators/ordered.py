"""Running sums, ranks and exact quantiles over groups too large for one task.

A window function sorts a whole group in one task. These operators instead range-partition each
group into slices, run windows within each slice, and combine the results using per-slice summaries.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lit,
    log2,
    max_by,
    signum,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions import ColumnOrName, to_column
from martwright.functions.arithmetic import coalesce_zero
from martwright.operators.joins import null_safe_join, join_dimension, with_summary
from martwright.sources.scratch import materialize

SLICE_COL = "_slice"
GROUP_SIZE_COL = "group_size"
SLICES_PER_DOUBLING = 256
_INT64_MAX = 2**63 - 1


def nulls_last_key(value: ColumnOrName) -> Column:
    """Return a sort key for an integer column in which nulls tie and sort last."""
    return coalesce(to_column(value).cast("bigint"), lit(_INT64_MAX))


def with_range_bucket(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``SLICE_COL``, which range-partitions the ordered groups into slices of similar size.

    Spark recomputes range bounds for every action, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order)
    return materialize(partitioned_df.withColumn(SLICE_COL, spark_partition_id()))


def with_running_sums(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add a running sum of each named value within its group, including the current row.

    ``sliced_df`` must have a ``SLICE_COL`` that is non-decreasing in ``order``. Values must be non-null.
    """
    slice_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy(*order)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in values}
    offsets = (
        sliced_df.groupBy(*group_cols, SLICE_COL)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *group_cols,
            SLICE_COL,
            *[
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in values
            ],
        )
        .dropna(subset=list(offset_cols.values()))
    )
    partial_sums = sliced_df.withColumns(
        {name: F.sum(value).over(slice_window) for name, value in values.items()}
    )
    return (
        null_safe_join(partial_sums, offsets, [*group_cols, SLICE_COL], "left")
        .withColumns(
            {name: col(name) + coalesce_zero(offset_cols[name]) for name in values}
        )
        .drop(*offset_cols.values())
    )


def with_previous_row(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` (null for a group's first row).

    ``sliced_df`` must have a ``SLICE_COL`` that is non-decreasing in ascending ``order``.
    """
    row_struct = struct(*columns)
    slice_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy(*order)
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COL)
    boundary_rows = (
        sliced_df.groupBy(*group_cols, SLICE_COL)
        .agg(max_by(row_struct, struct(*order)).alias("_last"))
        .select(
            *group_cols, SLICE_COL, lag("_last").over(group_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    lagged_df = sliced_df.withColumn("previous", lag(row_struct).over(slice_window))
    return (
        null_safe_join(lagged_df, boundary_rows, [*group_cols, SLICE_COL], "left")
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop("_carried")
    )


def _count_values(
    df: DataFrame, group_cols: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Count rows per group and distinct value, and assign slices by sign and magnitude.

    Pre-aggregating reduces a hot value to one row. Each slice spans less than 0.3% of its values'
    magnitude, so 64-bit integers need at most about 32,000 slices.
    """
    counts = df.groupBy(*group_cols, to_column(value).alias("_value")).agg(
        count("*").alias("_rows")
    )
    double_value = col("_value").cast("double")
    signed_log = signum(double_value) * log2(F.abs(double_value) + 1)
    return counts.withColumn(SLICE_COL, floor(signed_log * SLICES_PER_DOUBLING))


def compute_order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value: ColumnOrName,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return the exact k-th smallest of a non-null integer ``value`` in each group.

    ``positions`` maps output names to k, a 1-based position expressed in terms of
    ``GROUP_SIZE_COL``. Only slices that contain a requested position are sorted.
    """
    counts = _count_values(df, group_cols, value)
    group_window = Window.partitionBy(*group_cols)
    slices = (
        counts.groupBy(*group_cols, SLICE_COL)
        .agg(F.sum("_rows").alias("_size"))
        .withColumn(GROUP_SIZE_COL, F.sum("_size").over(group_window))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy(SLICE_COL)) - col("_size"),
        )
    )
    slice_filters = [
        (k - col("_below")).between(1, col("_size")) for k in positions.values()
    ]
    slice_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy("_value")
    ranked_df = null_safe_join(
        counts, slices.filter(reduce(or_, slice_filters)), [*group_cols, SLICE_COL]
    ).withColumn("_reached", col("_below") + F.sum("_rows").over(slice_window))
    return ranked_df.groupBy(*group_cols).agg(
        *[
            F.min(when(col("_reached") >= k, col("_value"))).alias(name)
            for name, k in positions.items()
        ]
    )


def quantile_position(
    numerator: int, denominator: int, size: ColumnOrName = GROUP_SIZE_COL
) -> Column:
    """Return ``ceil(size * numerator / denominator)`` without floating-point error."""
    return call_function(
        "div", to_column(size) * numerator + denominator - 1, lit(denominator)
    )


def with_percent_ranks(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    spread_by: str,
    mean_of_ties: bool = False,
) -> DataFrame:
    """Add the global percent rank of each named integer value.

    The percent rank is the number of rows with a smaller value divided by the number of other rows,
    or 0 for a single row. Ties get their minimum rank, or their mean rank with ``mean_of_ties``.
    Nulls tie as the largest value.
    """
    sort_keys = {
        f"_key_{name}": nulls_last_key(value) for name, value in values.items()
    }
    keyed_df = df.withColumns(sort_keys)
    rank = col("_upto") - col("_rows") + ((col("_rows") - 1) / 2 if mean_of_ties else 0)
    ranked_df = with_summary(
        keyed_df, df.agg(greatest(count("*") - 1, lit(1)).alias("_others"))
    )
    for name, key in zip(values, sort_keys):
        rank_lookup = with_running_sums(
            _count_values(keyed_df, [], key), [], ["_value"], _upto=col("_rows")
        )
        rank_lookup = materialize(
            rank_lookup.select(col("_value").alias(key), rank.alias(name))
        )
        ranked_df = join_dimension(
            ranked_df, rank_lookup, key, spread_by=spread_by, probe=keyed_df
        )
    percent_ranks = [(col(name) / col("_others")).alias(name) for name in values]
    return ranked_df.select(*df.columns, *percent_ranks)
