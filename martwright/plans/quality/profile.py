"""Profile null counts, cardinality and skew for each column to validate a load."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from martwright.functions.arithmetic import sum_or_zero
from martwright.operators.joins import union_all
from martwright.sources.schemas import ORDER_ITEMS, ORDERS, SHIPMENTS
from martwright.sources.scratch import create_small_df
from martwright.sources.tables import Location, open_source


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts per column; ``top_count`` counts the most frequent non-null value.

    Columns of the same data type are unpivoted and aggregated together, so values are compared
    without casting and each shuffled row holds only a column index and one value.
    """
    columns, unpivoted_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        stack_args_by_type = defaultdict(list)
        for column_name, dtype in df.dtypes:
            stack_args_by_type[dtype].append(f"{len(columns)}, `{column_name}`")
            columns.append((len(columns), table_name, column_name))
        for dtype, stack_args in stack_args_by_type.items():
            stack_expr = (
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
            )
            unpivoted_by_type[dtype].append(df.selectExpr(stack_expr))

    is_not_null = col("value").isNotNull().alias("present")
    frequencies = union_all(
        union_all(dfs)
        .groupBy("number", "value")
        .count()
        .select("number", is_not_null, "count")
        for dfs in unpivoted_by_type.values()
    )
    column_stats = frequencies.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(~col("present"), col("count"))).alias("null_count"),
        count_if("present").alias("distinct_count"),
        F.max(when(col("present"), col("count"))).alias("top_count"),
    )
    column_lookup = create_small_df(
        spark, columns, "number int, table_name string, column_name string"
    )
    return column_lookup.join(column_stats, "number", "left").drop("number").fillna(0)


def raw_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile every column of the three large tables: orders, order lines and shipments."""
    reader = open_source(spark, source)
    tables = {spec.name: reader.read(spec) for spec in (ORDERS, ORDER_ITEMS, SHIPMENTS)}
    return profile_columns(spark, tables)
