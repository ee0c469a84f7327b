"""Build the returns mart by joining WMS returns to shop orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, datediff, when

from martwright.functions.arithmetic import coalesce_zero
from martwright.functions.money import from_cents, to_cents
from martwright.functions.times import truncate_to_day
from martwright.operators.checks import check_counts, require_passed
from martwright.operators.joins import join_dimension
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables, count_rows


def mart_returns(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``mart.returns`` with each return's shipment, order, lead times and refunds.

    Refunds are cumulative per order, sorted by ``returned_at`` with nulls last. Left joins preserve
    unmatched returns. The mart is overwritten only if its row count matches the returns table.
    """
    tables = Tables(spark, source)

    def verify_row_count(written_df: DataFrame) -> None:
        require_passed(
            check_counts(
                "mart.returns", count_rows(tables.returns), count_rows(written_df)
            )
        )

    table = Lake(spark, target).table("mart.returns")
    return table.replace(_enrich_returns(tables), verify=verify_row_count)


def _enrich_returns(tables: Tables) -> DataFrame:
    shipments = tables.shipments.select(
        "shipment_id", "order_id", "warehouse_id", "carrier_id", "delivered_at"
    )
    returns = materialize(
        join_dimension(
            tables.returns, shipments, "shipment_id", "left", spread_by="return_id"
        )
    )
    partition_by = ["order_id"]
    order_by = [asc_nulls_last("returned_at"), "return_id"]
    refund_cents = coalesce_zero(
        when(col("status") == "refunded", to_cents("refund_amount"))
    )
    enriched_df = with_running_sums(
        with_range_bucket(returns, partition_by, order_by),
        partition_by,
        order_by,
        cents=refund_cents,
    )
    for dimension in (
        tables.orders.selectExpr(
            "order_id", "user_id", "country_iso", "total_amount order_total"
        ),
        tables.warehouses.selectExpr("warehouse_id", "name AS warehouse_name"),
        tables.carriers.selectExpr("carrier_id", "name AS carrier_name"),
    ):
        join_key = dimension.columns[0]
        enriched_df = join_dimension(
            enriched_df,
            dimension,
            join_key,
            "left",
            spread_by="return_id",
            probe=returns,
        )

    cumulative_refund = when(col("order_id").isNotNull(), from_cents("cents"))
    return enriched_df.select(
        *(
            "return_id",
            "shipment_id",
            "reason",
            "status",
            "refund_amount",
            "returned_at",
        ),
        *("order_id", "warehouse_id", "warehouse_name", "carrier_id", "carrier_name"),
        *("user_id", "country_iso", "order_total"),
        datediff(truncate_to_day("returned_at"), truncate_to_day("delivered_at")).alias(
            "days_to_return"
        ),
        datediff(truncate_to_day("processed_at"), truncate_to_day("returned_at")).alias(
            "days_to_process"
        ),
        cumulative_refund.alias("refunded_so_far"),
        (cumulative_refund > col("order_total")).alias("over_refunded"),
    )
