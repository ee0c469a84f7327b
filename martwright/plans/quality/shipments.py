"""Data quality checks for shipment scan timestamps and tracking numbers."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

SCAN_TIME_COLUMNS = (
    "created_at",
    "picked_at",
    "packed_at",
    "shipped_at",
    "delivered_at",
)


def shipment_timeline_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Flag shipments with out-of-sequence scans, a skipped scan or a duplicate tracking number.

    Duplicates are detected per carrier, and every shipment with a duplicated number is flagged.
    """
    shipments = Tables(spark, source).shipments
    tracking_key = ["carrier_id", "tracking_number"]
    duplicate_keys = (
        shipments.filter(col("carrier_id").isNotNull() & (col("tracking_number") != ""))
        .groupBy(*tracking_key)
        .agg((count("*") > 1).alias("tracking_reused"))
        .filter("tracking_reused")
    )
    scan_pairs = list(combinations(map(col, SCAN_TIME_COLUMNS), 2))
    out_of_sequence = reduce(or_, [later < earlier for earlier, later in scan_pairs])
    skipped_scan = reduce(
        or_, [earlier.isNull() & later.isNotNull() for earlier, later in scan_pairs]
    )
    flagged = join_dimension(
        shipments,
        materialize(duplicate_keys),
        tracking_key,
        "left",
        spread_by="shipment_id",
    ).select(
        "shipment_id",
        "warehouse_id",
        out_of_sequence.alias("out_of_sequence"),
        skipped_scan.alias("skipped_scan"),
        "tracking_reused",
    )
    return flagged.fillna(False).filter(
        "out_of_sequence OR skipped_scan OR tracking_reused"
    )
