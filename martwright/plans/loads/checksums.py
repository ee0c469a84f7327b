"""Validate loads with column checksums to detect value differences that row counts miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, xxhash64

from martwright.functions.arithmetic import sum_or_zero
from martwright.operators.checks import require_passed
from martwright.operators.joins import union_all
from martwright.sources.lake import Lake
from martwright.sources.schemas import SHOP_TABLES, WMS_TABLES, TableSpec
from martwright.sources.tables import Location, RawLayer, open_source

SNAPSHOT_TABLES = (*SHOP_TABLES, *WMS_TABLES)


def snapshot_checksums(
    spark: SparkSession,
    source: Location,
    *,
    specs: Sequence[TableSpec] = SNAPSHOT_TABLES,
) -> DataFrame:
    """Compute a checksum for each table column, independent of row order and storage format.

    Each value is hashed with its row ID and the hashes are summed, so the checksum also detects
    duplicate rows and values swapped between rows. Each table is scanned once, and only its
    checksums and ``row_count`` are shuffled.
    """
    reader = open_source(spark, source)

    def compute_table_checksums(spec: TableSpec) -> DataFrame:
        hash_exprs = {
            name: xxhash64("id", name).cast("decimal(38,0)") for name in spec.columns
        }
        checksums = reader.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                sum_or_zero(hash_expr).alias(name)
                for name, hash_expr in hash_exprs.items()
            ),
        )
        return checksums.unpivot(
            ["table_name", "row_count"], list(hash_exprs), "column_name", "checksum"
        )

    return union_all(compute_table_checksums(spec) for spec in specs)


def verify_load(spark: SparkSession, source: Location, target: str) -> DataFrame:
    """Compare raw layer and source checksums, and report every mismatched column.

    The source must be unchanged since the load. Tables missing from the source are skipped.
    """
    reader = open_source(spark, source)
    specs = [spec for spec in SNAPSHOT_TABLES if reader.has(spec)]
    if not specs:
        raise FileNotFoundError("the source has none of the snapshot tables")

    def compute_checksums(location: Location, alias: str) -> DataFrame:
        checksums = snapshot_checksums(spark, location, specs=specs)
        metric_exprs = f"checksum AS {alias}", f"row_count AS {alias}_rows"
        return checksums.selectExpr(
            "table_name || '.' || column_name AS column", *metric_exprs
        )

    actual_checksums = compute_checksums(RawLayer(Lake(spark, target)), "actual")
    report = compute_checksums(reader, "expected").join(actual_checksums, "column")
    report = report.withColumn(
        "passed", expr("expected = actual AND expected_rows = actual_rows")
    )
    return require_passed(
        Lake(spark, target).table("audit.checksum_checks").replace(report)
    )
