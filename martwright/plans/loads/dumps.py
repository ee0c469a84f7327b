"""Load a raw table from a text dump and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from martwright.operators.checks import check_counts, require_passed
from martwright.plans.loads.snapshots import store_snapshot
from martwright.sources.dumps import ORIGINAL_TEXT, count_records, read_dump
from martwright.sources.lake import Lake
from martwright.sources.schemas import ORDERS, TableSpec
from martwright.sources.scratch import materialize
from martwright.sources.tables import count_rows


def ingest_dump(
    spark: SparkSession, source: str, target: str, *, spec: TableSpec = ORDERS
) -> DataFrame:
    """Load the dump at ``source``, and return the stored records with an ``accepted`` flag.

    Records that match the schema overwrite the raw table. Malformed records overwrite
    ``quarantine.<table>``, with their original text and file name. The raw table is committed
    only if the accepted and rejected counts add up to the dump's record count.
    """
    lake = Lake(spark, target)
    source_count = count_records(spark, source, spec)
    is_valid = col(ORIGINAL_TEXT).isNull()
    dump_file = when(~is_valid, col("_metadata.file_name"))
    records = materialize(
        read_dump(spark, source, spec).withColumn("dump_file", dump_file)
    )
    rejected_df = lake.table(f"quarantine.{spec.table}").replace(
        records.filter(~is_valid)
    )

    def union_with_rejected(accepted_df: DataFrame) -> DataFrame:
        flagged_df = rejected_df.select(*spec.columns, lit(False).alias("accepted"))
        return accepted_df.withColumn("accepted", lit(True)).unionByName(flagged_df)

    def verify_row_count(accepted_df: DataFrame) -> None:
        stored_count = count_rows(union_with_rejected(accepted_df))
        require_passed(check_counts(spec.raw_name, source_count, stored_count))

    return union_with_rejected(
        store_snapshot(records.filter(is_valid), spec, lake, verify=verify_row_count)
    )
