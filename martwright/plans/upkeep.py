"""Maintenance jobs for lake tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.lake import Lake
from martwright.sources.scratch import create_small_df


def show_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Return the current snapshot of a lake table, such as ``mart.orders``."""
    return Lake(spark, target).read(table)


def compact_table(spark: SparkSession, target: str, table: str) -> None:
    """Compact a table into larger files. Stop any stream that appends to it first."""
    Lake(spark, target).table(table).compact()


def unused_folders(spark: SparkSession, target: str, table: str) -> DataFrame:
    """List folders that the current table version does not reference, for retention cleanup."""
    folders = Lake(spark, target).table(table).unused_folders()
    return create_small_df(spark, [(folder,) for folder in folders], "folder string")
