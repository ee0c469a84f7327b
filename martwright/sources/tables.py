"""A common interface for reading shop and warehouse tables from any supported source."""

from functools import cached_property
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martwright.sources import schemas
from martwright.sources.database import Database
from martwright.sources.files import SharedPath
from martwright.sources.lake import Lake
from martwright.sources.schemas import TableSpec, conform_to_schema


class Source(Protocol):
    """A storage backend that provides source tables."""

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema, raising an error if a column is missing."""

    def row_count(self, spec: TableSpec) -> DataFrame:
        """Return a single-row DataFrame with a ``row_count`` column."""


type Location = str | PathLike | Source


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with a ``row_count`` column."""
    return df.agg(count("*").alias("row_count"))


class ParquetExports:
    """A folder with one Parquet file or folder per table, such as ``shop_orders.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def has(self, spec: TableSpec) -> bool:
        return SharedPath(self.spark, self._path(spec)).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(
            self.spark.read.parquet(self._path(spec)), spec.columns
        )

    def row_count(self, spec: TableSpec) -> DataFrame:
        return count_rows(self.spark.read.schema(spec.ddl).parquet(self._path(spec)))

    def _path(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}.parquet"


class RawLayer:
    """A source backed by the tables ingested into a lake's raw layer."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def has(self, spec: TableSpec) -> bool:
        return self.lake.table(spec.raw_name).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.lake.read(spec.raw_name), spec.columns)

    def row_count(self, spec: TableSpec) -> DataFrame:
        return count_rows(self.lake.read(spec.raw_name))


def open_source(spark: SparkSession, location: Location) -> Source:
    """Open a source from a JDBC URL, a lake with a raw layer or a folder of Parquet exports."""
    if not isinstance(location, str | PathLike):
        return location
    location = str(location)
    if location.startswith("jdbc:"):
        return Database(spark, location)
    if SharedPath(spark, f"{location}/raw").exists():
        return RawLayer(Lake(spark, location))
    return ParquetExports(spark, location)


def _table(spec: TableSpec) -> cached_property:
    return cached_property(
        lambda self: self.source.read(spec).withColumnRenamed("id", spec.key)
    )


class Tables:
    """Source tables with each ``id`` column renamed to its join key.

    For example, ``orders`` has ``order_id`` and ``users`` has ``user_id``.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.source = open_source(spark, location)

    countries = _table(schemas.COUNTRIES)
    cities = _table(schemas.CITIES)
    users = _table(schemas.USERS)
    products = _table(schemas.PRODUCTS)
    orders = _table(schemas.ORDERS)
    order_items = _table(schemas.ORDER_ITEMS)
    order_changes = _table(schemas.ORDER_CHANGES)
    order_item_changes = _table(schemas.ORDER_ITEM_CHANGES)
    carriers = _table(schemas.CARRIERS)
    warehouses = _table(schemas.WAREHOUSES)
    shipments = _table(schemas.SHIPMENTS)
    inventory = _table(schemas.INVENTORY)
    returns = _table(schemas.RETURNS)
