"""Shared helpers for reading, writing and selecting rows from the corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from martwright.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_schema_with_doc_id(docs: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema with the ``doc_id`` of ``docs`` followed by the columns in ``columns_ddl``."""
    doc_id = StructField("doc_id", docs.schema["doc_id"].dataType)
    return StructType([doc_id, *StructType.fromDDL(columns_ddl)])


def store(
    df: DataFrame,
    location: str | None = None,
    partition_by: Sequence[str] = (),
    compression: str = "zstd",
) -> DataFrame:
    """Write a large DataFrame as Parquet to a new location (scratch by default) and read it back.

    Upstream shuffle files are deleted immediately rather than at a later garbage collection, so a
    multi-step job only needs shuffle disk space for one step at a time.
    """
    spark = df.sparkSession
    location = location or new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(
            location, partitionBy=list(partition_by), compression=compression
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location).select(df.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with a non-null surrogate key that only identical rows share.

    The key sorts like ``doc_id``, nulls last. Operator results keyed by it can be joined back with
    ``select_by_row_ids`` even when the original ids are null or duplicated.
    """
    return docs.withColumn("doc_id", _row_id(docs))


def select_by_row_ids(
    docs: DataFrame, row_ids: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Return one document per row of ``row_ids``, whose ``doc_id`` comes from ``with_row_ids``.

    ``order`` lists columns of ``row_ids`` to sort by. Duplicate rows are shuffled only once.
    """
    keyed_docs = docs.select(
        _row_id(docs).alias("doc_id"), struct("*").alias("document")
    )
    matched = keyed_docs.dropDuplicates(["doc_id"]).join(
        row_ids.select("doc_id", *order), "doc_id"
    )
    return (matched.orderBy(*order) if order else matched).select("document.*")


def _row_id(docs: DataFrame) -> Column:
    columns = [col(name) for name in DOCUMENT_COLUMNS if name in docs.columns]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    content_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return struct(
        isnull("doc_id").alias("missing"), "doc_id", content_hash.alias("content")
    )
