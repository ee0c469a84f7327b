"""Catalog views that expose stored tables to SQL without copying data."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

CATALOG_LAYERS = ("raw", "mart")


def define_view(
    spark: SparkSession,
    name: str,
    location: str,
    folders: Sequence[str],
    fields: Sequence[StructField],
) -> None:
    """Create or replace the view ``<layer>.<table>`` over the given folders of a table.

    The table location is stored as the view's comment.
    """
    if folders:
        path_glob = f"{location}/{{{','.join(folders)}}}"
        columns = ", ".join(_quote_identifier(field.name) for field in fields)
        query = f"SELECT {columns} FROM parquet.{_quote_identifier(path_glob)}"
    else:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) {_quote_identifier(f.name)}"
            for f in fields
        )
        query = f"SELECT {', '.join(null_columns)} LIMIT 0"
    comment = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {query}")


def view_points_to(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether ``name`` is a catalog view of the table at ``location``."""
    if name.partition(".")[0] not in CATALOG_LAYERS or not spark.catalog.tableExists(
        name
    ):
        return False
    return spark.catalog.getTable(name).description == location


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
