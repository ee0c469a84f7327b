"""Tests for JDBC reads and writes, using an in-memory Derby database that needs no server."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from martwright.plans.marts.rfm import RFM_COLUMNS
from martwright.sources.database import Database
from martwright.sources.schemas import ORDER_ITEMS, ORDERS, WMS_TABLES
from tests.support import session_settings, sorted_rows

DERBY_TYPES = {"string": "CLOB", "timestamp_ntz": "TIMESTAMP"}
MART_COLUMNS = {**RFM_COLUMNS, "segment": "VARCHAR(40)", "_refreshed_at": "TIMESTAMP"}


@pytest.fixture
def database(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")


def create_table(database, table_name, columns, *statements):
    column_defs = [
        f'"{column.upper()}" {DERBY_TYPES.get(dtype, dtype)}'
        for column, dtype in columns.items()
    ]
    with database.transaction() as transaction:
        for statement in (
            f"CREATE TABLE {table_name} ({', '.join(column_defs)})",
            *statements,
        ):
            transaction.execute(statement)


def numbers(database, statement):
    with database.transaction() as transaction:
        return transaction.numbers(statement)


def test_read_table_balances_skewed_ids_across_partitions(database):
    ids = [-(2**63), *range(800), 2**40, 2**63 - 1]
    values = ", ".join(f"({key})" for key in ids)
    create_table(
        database, "spread", {"id": "bigint"}, f"INSERT INTO spread VALUES {values}"
    )
    df = database.read_table("spread", "id", {"id": "bigint"})
    partition_sizes = [
        count for _, count in sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert sorted_rows(df) == [(key,) for key in ids]
    assert len(partition_sizes) == database.connections and max(
        partition_sizes
    ) <= 1.5 * len(ids) / len(partition_sizes)


def test_task_retry_does_not_publish_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    written_tables = []

    def duplicate_first_write(writer, url, table, mode, options):
        original_jdbc(writer, url, table, mode, options)
        if not written_tables:
            original_jdbc(writer, url, table, "append", options)
        written_tables.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    create_table(database, "numbers", {"id": "bigint"})
    database.replace_rows("numbers", spark.range(5), verify=lambda transaction: None)
    assert numbers(database, "SELECT COUNT(*) FROM numbers") == [5]


def test_cursor_fetch_is_enabled_only_for_mysql(spark):
    assert (
        Database(spark, "jdbc:mysql://shop.example/shop").options["useCursorFetch"]
        == "true"
    )
    assert (
        "useCursorFetch"
        not in Database(spark, "jdbc:postgresql://wms.example/wms").options
    )
