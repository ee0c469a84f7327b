from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit
from martwright.plans.loads.checksums import verify_load
from martwright.plans.loads.dumps import ingest_dump
from martwright.plans.loads.full_refresh import full_refresh
from martwright.plans.loads.sql_names import register_tables, sql_table_catalog
from martwright.session import small_splits
from martwright.sources.dumps import DUMP_FORMAT
from martwright.sources.schemas import (
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
    USERS,
    WMS_TABLES,
)
from martwright.sources.tables import ParquetExports
from tests.support import assert_same_rows, sorted_rows


class GrowingExports(ParquetExports):
    """Source that simulates an order and a user inserted between the copy and the row count."""

    def row_count(self, spec):
        extra_rows = int(spec in (ORDERS, USERS))
        return (
            super()
            .row_count(spec)
            .withColumn("row_count", col("row_count") + extra_rows)
        )


def test_missing_column_raises(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(AnalysisException, match="user_id"):
        ParquetExports(spark, str(tmp_path)).read(ORDERS)


def test_overlapping_loads_keep_split_size_and_restore_session_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    original_size = spark.conf.get(key)
    first_context = small_splits(spark, 1000)
    first_context.__enter__()
    with small_splits(spark, 2000):
        size_during_overlap = spark.conf.get(key)
        first_context.__exit__(None, None, None)
        assert (size_during_overlap, spark.conf.get(key)) == ("1000", "2000")
    assert spark.conf.get(key) == original_size


def test_dump_round_trips_exactly(spark, awkward, lake, tmp_path):
    orders_df = ParquetExports(spark, awkward).read(ORDERS)
    dump_path = str(tmp_path / "dump")
    export_df = orders_df.withColumn("created_at", col("created_at").cast("string"))
    export_df.repartition(3).write.options(**DUMP_FORMAT).csv(dump_path)
    loaded_df = ingest_dump(spark, dump_path, lake.location)
    assert_same_rows(loaded_df, orders_df.withColumn("accepted", lit(True)))


def test_malformed_records_are_quarantined_with_original_text(spark, lake, tmp_path):
    # Deliberately malformed records: a zero date, a non-numeric amount, and a truncated record.
    malformed = [
        '2,7,paid,1.00,"two\nlines",,,,,0000-00-00 00:00:00',
        "3,7,paid,lots,,,,,,",
        "4,7",
    ]
    valid = '1,7,"",1.50, a ,,,0.1,,2025-03-09 02:30:00.000001'
    (tmp_path / "orders.csv").write_text(
        "\n".join([",".join(ORDERS.columns), valid, *malformed, ""])
    )

    loaded_df = ingest_dump(spark, str(tmp_path / "orders.csv"), lake.location)

    assert sorted_rows(
        loaded_df.select("id", "status", "total_amount", "created_at", "accepted")
    ) == [
        (1, "", Decimal("1.50"), datetime(2025, 3, 9, 2, 30, 0, 1), True),
        (2, "paid", Decimal("1.00"), None, False),
        (3, "paid", None, None, False),
        (4, None, None, None, False),
    ]
    quarantined_df = lake.read("quarantine.orders").select("original_text", "dump_file")
    assert sorted_rows(quarantined_df) == [(text, "orders.csv") for text in malformed]
    assert lake.read("raw.orders").count() == 1


def test_dump_with_mismatched_header_is_rejected(spark, lake, tmp_path):
    (tmp_path / "orders.csv").write_text(
        ",".join(reversed(ORDERS.columns)) + "\n,,,,,,,,,1\n"
    )
    with pytest.raises(Exception, match="orders.csv"):
        ingest_dump(spark, str(tmp_path / "orders.csv"), lake.location)
    assert not lake.table("raw.orders").exists()


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_dump_ingestion_is_lossless(spark, lake, tmp_path, ending):
    # Deliberately malformed records: a decimal comma, a third decimal place, and too many fields.
    malformed = ['4,,,"1,50",,,,,,', "5,,,1.005,,,,,,", "6,,,,,,,,,,,"]
    valid = [
        '1,,,1.500,"a\r\nb",,,,,',
        '2,,,,"c\n"",\r",,,,,"2025-01-02"',
        "3,,,,,,,,,2025-01-02",
    ]
    dump_path = tmp_path / "orders.csv"
    dump_path.write_bytes(
        ending.join([",".join(ORDERS.columns), *malformed, *valid]).encode()
    )

    ingest_dump(spark, str(dump_path), lake.location)

    assert sorted_rows(
        lake.read("raw.orders")["id", "total_amount", "address", "created_at"]
    ) == [
        (1, Decimal("1.50"), "a\r\nb", None),
        (2, None, 'c\n",\r', datetime(2025, 1, 2)),
        (3, None, None, datetime(2025, 1, 2)),
    ]
    assert sorted_rows(lake.read("quarantine.orders").select("original_text")) == list(
        zip(malformed)
    )
