"""Helpers for building small test inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martwright.sources.lake import StoredTable
from martwright.sources.schemas import (
    ORDER_CHANGES,
    ORDER_ITEM_CHANGES,
    SHOP_TABLES,
    WMS_TABLES,
    TableSpec,
)

FEEDS = (ORDER_CHANGES, ORDER_ITEM_CHANGES)
SPECS = {spec.table: spec for spec in (*SHOP_TABLES, *FEEDS, *WMS_TABLES)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(10,3)": pa.decimal128(10, 3),
}


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`.

    Missing columns default to null, except `id`, which defaults to the 1-based row number.
    Timestamps and decimals may be passed as strings.
    """

    def cast_value(value, dtype: str):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and dtype == "timestamp_ntz":
            return datetime.fromisoformat(value)
        return value

    assert all(set(row) <= set(spec.columns) for row in rows)
    rows = [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return pa.table(
        {
            name: pa.array(
                [cast_value(row.get(name), dtype) for row in rows], ARROW_TYPES[dtype]
            )
            for name, dtype in spec.columns.items()
        }
    )


def write_exports(export_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(SPECS)
    for table_name, spec in SPECS.items():
        pq.write_table(
            make_arrow_table(spec, tables.get(table_name, [])),
            export_dir / f"{spec.name}.parquet",
        )
    return str(export_dir)


def read_export(export_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{SPECS[table_name].name}.parquet").to_pylist()


def run_sql(export_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each export registered as a view."""
    with duckdb.connect() as conn:
        for spec in SPECS.values():
            conn.read_parquet(f"{export_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(conn.sql(statement))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, using floating-point columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a small tolerance; all others must be equal.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-8) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 12742 * math.asin(
        min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def plans_written_to(name: str):
    """Capture the physical plan of every write to the named `StoredTable`."""
    plans, original_write = [], StoredTable._write

    def explain_and_write(table, df):
        if table.name == name:
            with redirect_stdout(io.StringIO()) as buffer:
                df.explain("formatted")
            plans.append(buffer.getvalue())
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", explain_and_write)
        yield plans
