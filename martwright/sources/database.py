"""JDBC access to relational databases, as sources and as reporting targets."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from martwright.sources.schemas import TableSpec, conform_to_schema

STAGING_ATTEMPTS = 3


class Transaction:
    """A JDBC transaction that runs SQL in the database without moving rows through Spark."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def numbers(self, sql: str) -> list[Decimal]:
        """Run an aggregate query and return its single row, replacing nulls with 0."""
        result_set = self._statement.executeQuery(sql)
        result_set.next()
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        return [Decimal(result_set.getString(i) or 0) for i in column_indexes]

    def column_names(self, table: str) -> list[str]:
        """Return a table's lowercased column names in schema order."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        return [
            metadata.getColumnName(i).lower()
            for i in range(1, metadata.getColumnCount() + 1)
        ]

    def stored_name(self, identifier: str) -> str:
        """Normalize an unquoted identifier to the case used in the database catalog."""
        metadata = self._connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            return identifier.upper()
        return (
            identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier
        )

    def quoted(self, identifier: str) -> str:
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{identifier}{quote}"

    def has_table(self, table: str) -> bool:
        schema, _, table_name = self.stored_name(table).rpartition(".")
        connection = self._connection
        result_set = connection.getMetaData().getTables(
            connection.getCatalog(), schema or connection.getSchema(), table_name, None
        )
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table_name:
                return True
        return False


class _IdRange(NamedTuple):
    rows: int
    first: int
    last: int


class Database:
    """A database accessed through a JDBC URL. The JDBC driver must be on Spark's classpath.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` limits
    the concurrent connections per table, unless the ``numPartitions`` option overrides it.
    ``tables`` maps source table names, such as ``orders``, to database table names that differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.connections = int((options or {}).get("numPartitions", connections))
        self.tables = dict(tables or {})
        self.product = url.split(":")[1]
        self.options = {
            # Without this, the MySQL driver ignores the fetch size and buffers the full result set.
            **({"useCursorFetch": "true"} if self.product == "mysql" else {}),
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction on a new connection; commit on success and roll back on error."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(self.options)
        jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def has(self, spec: TableSpec) -> bool:
        with self.transaction() as transaction:
            return transaction.has_table(self._table(spec))

    def row_count(self, spec: TableSpec) -> DataFrame:
        """Return the table's row count, pushing the count down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {self._table(spec)}"
        return conform_to_schema(
            self._reader().option("query", query).load(), {"row_count": "bigint"}
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.read_table(self._table(spec), "id", spec.columns)

    def read_table(self, table: str, key: str, columns: dict[str, str]) -> DataFrame:
        """Read the declared columns in parallel, range-partitioned by integer column ``key``."""
        predicates = self.key_ranges(table, key)
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.options
        )
        return conform_to_schema(df, columns)

    def key_ranges(self, table: str, key: str) -> list[str]:
        """Build predicates that split a table into at most ``connections`` balanced partitions.

        A fixed stride between the minimum and maximum key causes heavy skew when keys have large
        gaps, so ranges with too many rows are bisected recursively. The first and last ranges are
        unbounded, so every row matches exactly one predicate, even if it is inserted later.
        """
        with self.transaction() as transaction:

            def get_range_stats(predicate: str) -> _IdRange:
                sql = f"SELECT COUNT({key}), MIN({key}), MAX({key}) FROM {table} WHERE {predicate}"
                return _IdRange(*map(int, transaction.numbers(sql)))

            def bisect_range(id_range: _IdRange, max_rows: float) -> list[_IdRange]:
                if id_range.rows <= max_rows or id_range.first == id_range.last:
                    return [id_range] if id_range.rows else []
                midpoint = (id_range.first + id_range.last) // 2
                lower = get_range_stats(
                    f"{key} BETWEEN {id_range.first} AND {midpoint}"
                )
                upper = get_range_stats(
                    f"{key} BETWEEN {midpoint + 1} AND {id_range.last}"
                )
                return bisect_range(lower, max_rows) + bisect_range(upper, max_rows)

            full_range = get_range_stats("1 = 1")
            id_ranges = bisect_range(
                full_range, full_range.rows / (2 * self.connections)
            )

        lower_bounds, cumulative_rows = {}, 0
        total_rows = sum(id_range.rows for id_range in id_ranges)
        for id_range in id_ranges:
            lower_bounds.setdefault(
                cumulative_rows * self.connections // total_rows, id_range.first
            )
            cumulative_rows += id_range.rows
        bounds = list(lower_bounds.values())[1:]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def replace_rows(
        self, table: str, df: DataFrame, verify: Callable[[Transaction], None]
    ) -> None:
        """Replace all rows of an existing table, preserving its definition, grants and indexes.

        Executors commit each partition separately, so they write to a temporary staging table.
        A single transaction then replaces the target rows, and rolls back if ``verify`` raises.
        ``df`` is evaluated more than once, so it should be materialized first.
        """
        staging_table = f"{table}_{uuid4().hex[:12]}"
        with self.transaction() as transaction:
            staging_df = df.toDF(*map(transaction.stored_name, df.columns))
            columns = ", ".join(map(transaction.quoted, staging_df.columns))
            transaction.execute(
                self._copy_definition(transaction, table, staging_table, staging_df)
            )
        with self._staged(staging_df, staging_table) as transaction:
            transaction.execute(f"DELETE FROM {table}")
            transaction.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            verify(transaction)

    def recreate(
        self, table: str, df: DataFrame, verify: Callable[[Transaction, str], None]
    ) -> None:
        """Create or replace a table with the schema and rows of ``df``.

        ``verify`` is called with the staging table name before that table replaces the target.
        """
        staging_table = f"{table}_{uuid4().hex[:12]}"
        unqualified_name = table.rpartition(".")[2]
        with self.transaction() as transaction:
            staging_df = df.toDF(*map(transaction.stored_name, df.columns))
        staging_df.limit(0).write.jdbc(self.url, staging_table, "error", self.options)
        with self._staged(staging_df, staging_table) as transaction:
            verify(transaction, staging_table)
            if self.product == "mysql":
                # MySQL implicitly commits each DDL statement, but a multi-table rename is atomic.
                transaction.execute(
                    f"CREATE TABLE IF NOT EXISTS {table} LIKE {staging_table}"
                )
                transaction.execute(
                    f"RENAME TABLE {table} TO {staging_table}_old, {staging_table} TO {table}"
                )
                transaction.execute(f"DROP TABLE {staging_table}_old")
                return
            if transaction.has_table(table):
                transaction.execute(f"DROP TABLE {table}")
            if self.product == "derby":
                transaction.execute(
                    f"RENAME TABLE {staging_table} TO {unqualified_name}"
                )
            else:
                transaction.execute(
                    f"ALTER TABLE {staging_table} RENAME TO {unqualified_name}"
                )

    def _copy_definition(
        self, transaction: Transaction, table: str, staging_table: str, df: DataFrame
    ) -> str:
        """Build the DDL for an empty staging table with the target table's column types."""
        columns = []
        for name, data_type in df.dtypes:
            column = transaction.quoted(name)
            # Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
            needs_clob = self.product == "derby" and data_type == "string"
            columns.append(
                f"CAST({column} AS CLOB) AS {column}" if needs_clob else column
            )
        no_data_clause = "WHERE 1 = 0" if self.product == "mysql" else "WITH NO DATA"
        return f"CREATE TABLE {staging_table} AS SELECT {', '.join(columns)} FROM {table} {no_data_clause}"

    @contextmanager
    def _staged(self, df: DataFrame, staging_table: str) -> Iterator[Transaction]:
        """Load a staging table, yield a transaction, then drop the table if it still exists."""
        try:
            self._stage(df, staging_table)
            with self.transaction() as transaction:
                yield transaction
        finally:
            with self.transaction() as transaction:
                if transaction.has_table(staging_table):
                    transaction.execute(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Load a staging table, retrying on a row count mismatch.

        A task that is lost after committing gets rerun by Spark and writes duplicate rows.
        """
        options = {**self.options, "numPartitions": str(self.connections)}
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            df.write.jdbc(self.url, staging_table, "append", options)
            with self.transaction() as transaction:
                if transaction.numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                    expected_count
                ]:
                    return
                transaction.execute(f"DELETE FROM {staging_table}")
        raise ConnectionError(
            f"could not write exactly {expected_count} rows to {staging_table}"
        )

    def _table(self, spec: TableSpec) -> str:
        return self.tables.get(spec.table, spec.table)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.options)
