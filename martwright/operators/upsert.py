"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from martwright.operators.joins import null_safe_join, union_all
from martwright.sources.lake import Lake, PartitionValue, StoredTable
from martwright.sources.scratch import materialize

# Number of batches a keyed table accumulates before compacting them into its main table.
BATCHES_PER_FOLD = 30


def newest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*version)).alias("_winner")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_winner.*")
        .select(*rows.columns)
    )


def hash_bucket(keys: Sequence[str], num_buckets: int = 16) -> Column:
    """Return a hash partition number, for tables whose keys have no useful ordering."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def get_partition_values(rows: DataFrame, partition_by: str) -> list[PartitionValue]:
    """Collect the distinct partition values in ``rows``, one per partition directory."""
    return [value for (value,) in rows.select(partition_by).distinct().collect()]


def upsert(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> None:
    """Atomically merge ``rows`` into a table, rewriting only the affected partitions.

    A key must always map to the same partition. A row only replaces one with a lower ``version``,
    so late, duplicate and out-of-order batches are safe.
    """
    range_columns = [table.partition_by, *keys]
    if not table.exists():
        table.replace(newest(rows, keys, version).repartitionByRange(*range_columns))
        return
    rows = materialize(rows)
    affected_partitions = get_partition_values(rows, table.partition_by)
    unchanged, merged = _merge_by_key(
        table.read(affected_partitions), rows, keys, version
    )
    table.replace_partitions(
        union_all([unchanged, merged.repartitionByRange(*range_columns)]),
        affected_partitions,
    )


def _merge_by_key(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows with no match in ``rows``, and the latest row per incoming key.

    The unmatched rows are not shuffled as long as the incoming keys are small enough to broadcast.
    """
    unchanged = null_safe_join(existing, rows.select(*keys), keys, "left_anti")
    matched = null_safe_join(existing, rows.select(*keys), keys, "left_semi")
    return unchanged, newest(union_all([rows, matched]), keys, version)


class KeyedTable:
    """A merge-on-read table of the latest row per key, to avoid rewriting files on every batch.

    Batches are appended to ``<name>_recent``, so write cost depends only on batch size. ``read``
    merges them with ``<name>_folded``, into which they are periodically compacted. Conflicts are
    always resolved by the ``version`` columns, so every step is idempotent.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Sequence[str],
        version: Sequence[str],
        partition_by: str,
    ):
        self.main = lake.table(f"{name}_folded", partition_by)
        self.recent = lake.table(f"{name}_recent")
        self.keys = keys
        self.version = version

    def tags(self) -> dict:
        return self.recent.tags()

    def upsert(self, rows: DataFrame, tags: dict | None = None) -> None:
        """Atomically insert or update ``rows``."""
        pending_batches = self._unfolded() + 1
        self.recent.append(rows, {**(tags or {}), "unfolded": pending_batches})
        if pending_batches >= BATCHES_PER_FOLD:
            self.fold()

    def fold(self) -> None:
        """Compact recent batches into the main table. Readers see the same rows throughout."""
        if self._unfolded():
            recent = self.recent.read()
            upsert(self.main, recent, self.keys, self.version)
            self.recent.replace(
                recent.filter(lit(False)), {**self.tags(), "unfolded": 0}
            )

    def read(self) -> DataFrame:
        """Return the latest row for every key."""
        if not self._unfolded():
            return self.main.read()
        recent = self.recent.read()
        if not self.main.exists():
            return newest(recent, self.keys, self.version)
        return union_all(
            _merge_by_key(self.main.read(), recent, self.keys, self.version)
        )

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Return the latest row per key in ``wanted``, which must include the partition column."""
        dfs = [self.recent.read()] if self._unfolded() else []
        if self.main.exists():
            dfs.append(
                self.main.read(get_partition_values(wanted, self.main.partition_by))
            )
        matched = null_safe_join(
            union_all(dfs), wanted.select(*self.keys), self.keys, "left_semi"
        )
        return newest(matched, self.keys, self.version)

    def _unfolded(self) -> int:
        return self.tags().get("unfolded", 0)
