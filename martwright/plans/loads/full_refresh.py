"""Run the shop load, WMS load and mart refresh as a single resumable pipeline."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.operators.checks import require_passed
from martwright.operators.joins import union_all
from martwright.plans.loads.snapshots import load_report, reconcile_load, store_snapshot
from martwright.plans.marts.refresh import mart_builders, validate_marts
from martwright.session import run_concurrently
from martwright.sources.lake import Lake, StoredTable
from martwright.sources.schemas import SHOP_TABLES, WMS_TABLES, TableSpec
from martwright.sources.scratch import create_small_df
from martwright.sources.tables import (
    Location,
    RawLayer,
    Source,
    Tables,
    count_rows,
    open_source,
)


def full_refresh(
    spark: SparkSession,
    source: Location,
    target: str,
    run_id: str,
    wms_source: Location | None = None,
    *,
    before_table: Callable[[str], None] = lambda name: None,
) -> DataFrame:
    """Load all raw tables, build the marts, and return a summary of the stored tables.

    Call again with the same ``run_id`` to resume. Each table is committed atomically with its run
    ID and attempt number, so completed tables are skipped and the metadata stays consistent with
    the data. A new ``run_id`` starts over.

    The marts are built only if the shop's row counts reconcile. Other failed checks are recorded
    in the ``audit`` tables and do not stop the run. ``wms_source`` is the location of the WMS
    tables and defaults to ``source``. The ``before_table`` callback receives each table's name
    before the write and can abort the run by raising an exception.
    """
    lake = Lake(spark, target)
    started_at = datetime.now(UTC)
    attempt = _RefreshAttempt(
        lake, run_id, _record_attempt(lake, run_id, started_at), before_table
    )
    loads = [
        (open_source(spark, source), SHOP_TABLES),
        (open_source(spark, wms_source or source), WMS_TABLES),
    ]
    shop_report, _ = run_concurrently(spark, lambda load: attempt.load(*load), loads)
    require_passed(shop_report)

    raw_tables = Tables(spark, RawLayer(lake))
    builders = mart_builders(raw_tables, started_at)
    run_concurrently(spark, lambda name: attempt.build(name, builders[name]), builders)
    validate_marts(raw_tables, lake)

    raw_names = [spec.raw_name for spec in (*SHOP_TABLES, *WMS_TABLES)]
    return union_all(_describe(lake, name) for name in [*raw_names, *builders])


@dataclass(frozen=True)
class _RefreshAttempt:
    lake: Lake
    run_id: str
    number: int
    before_table: Callable[[str], None]

    @property
    def tags(self) -> dict:
        return {"run_id": self.run_id, "attempt": self.number}

    def is_done(self, table: StoredTable) -> bool:
        return table.tags().get("run_id") == self.run_id

    def load(self, source: Source, specs: Sequence[TableSpec]) -> DataFrame:
        """Load this run's pending or mismatched tables and return the row count report."""

        def load_table(spec: TableSpec) -> None:
            self.before_table(spec.raw_name)
            store_snapshot(source.read(spec), spec, self.lake, self.tags)

        report = load_report(self.lake, specs)
        previous_checks = report.read().collect() if self.is_done(report) else []
        mismatched_tables = {
            check.table_name for check in previous_checks if not check.passed
        }
        pending_specs = [
            spec
            for spec in specs
            if spec.raw_name in mismatched_tables
            or not self.is_done(self.lake.table(spec.raw_name))
        ]
        # Reuse counts that already reconciled, since a live source may have changed.
        if previous_checks and not pending_specs:
            return report.read()
        run_concurrently(self.lake.spark, load_table, pending_specs)
        return report.replace(reconcile_load(source, self.lake, specs), self.tags)

    def build(self, table_name: str, builder: Callable[[], DataFrame]) -> None:
        table = self.lake.table(table_name)
        if not self.is_done(table):
            self.before_table(table_name)
            table.replace(builder(), self.tags)


def _record_attempt(lake: Lake, run_id: str, started_at: datetime) -> int:
    """Log an attempt in ``audit.refresh_attempts`` and return its number within the run."""
    audit_log = lake.table("audit.refresh_attempts")
    attempt_number = 1 + (
        audit_log.read().filter(col("run_id") == run_id).count()
        if audit_log.exists()
        else 0
    )
    schema = "run_id string, attempt int, started_at timestamp"
    audit_log.append(
        create_small_df(lake.spark, [(run_id, attempt_number, started_at)], schema)
    )
    return attempt_number


def _describe(lake: Lake, table_name: str) -> DataFrame:
    table = lake.table(table_name)
    return count_rows(table.read()).select(
        lit(table_name).alias("table_name"),
        "row_count",
        lit(table.tags()["attempt"]).alias("written_in_attempt"),
    )
