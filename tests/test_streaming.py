"""Check that streaming results match batch results regardless of arrival order or failures."""

import random
import re
from datetime import datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.operators import joins, upsert
from martwright.sources.lake import StoredTable
from martwright.streaming import landing
from martwright.streaming.matching import overdue_orders, start_unshipped_orders
from tests.support import (
    SPECS,
    make_arrow_table,
    plans_written_to,
    read_export,
    session_settings,
)

NUM_FEED_BATCHES = 3


@pytest.fixture(autouse=True)
def stream_settings(spark, monkeypatch):
    monkeypatch.setattr(upsert, "BATCHES_PER_FOLD", 2)
    start_with_fixed_clock = partial(start_unshipped_orders, clock=datetime(2026, 1, 1))
    monkeypatch.setattr(landing, "start_unshipped_orders", start_with_fixed_clock)
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield


def write_feed_batch(landing_dir, source, tables, batch_index):
    for table in tables:
        rows = read_export(source, table)
        random.Random(table).shuffle(rows)
        feed_dir = landing_dir / SPECS[table].name
        feed_dir.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a running stream never reads a partially written file.
        pq.write_table(
            make_arrow_table(SPECS[table], rows[batch_index::NUM_FEED_BATCHES]),
            feed_dir / ".arriving",
        )
        (feed_dir / ".arriving").rename(feed_dir / f"{batch_index}.parquet")


def run_with_crashes_after_commit(run_stream) -> int:
    """Crash and restart a stream after its first commit to each table; return the crash count."""
    original_commit = StoredTable._commit
    committed_locations = set()

    def commit_then_fail_once(table, *args):
        original_commit(table, *args)
        if table.location not in committed_locations:
            committed_locations.add(table.location)
            raise ConnectionError("the machine was lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_then_fail_once)
        for crash_count in count():
            try:
                run_stream()
                return crash_count
            except StreamingQueryException as error:
                assert "the machine was lost" in str(error)


def test_overdue_order_is_reported_when_feed_is_idle(spark, exports, lake, tmp_path):
    source = exports(orders=[{"status": "paid", "created_at": "2025-12-31"}])
    write_feed_batch(tmp_path / "landing", source, ["orders", "shipments"], 0)
    landing.follow(
        spark, "unshipped_orders", str(tmp_path / "landing"), lake.location, source
    )
    assert lake.read("alerts.unshipped_orders").isEmpty()
    assert overdue_orders(spark, lake.location).count() == 1


def test_unshipped_orders_partition_count_scales_with_row_count(
    spark, exports, lake, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    batch_size = spark.sparkContext.defaultParallelism + 3
    order_ids = range(1, NUM_FEED_BATCHES * batch_size + 1)
    source = exports(
        orders=[{"status": "paid", "created_at": "2025-01-01"} for _ in order_ids],
        shipments=[
            {"order_id": order_id, "shipped_at": "2025-02-01"} for order_id in order_ids
        ],
    )
    write_feed_batch(tmp_path / "landing", source, ["orders", "shipments"], 0)
    with plans_written_to("state.unshipped_waiting") as plans:
        landing.follow(
            spark, "unshipped_orders", str(tmp_path / "landing"), lake.location, source
        )
    assert set(re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", *plans)) == {
        str(batch_size)
    }
    assert lake.read("alerts.unshipped_orders").count() == batch_size
