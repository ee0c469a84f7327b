from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from martwright.operators import upsert as upserts
from martwright.operators.upsert import KeyedTable, upsert
from martwright.sources.files import SharedPath
from martwright.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_root,
    create_small_df,
)
from tests.support import sorted_rows

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)


def make_failing_df(spark):
    return spark.range(0, 1000, 1, 4).select(
        when(col("id") == 990, raise_error("disk full"))
        .otherwise(col("id"))
        .alias("id")
    )


def test_failed_write_preserves_existing_rows(spark, lake):
    table = lake.table("raw.numbers")
    table.replace(spark.range(3), {"run": 1})
    with pytest.raises(Exception, match="disk full"):
        table.replace(make_failing_df(spark), {"run": 2})
    assert sorted_rows(lake.read("raw.numbers")) == [(0,), (1,), (2,)]
    assert table.tags() == {"run": 1}


def test_failed_verification_prevents_commit(spark, lake):
    table = lake.table("raw.numbers")

    def reject(staged_df):
        assert staged_df.count() == 5 and not table.exists()
        raise ValueError("rejected")

    with pytest.raises(ValueError, match="rejected"):
        table.replace(spark.range(5), verify=reject)
    assert len(table.unused_folders()) == 1
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_allows_schema_change_and_preserves_reader_snapshots(spark, lake):
    table = lake.table("mart.things")
    snapshot_df = table.replace(spark.range(2))
    table.replace(create_small_df(spark, [], "name string"))
    assert table.read().dtypes == [("name", "string")] and table.read().isEmpty()
    assert snapshot_df.count() == 2


def test_concurrent_write_conflict_fails_later_commit(spark, lake):
    def commit_concurrent_write(_):
        lake.table("raw.numbers").replace(spark.range(1))

    with pytest.raises(FileExistsError):
        lake.table("raw.numbers").replace(
            spark.range(9), verify=commit_concurrent_write
        )
    assert lake.read("raw.numbers").count() == 1


def test_replaces_only_specified_partitions(spark, lake):
    schema = "month date, value int"
    table = lake.table("mart.monthly", partition_by="month")
    table.replace(create_small_df(spark, [(JAN, 1), (FEB, 2), (None, 3)], schema))
    january_files = table.read([JAN]).inputFiles()

    table.replace_partitions(create_small_df(spark, [(None, 4)], schema), [FEB, None])

    assert sorted_rows(table.read()) == [(JAN, 1), (None, 4)]
    assert table.read([JAN]).inputFiles() == january_files
    with pytest.raises(ValueError, match="do not fit"):
        table.append(create_small_df(spark, [(JAN, "1")], "month date, value string"))


def test_compaction_preserves_rows_and_tags(spark, lake):
    table = lake.table("raw.log", partition_by="day")
    for batch_id in range(3):
        table.append(
            create_small_df(spark, [(JAN, batch_id)], "day date, value int"),
            {"batch": batch_id},
        )
    lake.table("raw.log").compact()
    assert len(table.read([JAN]).inputFiles()) == 1
    assert sorted_rows(table.read()) == [(JAN, 0), (JAN, 1), (JAN, 2)]
    assert table.tags() == {"batch": 2}
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True] * 3


BATCHES = [
    [(1, 5, "a", 0), (None, 1, "b", 1), (2, None, "c", 0)],
    [(1, 3, "late", 0), (None, 2, "d", 1)],
    [(2, 1, "e", 0), (2, 2, "f", 0), (3, 1, "g", 1)],
]
SCHEMA = "key int, version int, value string, part int"
EXPECTED_LATEST_ROWS = [
    (1, 5, "a", 0),
    (2, 2, "f", 0),
    (3, 1, "g", 1),
    (None, 2, "d", 1),
]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0)])
def test_upsert_keeps_latest_row_regardless_of_batch_order(spark, lake, order):
    table = lake.table("replica.values", partition_by="part")
    for batch_id in order:
        upsert(
            table,
            create_small_df(spark, BATCHES[batch_id], SCHEMA),
            ["key"],
            ["version"],
        )
    assert sorted_rows(table.read()) == EXPECTED_LATEST_ROWS


def test_keyed_table_returns_same_rows_before_and_after_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_FOLD", 3)
    table = KeyedTable(lake, "replica.values", ["key"], ["version"], "part")
    for step, batch_id in enumerate((0, 0, 1, 2, 1)):
        table.upsert(create_small_df(spark, BATCHES[batch_id], SCHEMA), {"step": step})
        assert table.main.exists() == (step >= 2)
        assert table.tags()["step"] == step

    keys_df = create_small_df(spark, [(1, 0), (None, 1)], "key int, part int")
    assert sorted_rows(table.read_keys(keys_df)) == [
        EXPECTED_LATEST_ROWS[0],
        EXPECTED_LATEST_ROWS[3],
    ]
    assert sorted_rows(table.read()) == EXPECTED_LATEST_ROWS
    table.fold()
    assert sorted_rows(table.main.read()) == EXPECTED_LATEST_ROWS
    assert table.recent.read().isEmpty()


def test_materialize_writes_to_checkpoint_root(spark):
    assert all(
        get_checkpoint_root(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(SharedPath(spark, path).exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, lake):
    def write_and_get_codecs():
        return {
            path.split(".")[-2]
            for path in lake.table("t").replace(spark.range(3)).inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codecs() == {"snappy"}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
