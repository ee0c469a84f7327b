"""Verify that results stay correct when running tasks are killed and Spark retries them."""

import random
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark import TaskContext

from martwright.plain_sql import load_sql
from martwright.plans.changes.status_history import orders_status_history
from tests.support import assert_same_rows, run_sql


@contextmanager
def losing_tasks(spark):
    """Kill about a third of task attempts while they run, and yield the list of killed IDs."""
    sc = spark.sparkContext
    rng = random.Random(0)
    stop_event = Event()
    killed_ids = []
    last_id = (
        sc.parallelize([0], 1).map(lambda _: TaskContext.get().taskAttemptId()).first()
    )
    target_ids = [
        tid for tid in range(last_id + 1, last_id + 150) if rng.random() < 1 / 3
    ]

    def kill_tasks():
        jvm_sc = sc._jsc.sc()
        while not stop_event.wait(0.02):
            killed_ids.extend(
                tid for tid in target_ids if jvm_sc.killTaskAttempt(tid, False, "lost")
            )

    kill_thread = Thread(target=kill_tasks)
    kill_thread.start()
    try:
        yield killed_ids
    finally:
        stop_event.set()
        kill_thread.join()


@pytest.mark.parametrize("job", [orders_status_history])
def test_jobs_recover_from_killed_tasks(spark, samples, lake, no_broadcast, job):
    source = samples / "sf0.01"
    with losing_tasks(spark) as killed_ids:
        result_df = job(spark, source, lake.location)
    assert killed_ids
    assert_same_rows(
        result_df.drop("_refreshed_at"), run_sql(source, load_sql(job.__name__))
    )
