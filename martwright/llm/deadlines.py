"""Earliest-deadline-first scheduling of single-slot jobs, using the DataFrame API.

Assigning each slot to the highest-priority released job is equivalent to assigning each job, in
priority order, to the first free slot at or after its release time. The slots that a set of jobs
occupies do not depend on job order, so they can be derived from running counts of releases and
slots. Occupied slots are recursively partitioned into narrower priority bands, until each band is
small enough to schedule job by job. The result is identical to filling the slots sequentially.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from martwright.functions.arithmetic import coalesce_zero
from martwright.llm.expressions import floor_div, let
from martwright.operators.ordered import SLICE_COL, with_running_sums, with_range_bucket
from martwright.sources.scratch import materialize

BANDS_PER_SPLIT = 16
# Jobs sort before the slot in which they are released.
_EVENT_SORT_KEYS = ("time", "is_slot", "rank")


def schedule_earliest_deadline_first(
    jobs: DataFrame, ties: Sequence[str], band_jobs: int = 1024
) -> DataFrame:
    """Add a ``slot`` column, assigning each slot to the released job with the earliest deadline.

    ``release`` and ``deadline`` must be non-null integers. ``ties`` lists the tie-breaker columns
    for equal deadlines. A slot with no pending job stays empty. ``band_jobs`` is the number of jobs
    scheduled in one unit of work, and does not affect the result.
    """
    if band_jobs < 1:
        raise ValueError("a band must hold at least one job")
    sort_keys = ["deadline", *ties]
    rank = col("rank")
    ranked = with_running_sums(
        with_range_bucket(jobs, [], sort_keys), [], sort_keys, rank=lit(1)
    )
    ranked = materialize(ranked.drop(SLICE_COL).withColumn("rank", rank - 1))

    width, num_jobs = band_jobs, ranked.count()
    while width < num_jobs:
        width *= BANDS_PER_SPLIT
    events = _build_release_and_slot_events(ranked)
    if width > band_jobs:
        events = with_range_bucket(events, [], _EVENT_SORT_KEYS)
    while width > band_jobs:
        events = materialize(_split_bands(events, width))
        width //= BANDS_PER_SPLIT
    return ranked.join(_assign_slots_in_bands(events, width), "rank").drop("rank")


def _build_release_and_slot_events(ranked: DataFrame) -> DataFrame:
    """Return one row per job and per occupied slot. A slot's ``rank`` is its band's first rank."""
    releases = ranked.select(
        col("release").alias("time"), lit(False).alias("is_slot"), "rank"
    )
    bucketed = with_range_bucket(releases, [], _EVENT_SORT_KEYS)
    queued = _with_running_balances(bucketed, [], [lit(-1)], base=col("time"))
    slot_time = greatest("time", col("peak_0") - col("balance_0"))
    return releases.union(queued.select(slot_time, lit(True), lit(0)))


def _split_bands(events: DataFrame, width: int) -> DataFrame:
    """Distribute the slots of each band of ``width`` ranks among its sub-bands.

    A slot moves past a sub-band boundary if no job ranked before that boundary is pending. This is
    the case when the running count of slots minus those jobs reaches a new maximum.
    """
    rank = col("rank")
    is_slot = col("is_slot")
    sub_width = width // BANDS_PER_SPLIT
    bounds = range(sub_width, width, sub_width)
    deltas = [
        when(is_slot, 1).when(rank % width < bound, -1).otherwise(0) for bound in bounds
    ]
    banded = events.withColumn("band", floor_div(rank, width))
    sub_band_index = sum(
        (is_slot & (col(f"balance_{n}") > greatest(f"peak_{n}", lit(0)))).cast("bigint")
        for n in range(len(bounds))
    )
    return _with_running_balances(banded, ["band"], deltas, base=lit(0)).select(
        "time", "is_slot", (rank + sub_band_index * sub_width).alias("rank"), SLICE_COL
    )


def _assign_slots_in_bands(events: DataFrame, width: int) -> DataFrame:
    """Return each job's ``rank`` and ``slot``, its band's first free slot at or after release."""

    def schedule_job(state: Column, job: Column) -> Column:
        def assign_slot(slot: Column) -> Column:
            placed = array_append(
                state.placed, struct(job.rank, slot).cast(placement_type)
            )
            return struct(
                array_remove(state.free, slot).alias("free"), placed.alias("placed")
            )

        return let(F.filter(state.free, lambda slot: slot >= job.time)[0], assign_slot)

    placement_type = "struct<rank bigint, slot bigint>"
    is_slot = col("is_slot")
    bands = events.groupBy(floor_div(col("rank"), width)).agg(
        sort_array(collect_list(when(~is_slot, struct("rank", "time")))).alias("jobs"),
        sort_array(collect_list(when(is_slot, col("time")))).alias("free"),
    )
    initial_state = struct("free", array()).cast(
        f"struct<free array<bigint>, placed array<{placement_type}>>"
    )
    return bands.select(inline(aggregate("jobs", initial_state, schedule_job).placed))


def _with_running_balances(
    bucketed: DataFrame,
    group_keys: Sequence[str],
    deltas: Sequence[Column],
    base: Column,
) -> DataFrame:
    """Add ``balance_n``, the inclusive running sum of the n-th delta within each group.

    Also add ``peak_n``, the maximum ``base + balance_n`` over preceding events, or null if none.
    """

    def columns(prefix: str, build_expr: Callable[[int], Column]) -> dict[str, Column]:
        return {f"{prefix}_{n}": build_expr(n) for n in range(len(deltas))}

    start = Window.unboundedPreceding
    bucket_window = Window.partitionBy(*group_keys, SLICE_COL).orderBy(
        *_EVENT_SORT_KEYS
    )
    running = bucket_window.rowsBetween(start, 0)
    preceding = bucket_window.rowsBetween(start, -1)
    prior_buckets = (
        Window.partitionBy(*group_keys).orderBy(SLICE_COL).rowsBetween(start, -1)
    )

    local_sums = bucketed.withColumns(
        columns("balance", lambda n: F.sum(deltas[n]).over(running))
    )
    local_peaks = columns("top", lambda n: F.max(base + col(f"balance_{n}")))
    sums = columns("sum", lambda n: F.sum(deltas[n]))
    offsets = columns(
        "carried", lambda n: coalesce_zero(F.sum(f"sum_{n}").over(prior_buckets))
    )
    prior_peaks = columns(
        "high",
        lambda n: F.max(col(f"top_{n}") + col(f"carried_{n}")).over(prior_buckets),
    )
    bucket_offsets = (
        local_sums.groupBy(*group_keys, SLICE_COL)
        .agg(*[expr.alias(name) for name, expr in (local_peaks | sums).items()])
        .withColumns(offsets)
        .withColumns(prior_peaks)
        .drop(*local_peaks, *sums)
    )
    balances = columns("balance", lambda n: col(f"balance_{n}") + col(f"carried_{n}"))
    peaks = columns(
        "peak", lambda n: greatest(col(f"top_{n}") + col(f"carried_{n}"), f"high_{n}")
    )
    return (
        local_sums.withColumns(
            {name: expr.over(preceding) for name, expr in local_peaks.items()}
        )
        .join(bucket_offsets, [*group_keys, SLICE_COL])
        .withColumns(balances | peaks)
        .drop(*local_peaks, *offsets, *prior_peaks)
    )
