"""Joins that handle key skew and inputs too large to broadcast."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

# A key is hot if it has at least 1/500 of the rows, so there are at most 500 hot keys. Adaptive
# query execution handles any milder skew.
MAX_HOT_KEYS = 500
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 5
SALTS_PER_TASK = 4
ROWS_PER_TASK = 500_000
# Hot dimension rows target this fraction of the broadcast threshold, as their size is an estimate.
BROADCAST_FILL_RATIO = 0.7
SAMPLES_PER_BROADCAST_KEY = 8

type Completion = Callable[[DataFrame], DataFrame]


def _to_column_names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _broadcastable_fraction(rows: DataFrame) -> float:
    """Estimate from plan statistics the fraction of ``rows`` that fits the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return 1 if size_bytes <= threshold else max(threshold, 0) / max(size_bytes, 1)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` is within the broadcast threshold."""
    return _broadcastable_fraction(rows) == 1


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most about ``ROWS_PER_TASK`` rows each.

    Adaptive query execution sizes partitions by compressed bytes, which can put many millions of
    narrow rows in one task.
    """
    min_partitions = math.ceil(sum(df.count() for df in dfs) / ROWS_PER_TASK)
    return max(min_partitions, dfs[0].sparkSession.sparkContext.defaultParallelism)


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key, including null, that has a large share of the rows.

    Hot keys are estimated from a sample of the key columns. The estimate affects only how rows are
    partitioned, never the query result.
    """
    sampled_keys = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*keys).alias("key"))
    )
    counts = sampled_keys.rollup("key").count().filter(col("count") >= MIN_SAMPLE_HITS)
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    sample_size = top_counts.pop(None, 0)
    return [
        key for key, count in top_counts.items() if count * MAX_HOT_KEYS >= sample_size
    ]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise, fact rows with hot keys are salted
    on ``spread_by``, columns that distinguish rows within a key, and only the dimension rows for
    those keys are replicated. The salt is a hash, so partitioning is deterministic across retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same key distribution as ``probe``. ``tasks`` sets
    the minimum parallelism of a non-broadcast join.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, keys, how)

    join_keys = _to_column_names(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    hot_key_hashes = find_hot_key_hashes(facts if probe is None else probe, join_keys)
    if not hot_key_hashes:
        return shuffle_join(facts, dimension, join_keys)

    # Hashes depend on the data type, so cast the keys to make both sides agree on which are hot.
    key_hash = xxhash64(
        *[col(key).try_cast(facts.schema[key].dataType) for key in join_keys]
    )
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    salts_per_key = when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(*_to_column_names(spread_by)), salts_per_key)
    )
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return shuffle_join(salted_facts, replicated_dimension, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def get_hot_dimension_rows(
    dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame | None:
    """Return all ``dimension`` rows for the most frequent fact keys, up to the broadcast threshold.

    Returns None if no key fits. Keys are ranked on a sample whose size scales with the threshold
    rather than with ``facts``. The selection is materialized so every consumer sees the same rows.
    """
    hot_rows = dimension
    broadcast_fraction = _broadcastable_fraction(dimension)
    max_keys = dimension.count() if broadcast_fraction else 0
    while broadcast_fraction < 1:
        max_keys = int(max_keys * broadcast_fraction * BROADCAST_FILL_RATIO)
        if not max_keys:
            return None
        sample_fraction = min(
            1.0, SAMPLES_PER_BROADCAST_KEY * max_keys / max(facts.count(), 1)
        )
        key_counts = (
            facts.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
        )
        top_keys = key_counts.orderBy(desc("count"), key).limit(max_keys).select(key)
        hot_rows = materialize(dimension.join(broadcast(top_keys), key, "left_semi"))
        broadcast_fraction = _broadcastable_fraction(hot_rows)
    return hot_rows


def join_dimension_deferred(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    probe: DataFrame | None = None,
) -> tuple[DataFrame, Completion]:
    """Split an ``inner`` or ``left`` ``join_dimension`` into two steps.

    Returns a partial result and a function that completes the join. That function uses only
    broadcast joins, so the columns it adds stay out of any intermediate shuffle.

    If the dimension is too large to broadcast, its hot rows are still broadcast. Only facts with
    other keys go through a shuffle join, and they get their dimension columns in the first step.
    """
    if fits_broadcast(dimension):
        return facts, lambda rows: rows.join(broadcast(dimension), key, how)
    probe = facts if probe is None else probe
    hot_dimension = get_hot_dimension_rows(dimension, probe, key)
    if hot_dimension is None:
        joined_df = join_dimension(
            facts, dimension, key, how, spread_by=spread_by, probe=probe
        )
        return joined_df, lambda rows: rows

    deferred_aliases = {
        name: f"_late_{name}" for name in dimension.columns if name != key
    }

    def complete_join(rows: DataFrame) -> DataFrame:
        rows = rows.join(
            broadcast(hot_dimension.withColumnsRenamed(deferred_aliases)), key, "left"
        )
        coalesced_cols = {
            name: coalesce(name, alias) for name, alias in deferred_aliases.items()
        }
        return rows.withColumns(coalesced_cols).drop(*deferred_aliases.values())

    hot_keys = broadcast(hot_dimension.select(key))
    cold_facts = facts.join(hot_keys, key, "left_anti")
    joined_df = join_dimension(
        cold_facts, dimension, key, how, spread_by=spread_by, probe=probe
    )
    return (
        union_all(
            [joined_df, facts.join(hot_keys, key, "left_semi")], fill_missing=True
        ),
        complete_join,
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_summary(
    rows: DataFrame,
    summary: DataFrame,
    group_cols: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per non-null group key, to each row.

    Without ``group_cols``, the summary must be a single row and is added as a scalar subquery.
    """
    if group_cols:
        return join_dimension(
            rows, materialize(summary), group_cols, spread_by=spread_by
        )
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
