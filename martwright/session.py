"""Spark session defaults and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings improve performance and stability; they do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only if not already set by the cluster or on the command line.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines take only a few bytes each on disk, so even small files benefit from splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per session: the original split size, followed by the sizes of active ``small_splits`` blocks.
_split_sizes: dict[SparkSession, list[tuple[int, str]]] = {}
_split_sizes_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("martwright")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for explicit repartitioning."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def small_splits(spark: SparkSession, task_bytes: int) -> Iterator[None]:
    """Cap the input split size at ``task_bytes`` for actions that run inside the block.

    Blocks may overlap across threads: the smallest size applies, and the last block to exit
    restores the original setting.
    """
    key = "spark.sql.files.maxPartitionBytes"
    split_size = (task_bytes, str(task_bytes))
    with _split_sizes_lock:
        configured_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        session_sizes = _split_sizes.setdefault(
            spark, [(configured_bytes, spark.conf.get(key))]
        )
        session_sizes.append(split_size)
        spark.conf.set(key, min(session_sizes)[1])
    try:
        yield
    finally:
        with _split_sizes_lock:
            session_sizes.remove(split_size)
            if len(session_sizes) == 1:
                del _split_sizes[spark]
            spark.conf.set(key, min(session_sizes)[1])


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``action`` on all items concurrently, so small tables do not leave the cluster idle.

    A failure does not interrupt the other items; the first error is raised once all have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
