"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.files import TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, for use as a default output location."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block when it exits.

    Outside a scope, intermediate results are kept until the application exits, which is too long
    for streaming jobs. Results must be written or collected before the block exits.
    """
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


@cache
def _application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the current scratch folder for an intermediate result."""
    folder = _scoped_folder.get() or _application_folder(
        spark, get_checkpoint_root(spark)
    )
    return f"{folder.location}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss, truncates lineage in iterative jobs, and gives the
    planner accurate size statistics.
    """
    spark = df.sparkSession
    location = new_scratch_path(spark)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, with size statistics available to the planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
