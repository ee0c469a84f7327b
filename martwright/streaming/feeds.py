"""Read landing folders as streams and apply their micro-batches to a lake exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.joins import union_all
from martwright.operators.upsert import KeyedTable
from martwright.sources.lake import Lake, StoredTable
from martwright.sources.schemas import TableSpec
from martwright.sources.scratch import scratch_scope


def read_feed(
    spark: SparkSession, folder: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` with the declared schema, renaming ``id`` to ``spec.key``."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).withColumnRenamed("id", spec.key)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they share micro-batches, nesting each in a struct named by its keyword."""
    nested_streams = [
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    ]
    return union_all(nested_streams, fill_missing=True)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays it with the same batch id and rows."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def tags(self) -> dict:
        """Commit tags that record that a write includes this batch."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_new_to(self, table: StoredTable | KeyedTable) -> bool:
        """Return False if the table was already committed with the tags of this or a later batch."""
        tags = table.tags()
        return tags.get("stream_id") != self.stream_id or tags["batch"] < self.number

    def part(self, name: str) -> DataFrame:
        """Return the rows from one of the streams combined by ``union_streams``."""
        return self.rows.filter(col(name).isNotNull()).select(f"{name}.*")


def start_foreach_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing in the lake under ``name``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until it is
    stopped. Otherwise it processes the available data and terminates.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(lake.spark):
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"checkpoints.{name}"))
        .trigger(**trigger)
        .start()
    )
