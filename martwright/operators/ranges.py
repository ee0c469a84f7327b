"""Range partitioning by id, so that a batch reads and rewrites only the affected partitions."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martwright.operators.upsert import BATCHES_PER_FOLD, get_partition_values
from martwright.sources.lake import Lake

ID_RANGE = "id_range"
ROWS_PER_RANGE = 5_000_000
MIN_RANGES = 8
MAX_RANGES = 10_000


def compute_range_bounds(rows: DataFrame, key: str) -> list[float]:
    """Compute id bounds that split ``rows`` into similarly sized ranges, plus as many for future ids."""
    num_ranges = min(
        max(math.ceil(rows.count() / ROWS_PER_RANGE), MIN_RANGES), MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    current_bounds = rows.approxQuantile(key, probabilities, 0.1 / num_ranges) or [0.0]
    range_width = max(
        (current_bounds[-1] - current_bounds[0]) / (num_ranges - 1), ROWS_PER_RANGE
    )
    future_bounds = [current_bounds[-1] + range_width * i for i in range(1, num_ranges)]
    return sorted({*current_bounds, *future_bounds})


def with_id_range(rows: DataFrame, key: str, bounds: list[float]) -> DataFrame:
    """Add ``ID_RANGE``, the index of the range containing ``key``. Null keys are treated as 0."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_id", outputCol=ID_RANGE
    )
    bucketed_df = bucketizer.transform(rows.withColumn("_id", coalesce(key, lit(0))))
    return bucketed_df.select(*rows.columns, col(ID_RANGE).cast("int"))


class RangePartitionedLog:
    """An append-only table, range-partitioned for lookups by id.

    Each batch adds a folder to the affected partitions, and partitions with many folders are
    compacted. Bounds are recomputed when the row count exceeds ``ROWS_PER_RANGE`` and has more than
    doubled since they were last computed.
    """

    def __init__(self, lake: Lake, name: str, key: str):
        self.table = lake.table(name, ID_RANGE)
        self.key = key

    def append(self, rows: DataFrame, tags: dict) -> None:
        """Append ``rows`` atomically."""
        stored_tags = self.table.tags()
        tags = {**tags, "rows": stored_tags.get("rows", 0) + rows.count()}
        if not stored_tags.get("rows") or tags["rows"] > max(
            2 * stored_tags["drawn_at"], ROWS_PER_RANGE
        ):
            if stored_tags:
                rows = rows.unionByName(self.table.read().drop(ID_RANGE))
            bounds = compute_range_bounds(rows, self.key)
            bucketed_df = with_id_range(rows, self.key, bounds).hint(
                "rebalance", ID_RANGE
            )
            self.table.replace(
                bucketed_df, {**tags, "bounds": bounds, "drawn_at": tags["rows"]}
            )
            return
        folder_counts = self.table.folder_counts()
        ranges_to_compact = [
            int(range_id)
            for range_id, count in folder_counts.items()
            if count >= BATCHES_PER_FOLD
        ]
        bucketed_df = with_id_range(rows, self.key, stored_tags["bounds"]).unionByName(
            self.table.read(ranges_to_compact)
        )
        self.table.replace_partitions(
            bucketed_df.hint("rebalance", ID_RANGE), ranges_to_compact, tags
        )

    def around(self, wanted: DataFrame) -> DataFrame:
        """Read all rows from the partitions whose ranges cover the ids in ``wanted``."""
        bucketed_ids = with_id_range(
            wanted.select(self.key), self.key, self.table.tags()["bounds"]
        )
        return self.table.read(get_partition_values(bucketed_ids, ID_RANGE)).drop(
            ID_RANGE
        )
