"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing, so a failed job loses both old and new data.
Here every write goes to a new ``write=<id>`` folder and is then committed by a small version file
that lists the table's folders. Readers use the latest version file, so they never see failed or
in-progress writes.

Data is never deleted: a read that started before a refresh completes on the old snapshot, and
``StoredTable.unused_folders`` lists cleanup candidates for a retention policy. Each table supports
only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.files import SharedPath
from martwright.sources.scratch import new_output_path, create_small_df
from martwright.sources.views import define_view, view_points_to

type PartitionValue = int | date | None

# Used unless the session configures a codec. Old versions stay on disk, so their size adds up.
DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class _TableVersion:
    schema: dict
    partition_by: str | None
    folders: list[str]
    tags: dict

    def folders_of(self, partitions: Collection[PartitionValue]) -> list[str]:
        partition_values = {
            "__HIVE_DEFAULT_PARTITION__" if p is None else str(p) for p in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012}.json"


class StoredTable:
    """A versioned lake table, optionally partitioned by an integer or date column.

    ``tags`` are metadata committed atomically with the data, such as the micro-batch or refresh
    run that wrote it. Callers use them to make retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        name: str = "",
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.partition_by = partition_by
        self._versions = SharedPath(spark, f"{location}/_versions")
        self._last_seen = 0

    def exists(self) -> bool:
        return self._latest_number() > 0

    def tags(self) -> dict:
        """Return the current version's tags, or an empty dict if the table has no commits."""
        version_number = self._latest_number()
        return self._version(version_number).tags if version_number else {}

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        version = self._version(self._latest_number())
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        return self._scan(StructType.fromJson(version.schema), folders)

    def replace(
        self,
        df: DataFrame,
        tags: dict | None = None,
        verify: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table's data, schema and tags, and return the written data.

        ``verify`` is called on the written data before the commit, and can raise to abort it.
        """
        version_number = self._latest_number()
        folders = self._write(df)
        written_df = self._scan(df.schema, folders)
        if verify:
            verify(written_df)
        self._commit(version_number + 1, df.schema, folders, tags or {})
        return written_df

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        tags: dict | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, without rewriting other partitions."""
        version_number = self._latest_number()
        if not version_number:
            self._commit(1, df.schema, self._write(df), tags or {})
            return
        version = self._version(version_number)
        schema = StructType.fromJson(version.schema)
        df = df.select(*schema.names)
        schema_matches = df.schema.simpleString() == schema.simpleString()
        if not schema_matches or self.partition_by != version.partition_by:
            raise ValueError(
                f"the rows do not fit the types or partitioning of {self.location}"
            )
        retained_folders = set(version.folders) - set(version.folders_of(partitions))
        folders = sorted(retained_folders) + self._write(df)
        self._commit(
            version_number + 1, schema, folders, {**version.tags, **(tags or {})}
        )

    def append(self, df: DataFrame, tags: dict | None = None) -> None:
        """Atomically append ``df`` to the table."""
        self.replace_partitions(df, (), tags)

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving data and tags."""
        version = self._version(self._latest_number())
        self.partition_by = version.partition_by
        partition_cols = [self.partition_by] if self.partition_by else []
        self.replace(self.read().hint("rebalance", *partition_cols), version.tags)

    def folder_counts(self) -> Counter[str]:
        """Count the folders in each partition, keyed by the partition value as a string."""
        folders = self._version(self._latest_number()).folders
        return Counter(folder.rpartition("=")[2] for folder in folders)

    def register(self) -> None:
        """Register a SQL view under the table's name. Every later commit refreshes the view."""
        version = self._version(self._latest_number())
        fields = [
            f
            for f in StructType.fromJson(version.schema)
            if f.name != version.partition_by
        ]
        define_view(self.spark, self.name, self.location, version.folders, fields)

    def unused_folders(self) -> list[str]:
        """List folders outside the current version: superseded, failed or in-progress writes."""
        version_number = self._latest_number()
        folders = self._version(version_number).folders if version_number else []
        referenced = {folder.partition("/")[0] for folder in folders}
        names = SharedPath(self.spark, self.location).names()
        return [
            f"{self.location}/{n}"
            for n in names
            if n.startswith("write=") and n not in referenced
        ]

    def _latest_number(self) -> int:
        """Return the latest version number, listing versions once and then probing for new ones."""
        if not self._last_seen:
            version_files = [
                name for name in self._versions.names() if name.endswith(".json")
            ]
            self._last_seen = (
                int(version_files[-1].removesuffix(".json")) if version_files else 0
            )
        while (self._versions / _version_file_name(self._last_seen + 1)).exists():
            self._last_seen += 1
        return self._last_seen

    def _version(self, version_number: int) -> _TableVersion:
        if not version_number:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return _TableVersion(
            **json.loads(
                (self._versions / _version_file_name(version_number)).read_text()
            )
        )

    def _commit(
        self, version_number: int, schema: StructType, folders: list[str], tags: dict
    ) -> None:
        version = _TableVersion(schema.jsonValue(), self.partition_by, folders, tags)
        self._versions.publish(
            _version_file_name(version_number), json.dumps(asdict(version))
        )
        if view_points_to(self.spark, self.name, self.location):
            self.register()

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write=w{uuid4().hex}"
        location = f"{self.location}/{folder}"
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        df.write.parquet(location, partitionBy=self.partition_by, compression=codec)
        if self.partition_by is None:
            return [folder]
        names = SharedPath(self.spark, location).names()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*[f"{self.location}/{f}" for f in folders]).select(
            *schema.names
        )


class Lake:
    """A root folder of versioned tables; ``raw.orders`` is stored at ``<location>/raw/orders``.

    The location defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_output_path(spark, "lake")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name.replace('.', '/')}"

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), partition_by, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
