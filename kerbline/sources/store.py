"""Versioned Parquet tables with atomic overwrites.

Spark's overwrite mode deletes the old files first, so a failed job loses the table and a merge cannot
read the table it writes. Here each write goes to a new folder, `_versions/table_version=<n>`, and is
committed by adding a small marker file. Readers use the latest committed version; the underscore hides
the versions from a plain Parquet read, which would union them all. Concurrent writers are not supported.

A run deletes its own versions once they fall out of retention, so a stream does not accumulate them.
It deletes nothing else: `Table.unused_folders` lists leftovers from earlier runs for a retention job.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.sources.files import Folder
from kerbline.sources.scratch import new_scratch_path

_VERSION = "table_version"
_MARKER = "_published.json"

# Keep the latest versions intact for readers that opened them before they were superseded.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    `folders` lists its data folders, including partitions carried over from earlier versions. `label`
    identifies what was loaded, so that a restarted job can detect completed work.
    """

    name: str
    schema: dict
    folders: list[str]
    label: str


class Table:
    """A versioned table, optionally partitioned by one column and clustered by others."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, f"{self.path}/_versions")
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._own_folders: list[str] = []

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self._published(), None)

    def folders(self) -> list[str]:
        """Return the paths of the current version's plain Parquet folders, for external tools to read."""
        version = self.current()
        return self._paths(version.folders if version else [])

    def holds(self, label: str) -> bool:
        """Return whether the current version was written with this label."""
        version = self.current()
        return version is not None and version.label == label

    def partitions(self) -> list[str]:
        """Return the partition values of the current version as strings."""
        version = self.current()
        return (
            [_partition_value(folder) for folder in version.folders] if version else []
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect it while it is retained."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(*self._paths(version.folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def create(self, schema: StructType) -> None:
        """Publish an empty table if the table does not exist yet."""
        if self.current() is None:
            self.clear(schema)

    def clear(self, schema: StructType | None = None) -> None:
        """Truncate the table by publishing an empty, unlabelled version."""
        self.publish(
            Version(
                self._next_name(),
                (schema or StructType()).jsonValue(),
                folders=[],
                label="",
            )
        )

    def replace(
        self, df: DataFrame, partitions: Iterable[int] | None = None, label: str = ""
    ) -> DataFrame:
        """Write and publish a new version (see `draft`), then read it back."""
        version = self.draft(df, partitions, label)
        self.publish(version)
        return self.read(version)

    def draft(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        label: str = "",
        rows_per_file: int = 0,
    ) -> Version:
        """Stage a new version without making it visible to readers.

        `df` overwrites the whole table or, if `partitions` is given, only those partitions, in which case
        every row must belong to one of them. A listed partition with no rows is dropped. If set,
        `rows_per_file` caps the number of records in each output file.
        """
        name = self._next_name()
        writer = self._clustered(df).write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self._folder.path}/{name}")
        folders = self._partition_folders(name) if self.partition_by else [name]
        self._own_folders += dict.fromkeys([*folders, name])
        version = Version(name, df.schema.jsonValue(), folders, label)
        return (
            version if partitions is None else self.replacing_only(version, partitions)
        )

    def replacing_only(self, draft: Version, partitions: Iterable[int]) -> Version:
        """Return the draft extended with every current partition that is not listed in `partitions`."""
        replaced = {str(value) for value in partitions}
        previous = self.current()
        retained = (
            [
                folder
                for folder in previous.folders
                if _partition_value(folder) not in replaced
            ]
            if previous
            else []
        )
        return Version(draft.name, draft.schema, draft.folders + retained, draft.label)

    def publish(self, version: Version) -> None:
        """Commit a draft, then delete folders written by this instance that no retained version references."""
        self._folder.create_text(
            f"{version.name}/{_MARKER}", json.dumps(asdict(version))
        )
        referenced = _referenced_folders(islice(self._published(), RETAINED_VERSIONS))
        for folder in list(self._own_folders):
            if folder not in referenced and _version_number(folder) < _version_number(
                version.name
            ):
                self._folder.remove(folder)
                self._own_folders.remove(folder)

    def unused_folders(self) -> list[str]:
        """Return the paths of older version and partition folders that the current version does not reference."""
        version = self.current()
        if version is None:
            return []
        referenced = _referenced_folders([version])
        older = (
            f"{_VERSION}={number}"
            for number in sorted(self._numbers())
            if number < _version_number(version.name)
        )
        folders = (
            folder
            for name in older
            for folder in (
                self._partition_folders(name) if name in referenced else [name]
            )
        )
        return self._paths(folder for folder in folders if folder not in referenced)

    def _published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            marker = f"{_VERSION}={number}/{_MARKER}"
            if self._folder.exists(marker):
                yield Version(**json.loads(self._folder.read_text(marker)))

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._folder.path}/{folder}" for folder in folders]

    def _next_name(self) -> str:
        return f"{_VERSION}={max(self._numbers(), default=0) + 1}"

    def _numbers(self) -> list[int]:
        return [
            int(_partition_value(name))
            for name in self._folder.children()
            if name.startswith(_VERSION)
        ]

    def _partition_folders(self, version_name: str) -> list[str]:
        return [
            f"{version_name}/{child}"
            for child in self._folder.children(version_name)
            if "=" in child
        ]

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Co-locate and sort rows by the clustering keys; the rebalance hint splits skewed partitions."""
        if not self.cluster_by:
            return df
        sort_cols = (
            [self.partition_by, *self.cluster_by]
            if self.partition_by
            else self.cluster_by
        )
        return df.hint("rebalance", sort_cols[0]).sortWithinPartitions(*sort_cols)


class Target:
    """The output folder for a job's tables. Defaults to a new folder in scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark)).rstrip("/")
        self._tables: dict[tuple, Table] = {}

    def table(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> Table:
        """Return the named table. Instances are cached for the run because each tracks the folders it wrote."""
        key = name, partition_by, tuple(cluster_by)
        if key not in self._tables:
            self._tables[key] = Table(
                self.spark, f"{self.path}/{name}", partition_by, cluster_by
            )
        return self._tables[key]


def _referenced_folders(versions: Iterable[Version]) -> set[str]:
    """Return the versions' own folders, their data folders, and the parent version folders of those."""
    folders = {
        folder for version in versions for folder in (version.name, *version.folders)
    }
    return folders | {folder.partition("/")[0] for folder in folders}


def _version_number(folder: str) -> int:
    return int(_partition_value(folder.partition("/")[0]))


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
