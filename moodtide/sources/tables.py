"""Parquet tables with atomic, idempotent updates.

Spark's overwrite mode clears a directory before writing, and its append mode cannot distinguish a retry
from new rows. An interrupted job would therefore lose its table or write a batch twice.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtide.functions.cleaning import quoted
from moodtide.sources import files

# Plain Parquet readers skip underscore-prefixed paths, so they cannot mix old and new versions.
VERSIONS_DIR = "_versions"
FOLDERS_PER_MERGE = 8


class BatchId(NamedTuple):
    """Idempotency key that lets a table skip an update it has already applied.

    A one-off batch only needs a unique ``source``. A stream uses one source with increasing batch numbers.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)
    recipe: str | None = None


class Table:
    """A single-writer Parquet table backed by a commit log.

    Each update is written to a new directory under ``_versions`` and then recorded in a small file under
    ``_commits``. Readers use the latest commit, so they never see a partial write, and an update
    may read the table it overwrites. Nothing is ever deleted: the table's owner is responsible for
    cleaning up directories that :meth:`live_folders` no longer lists.

    Compaction is tiered: eight appends to a partition are merged into one directory, then eight of those, and so
    on. The directory count and write amplification therefore grow logarithmically with the number of appends.

    Values of the ``partition_by`` column must be path-safe, such as months or numbers.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._last_seen = _Commit()

    def exists(self) -> bool:
        return self._head().number > 0

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._head().deliveries.get(batch_id.source, -1) >= batch_id.number

    def recipe(self) -> str | None:
        """Return the fingerprint of inputs and settings recorded by the latest commit."""
        return self._head().recipe

    def was_built_from(self, recipe: str) -> bool:
        return self.recipe() == recipe

    def require(self, recipe: str) -> None:
        """Raise ``ValueError`` if the table was built with different settings, to avoid mixing incompatible rows."""
        if self.exists() and not self.was_built_from(recipe):
            raise ValueError(
                f"{self.path} was built with {self.recipe()}, not with {recipe}; choose another output"
            )

    def live_folders(self) -> list[str]:
        """Return the plain Parquet directories that make up the current snapshot."""
        return [
            f"{self.path}/{VERSIONS_DIR}/{folder}" for folder in self._head().folders
        ]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted({_parse_partition(folder) for folder in self._head().folders})

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later updates do not affect the result."""
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected = None if partitions is None else set(map(str, partitions))
        folders = [
            folder
            for folder in head.folders
            if selected is None or _parse_partition(folder) in selected
        ]
        return self._scan(folders, StructType.fromJson(head.schema))

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, recipe: str | None = None
    ) -> "Table":
        """Overwrite the table with ``df``. Without a ``batch_id``, also reset the record of applied batches."""
        return self._update(
            df,
            batch_id,
            recipe,
            replacing=self.partitions(),
            start_over=batch_id is None,
        )

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, recipe: str | None = None
    ) -> "Table":
        return self._update(df, batch_id, recipe, replacing=())

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection,
        batch_id: BatchId | None = None,
        recipe: str | None = None,
    ) -> "Table":
        """Atomically overwrite the given partitions with ``df``. Rows for other partitions are appended."""
        return self._update(df, batch_id, recipe, replacing=partitions)

    def stage(self, recipe: str, build: Callable[[], DataFrame]) -> "Table":
        """Overwrite the table with ``build()`` unless it was already built with the same ``recipe`` fingerprint."""
        return (
            self
            if self.was_built_from(recipe)
            else self.replace(build(), recipe=recipe)
        )

    def _update(
        self,
        df: DataFrame,
        batch_id: BatchId | None,
        recipe: str | None,
        replacing: Collection,
        start_over: bool = False,
    ) -> "Table":
        head = self._head()
        if batch_id and self.has_applied(batch_id):
            return self
        version = head.number + 1
        replaced = set(map(str, replacing))
        retained_folders = [
            folder
            for folder in head.folders
            if _parse_partition(folder) not in replaced
        ]
        applied = {batch_id.source: batch_id.number} if batch_id else {}
        commit = _Commit(
            number=version,
            schema=df.schema.jsonValue(),
            folders=self._compacted(
                retained_folders + self._write_version(df, version), df.schema, version
            ),
            deliveries=applied if start_over else head.deliveries | applied,
            recipe=recipe,
        )
        files.create(
            self.spark, self._commit_path(version), json.dumps(asdict(commit)).encode()
        )
        return self

    def _compacted(
        self, folders: list[str], schema: StructType, version: int, level: int = 0
    ) -> list[str]:
        """Compact partitions that have enough directories at compaction ``level``, cascading to higher levels."""
        by_partition = defaultdict(list)
        for folder in folders:
            if _parse_level(folder) == level:
                by_partition[_parse_partition(folder)].append(folder)
        to_compact = {
            folder
            for group in by_partition.values()
            if len(group) >= FOLDERS_PER_MERGE
            for folder in group
        }
        if not to_compact:
            return folders
        df = self._scan(to_compact, schema).hint(
            "rebalance", *filter(None, [self.partition_by])
        )
        merged = [
            folder for folder in folders if folder not in to_compact
        ] + self._write_version(df, version, level + 1)
        return self._compacted(merged, schema, version, level + 1)

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        base = f"{self.path}/{VERSIONS_DIR}"
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{f}" for f in folders))
        )
        return df.select(*map(quoted, schema.names))

    def _write_version(self, df: DataFrame, version: int, level: int = 0) -> list[str]:
        """Write to a unique path, avoiding files left by earlier attempts, and return the new data directories."""
        version_dir = f"version={version}-{level}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(
            f"{self.path}/{VERSIONS_DIR}/{version_dir}", partitionBy=self.partition_by
        )
        if not self.partition_by:
            return [version_dir]
        entries = files.list_dir(
            self.spark, f"{self.path}/{VERSIONS_DIR}/{version_dir}"
        )
        return [
            f"{version_dir}/{name}"
            for name in entries
            if name.startswith(f"{self.partition_by}=")
        ]

    def _head(self) -> _Commit:
        """Return the latest commit. The log is listed only on first access, so long-running streams stay fast."""
        version = self._last_seen.number
        if not version:
            version = sum(
                name.endswith(".json")
                for name in files.list_dir(self.spark, f"{self.path}/_commits")
            )
        while version and files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        if version != self._last_seen.number:
            self._last_seen = _Commit(
                **json.loads(files.read_bytes(self.spark, self._commit_path(version)))
            )
        return self._last_seen

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


def _parse_partition(folder: str) -> str:
    """Return the directory's partition value, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _parse_level(folder: str) -> int:
    return int(folder.split("-")[1])


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    return Table(df.sparkSession, path, partition_by).replace(df).read()


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet or a published table with an explicit schema."""
    struct_type = StructType.fromDDL(schema)
    table = Table(spark, path)
    return (
        table.read() if table.exists() else spark.read.schema(struct_type).parquet(path)
    ).select(*struct_type.names)
