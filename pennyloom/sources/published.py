"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway, and is impossible while the job reads the
same table. Each write therefore goes to a new folder and is committed by publishing a small, numbered
manifest that lists the table's current data files::

    <table>/data/write=<unique>/[<partition name>=<value>/]part-*.parquet
    <table>/versions/<n>.json

Incomplete writes are never visible, and readers of earlier versions are unaffected. Files are never deleted;
``unused_folders`` lists the folders a retention policy can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennyloom.operators.joins import join_per_group
from pennyloom.sources.files import Folder

# Maps a writer name to its run or micro-batch ID, e.g. ``{"history_stream": "17"}``.
CommitMetadata = Mapping[str, str]

# Once this many writes have left files below this size in a partition, the next write compacts those files.
MAX_SMALL_WRITES = 20
SMALL_FILE_BYTES = 8 << 20

# Hex IDs account for most of a ledger's size, and Spark's default codec does not compress them.
COMPRESSION = "zstd"


class Partitioning(NamedTuple):
    """A partition column's ``name`` and its ``value`` expression, which must yield a non-null, path-safe string."""

    name: str
    value: Column


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    file_sizes: dict[str, int] = field(default_factory=dict)
    stamps: dict[str, str] = field(default_factory=dict)


def _get_parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _get_partition_value(file: str) -> str:
    return _get_parent_folder(file).partition("/")[2].partition("=")[2]


class PublishedTable:
    """A versioned Parquet table with optional partitioning that is transparent to readers.

    A write can include commit metadata, which is published atomically with its data. A restarted job checks
    ``has_stamp`` to avoid applying the same change twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.has("1.json")

    def version(self) -> int:
        """Return the current version number, which increments with every write."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the full history.
        number, step = 0, 1
        while step:
            if self._versions.has(f"{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def stamps(self) -> CommitMetadata:
        """Return the latest commit metadata for each writer."""
        return self._load().stamps

    def has_stamp(self, metadata: CommitMetadata) -> bool:
        """Return whether ``metadata`` matches its writer's latest commit."""
        return metadata.items() <= self.stamps().items()

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(set(map(_get_partition_value, self._load().file_sizes)))

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values of ``df``, or None (meaning all) if no partitioning is set."""
        return self.partitioning and [
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        ]

    def create(
        self, schema: StructType, metadata: CommitMetadata | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(), schema, {}, metadata)

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions at ``version`` (default: latest). Later writes do not affect the result."""
        manifest = self._load(version)
        files = [
            file
            for file in manifest.file_sizes
            if partitions is None or _get_partition_value(file) in partitions
        ]
        return self._scan(manifest, files)

    def rewritten_between(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows of the files removed and of the files added between two versions.

        These include every changed row. Returns None if a retention policy has deleted any of the files.
        """
        before = self._load(from_version)
        after = self._load(to_version)
        removed = before.file_sizes.keys() - after.file_sizes
        added = after.file_sizes.keys() - before.file_sizes
        if not all(map(self._data.has, set(map(_get_parent_folder, removed)))):
            return None
        return self._scan(after, removed), self._scan(after, added)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(
            self._load(), df.schema, self._write(self._arranged(df)), metadata
        )

    def clear(
        self,
        partitions: Collection[str] | None = None,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Truncate the given partitions, or the whole table by default."""
        manifest = self._load()
        to_clear = self.partitions() if partitions is None else partitions
        retained = {
            file: size
            for file, size in manifest.file_sizes.items()
            if _get_partition_value(file) not in to_clear
        }
        self._publish(
            manifest, StructType.fromJson(manifest.schema), retained, metadata
        )

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append ``df``, creating the table if it does not exist."""
        manifest = self._load()
        if files_to_compact := self._scraps(manifest):
            df = df.unionByName(self._scan(manifest, files_to_compact)).hint(
                "rebalance"
            )
        self._replace_files(manifest, files_to_compact, [self._arranged(df)], metadata)

    def unknown(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. Rows with equal keys must map to the same partition."""
        if not self.exists():
            return df
        return join_per_group(
            df, self.read(self.partitions_of(df)).select(*key), key, "left_anti"
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate ``df`` by key and append only rows with new keys, making the write idempotent."""
        self.append(self.unknown(df.dropDuplicates(list(key)), key))

    def unused_folders(self) -> list[str]:
        """List folders from earlier versions or incomplete writes that the current version does not reference."""
        referenced = set(map(_get_parent_folder, self._load().file_sizes))
        folders = (
            folder
            for write_dir in self._data.names()
            for folder in self._data.glob(f"{write_dir}/*=*") or [write_dir]
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _load(self, number: int | None = None) -> _Version:
        number = self.version() if number is None else number
        return (
            _Version(**json.loads(self._versions.read_text(f"{number}.json")))
            if number
            else _Version()
        )

    def _scan(self, manifest: _Version, files: Collection[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not files:
            # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins against it.
            return self.spark.range(0).drop("id").to(schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._data.path}/{file}" for file in sorted(files))
        )

    def _scraps(self, manifest: _Version) -> list[str]:
        """Return the small files in partitions that have reached the compaction threshold."""
        small_files = [
            file
            for file, size in manifest.file_sizes.items()
            if size < SMALL_FILE_BYTES
        ]
        write_counts = Counter(
            {
                _get_parent_folder(file): _get_partition_value(file)
                for file in small_files
            }.values()
        )
        return [
            file
            for file in small_files
            if write_counts[_get_partition_value(file)] >= MAX_SMALL_WRITES
        ]

    @property
    def _folder_columns(self) -> dict[str, Column]:
        return dict([self.partitioning] if self.partitioning else [])

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written by one task and a large one by several."""
        partition_cols = self._folder_columns
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
            if partition_cols
            else df
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame) -> dict[str, int]:
        write_dir = f"write={uuid4().hex}"
        partition_cols = self._folder_columns
        writer = self._sorted(df.withColumns(partition_cols)).write.option(
            "compression", COMPRESSION
        )
        writer.parquet(
            f"{self._data.path}/{write_dir}", partitionBy=list(partition_cols)
        )
        return self._data.sizes(f"{write_dir}/{'*/' * len(partition_cols)}*.parquet")

    def _replace_files(
        self,
        manifest: _Version,
        files: Collection[str],
        dfs: Sequence[DataFrame],
        metadata: CommitMetadata | None,
    ) -> None:
        file_sizes = {
            file: manifest.file_sizes[file]
            for file in sorted(manifest.file_sizes.keys() - files)
        }
        for df in dfs:
            file_sizes |= self._write(df)
        self._publish(manifest, dfs[0].schema, file_sizes, metadata)

    def _publish(
        self,
        previous: _Version,
        schema: StructType,
        files: dict[str, int],
        metadata: CommitMetadata | None = None,
    ) -> None:
        manifest = _Version(
            previous.number + 1,
            schema.jsonValue(),
            files,
            {**previous.stamps, **(metadata or {})},
        )
        self._versions.publish_text(
            f"{manifest.number}.json", json.dumps(asdict(manifest))
        )
