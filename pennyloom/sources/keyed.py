"""Update a published table by key using copy-on-write, rewriting only the files that contain changed rows.

Inserted and updated rows are written to separate files from rows that are copied unchanged. Frequently updated rows
therefore end up in a few small files, and the large files soon stop being rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from pennyloom.operators.columns import broadcast_limit, union_all
from pennyloom.operators.joins import (
    join_null_safe,
    prefilter_by_keys,
    bloom_filter_by_keys,
)
from pennyloom.sources.published import Partitioning, PublishedTable, CommitMetadata
from pennyloom.sources.scratch import cached

ROWS_PER_FILE = 1_000_000

# Each task sorts its entire output, and rows take about 10x their on-disk size during a sort. To avoid spilling, limit
# a task to about this many values of new rows, or this many on-disk bytes to copy (roughly 150 MB of ledger in memory).
VALUES_PER_SORT = 6_000_000
STORED_BYTES_PER_SORT = 16 << 20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Maximum deleted rows per group of rewritten files, since their keys are broadcast to every executor.
KEYS_PER_COPY = 500_000

FILE_COLUMN = "_file"

# Takes the ``arrival`` of the incoming row and of the existing row, and returns whether to apply the update.
Precedence = Callable[[Column, Column], Column]


def by_day(day: Column) -> Partitioning:
    """Partition by date, with one partition per day."""
    return Partitioning("day", coalesce(day.cast("string"), lit("none")))


def partition_by_hash(*columns: str, buckets: int = 16) -> Partitioning:
    """Hash-partition into a fixed number of buckets, each of which may contain multiple files."""
    return Partitioning("bucket", pmod(xxhash64(*columns), lit(buckets)).cast("string"))


def _group_files_for_rewrite(delete_counts: Mapping[str, int]) -> list[list[str]]:
    """Bin-pack files by deleted row count, in partition order. A file exceeding the limit gets its own group."""
    groups, remaining_capacity = [], 0
    for file in sorted(delete_counts, key=lambda name: name.partition("/")[2]):
        if delete_counts[file] > remaining_capacity:
            groups.append([])
            remaining_capacity = KEYS_PER_COPY
        groups[-1].append(file)
        remaining_capacity -= delete_counts[file]
    return groups


@contextmanager
def _limit_scan_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file scan partition size so that each task can sort its input without spilling."""
    # Another thread may have lowered the setting, in which case that thread is responsible for restoring it.
    if (
        previous_limit := spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    ) <= STORED_BYTES_PER_SORT:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_SETTING, STORED_BYTES_PER_SORT)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, f"{previous_limit}b")


class KeyedTable(PublishedTable):
    """A table whose rows are replaced by ``key``. Key comparison is null-safe, and keys need not be unique.

    Large writes are range-partitioned into files on the ``ranges`` columns to co-locate rows that change together.
    Rows within each file are sorted by ``order``. Both default to the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        ranges: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partitioning)
        self.key = list(key)
        self._ranges = ranges or key
        self._order = order or ranges or key

    def located(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), adding each row's source file path as ``FILE_COLUMN``."""
        has_files = any(
            partitions is None or value in partitions for value in self.partitions()
        )
        return self.read(partitions).withColumn(
            FILE_COLUMN, col("_metadata.file_path") if has_files else lit("")
        )

    def find(
        self, keys_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows from ``located`` whose key is in ``keys_df``, which should be cached or materialized."""
        return self._by_key(
            prefilter_by_keys(self.located(partitions), keys_df, self.key),
            keys_df,
            "left_semi",
        )

    def swap(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Delete the keys in ``deletes_df`` (rows from ``located``) and insert ``inserts_df`` in one atomic commit.

        Both inputs should be cached or materialized. Only files with deleted rows are rewritten. Their rows are already
        clustered, so the deleted keys are broadcast to avoid a shuffle, unless the session has broadcasts disabled.
        Small files due for compaction are rewritten together with the inserted rows.
        """
        state = self._load()
        small_files = set(self._scraps(state))
        file_path = substring_index(FILE_COLUMN, "/", -2 - len(self._folder_columns))
        delete_counts = {
            name: count
            for name, count in deletes_df.groupBy(file_path).count().collect()
            if name not in small_files
        }

        def read_retained_rows(
            files: Collection[str], deleted_keys_df: DataFrame
        ) -> DataFrame:
            return self._by_key(self._scan(state, files), deleted_keys_df, "left_anti")

        def build_rewrite(files: list[str]) -> DataFrame:
            deleted_keys_df = deletes_df.filter(file_path.isin(files))
            if broadcast_limit(self.spark) < 0:
                return self._arranged(read_retained_rows(files, deleted_keys_df))
            return read_retained_rows(files, broadcast(deleted_keys_df))

        new_df = inserts_df.select(*self.read([]).columns)
        if small_files:
            new_df = new_df.unionByName(read_retained_rows(small_files, deletes_df))
        rewrite_dfs = [
            build_rewrite(files) for files in _group_files_for_rewrite(delete_counts)
        ]
        output_dfs = [
            union_all([self._arranged(new_df), *rewrite_dfs[:1]]),
            *rewrite_dfs[1:],
        ]
        with _limit_scan_partition_size(self.spark):
            self._replace_files(
                state, delete_counts.keys() | small_files, output_dfs, metadata
            )

    def upsert(self, df: DataFrame, precedence: Precedence | None = None) -> None:
        """Upsert entire rows by key, creating the table if needed. Keys in ``df`` must be unique.

        With ``precedence``, a row is updated only if the incoming ``arrival`` takes precedence or its own is null.
        """
        with cached(df) as source_df:
            if not self.partitions():
                self.replace(source_df)
                return
            arrivals_df = source_df.select(*self.key, col("arrival").alias("offered"))
            should_update = (
                isnull("arrival") | precedence(col("offered"), col("arrival"))
                if precedence
                else lit(True)
            )
            joined_df = bloom_filter_by_keys(self.located(), source_df, self.key).join(
                arrivals_df, self.key
            )
            with cached(
                joined_df.select(*self.key, FILE_COLUMN, should_update.alias("wins"))
            ) as matched_df:
                upserts_df = (
                    source_df.join(matched_df.filter("NOT wins"), self.key, "left_anti")
                    if precedence
                    else source_df
                )
                self.swap(matched_df.filter("wins"), upserts_df)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Replace the rows for the keys in ``df`` with ``merge_fn`` applied to the union of incoming and existing rows.

        ``df`` should be cached, and the key must determine the partition. The table is created if needed.
        """
        if not self.exists():
            with cached(merge_fn(df)) as merged_df:
                self.replace(merged_df, metadata)
            return
        with (
            cached(self.find(df, self.partitions_of(df))) as existing_df,
            cached(
                merge_fn(df.unionByName(existing_df.select(*df.columns)))
            ) as merged_df,
        ):
            self.swap(existing_df, merged_df, metadata)

    def _by_key(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, keys_df.select(*self.key), self.key, how)

    def _arranged(self, df: DataFrame) -> DataFrame:
        rows_per_task = min(ROWS_PER_FILE, VALUES_PER_SORT / len(df.columns))
        partition_cols = self._folder_columns
        num_files = ceil(df.count() / rows_per_task)
        if num_files > 1:
            return (
                df.withColumns(partition_cols)
                .repartitionByRange(num_files, *partition_cols, *self._ranges)
                .drop(*partition_cols)
            )
        return super()._arranged(df)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._folder_columns, *self._order)
