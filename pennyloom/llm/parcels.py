"""Shuffle word-level records as packed batches, with one Spark row per text chunk and target shard.

A corpus has hundreds of small records per document. As individual rows they would take several times the size of the
text in shuffle space; as compressed columns they take a few bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from pennyloom.llm.arrays import mix64, find_runs
from pennyloom.llm.tasks import Columns, map_partitions
from pennyloom.operators.columns import union_all

PACKED_BATCH_SCHEMA = "shard int, columns array<binary>"

# Maximum number of destinations per shuffle, so that batches stay large regardless of the shard count.
FAN_OUT = 512
RECORDS_PER_BATCH = 1 << 20
MAX_TASKS = 100_000

# Columns that mix small integers with hashes use two bytes per value, with this sentinel standing for the next hash.
SMALL_INT_LIMIT = 0xFFFF
_MIXED_MARKER = b"*"

# Columns of equal length. The first is the shard key.
Records = Sequence[np.ndarray]


def compress_columns(
    columns: Iterable[np.ndarray],
    compressor: zstandard.ZstdCompressor | None = None,
    mixed: bool = False,
) -> list[bytes]:
    """Compress numeric columns. All except 64-bit hashes are byte-shuffled first to improve the compression ratio.

    Set ``mixed`` if hash columns also contain small integers, so that the two are stored separately.
    """
    compress = (compressor or zstandard.ZstdCompressor(level=1)).compress

    def encode_column(column: np.ndarray) -> bytes:
        if (
            mixed
            and column.dtype == np.uint64
            and column.min(initial=SMALL_INT_LIMIT) < SMALL_INT_LIMIT
        ):
            small_ints = np.minimum(column, SMALL_INT_LIMIT).astype(np.uint16)
            hashes = column.compress(small_ints == SMALL_INT_LIMIT)
            return b"".join(
                [
                    _MIXED_MARKER,
                    len(hashes).to_bytes(4),
                    hashes.tobytes(),
                    encode_column(small_ints),
                ]
            )
        data = (
            column
            if column.dtype == np.uint64
            else column.view(np.uint8).reshape(-1, column.itemsize).T
        )
        return column.dtype.char.encode() + compress(data.ravel())

    return list(map(encode_column, columns))


def decompress_columns(
    columns: Iterable[bytes], decompressor: zstandard.ZstdDecompressor | None = None
) -> list[np.ndarray]:
    """Restore the columns compressed by ``compress_columns``."""
    decompress = (decompressor or zstandard.ZstdDecompressor()).decompress

    def decode_column(column: bytes) -> np.ndarray:
        if column.startswith(_MIXED_MARKER):
            hashes = np.frombuffer(
                column, np.uint64, int.from_bytes(column[1:5]), offset=5
            )
            values = decode_column(column[5 + hashes.nbytes :]).astype(np.uint64)
            values[np.flatnonzero(values == SMALL_INT_LIMIT)] = hashes
            return values
        dtype = np.dtype(chr(column[0]))
        data = np.frombuffer(decompress(column[1:]), np.uint8)
        return (
            data
            if dtype == np.uint64
            else np.stack(data.reshape(dtype.itemsize, -1), axis=1).ravel()
        ).view(dtype)

    return list(map(decode_column, columns))


def concat_batches(batches: Iterable[Records]) -> list[np.ndarray]:
    """Concatenate several record batches into one."""
    return [np.concatenate(parts) for parts in zip(*batches, strict=True)]


def rebatch_records(
    batches: Iterable[Records], batch_size: int = RECORDS_PER_BATCH
) -> Iterator[list[np.ndarray]]:
    """Coalesce a stream of batches into batches of roughly ``batch_size`` records."""
    buffer, n_records = [], 0
    for batch in batches:
        buffer.append(batch)
        n_records += len(batch[0])
        if n_records >= batch_size:
            yield concat_batches(buffer)
            buffer, n_records = [], 0
    if buffer:
        yield concat_batches(buffer)


@dataclass(frozen=True)
class Shards:
    """Hash partitioning of records into ``count`` shards, keyed on their first column.

    Each task processes ``per_task`` adjacent shards sequentially.
    """

    count: int
    fan_out: int = FAN_OUT
    per_task: int = 1

    # Passed to ``compress_columns``: whether hash columns also contain small integers.
    mixed: ClassVar[bool] = False

    @classmethod
    def for_size(
        cls,
        spark: SparkSession,
        total_size: int,
        size_per_shard: int,
        max_per_task: int = 1,
    ) -> Shards:
        """Choose enough shards to keep each within ``size_per_shard`` and use all cores."""
        cores = spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil(total_size / size_per_shard), cores)
        return cls(
            n_shards, per_task=max(min(n_shards // (2 * cores), max_per_task), 1)
        )

    @property
    def _strides(self) -> list[int]:
        """The number of adjacent shards that share a batch in each shuffle stage; the last is 1."""
        strides = [1]
        while (
            remaining_factor := math.ceil(self.count / (strides[0] * self.fan_out))
        ) > 1:
            strides.insert(0, strides[0] * min(remaining_factor, self.fan_out))
        return strides

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return ((mix64(keys) >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )

    def send(self, *records: np.ndarray) -> Columns:
        """Pack records into ``PACKED_BATCH_SCHEMA`` rows, which must then be passed through ``delivered``."""
        return self._split(records, self._strides[0])

    def delivered(self, df: DataFrame) -> DataFrame:
        """Split packed batches until each targets a single shard. This is a no-op for up to ``fan_out`` shards."""
        for prev_stride, stride in pairwise(self._strides):
            # Spread the splitting across the tasks of all shards that share a batch. Salt by source partition, because
            # a retried source task produces the same records but may batch them differently.
            salted_shard = col("shard") + spark_partition_id() % prev_stride
            df = self.map(
                [df.withColumn("shard", salted_shard)],
                partial(self._split_again, stride),
                PACKED_BATCH_SCHEMA,
            )
        return df

    def map(
        self,
        inputs: Sequence[DataFrame],
        func: Callable[[int, Iterator[Records]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each shard's id and an iterator over its batches, in the order of ``inputs``."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            decompressor = zstandard.ZstdDecompressor()
            rows = (
                row
                for batch in batches
                for row in zip(
                    batch["shard"].to_pylist(), batch["columns"], strict=True
                )
            )
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                yield from func(
                    shard,
                    (
                        decompress_columns(columns.as_py(), decompressor)
                        for _, columns in shard_rows
                    ),
                )

        n_tasks = min(math.ceil(self.count / self.per_task), MAX_TASKS)
        partition_id = (col("shard") / self.per_task).cast("int") % n_tasks
        combined = union_all(
            df.withColumn("input", lit(input_idx))
            for input_idx, df in enumerate(inputs)
        )
        partitioned = combined.repartitionById(
            n_tasks, partition_id
        ).sortWithinPartitions("shard", "input")
        return map_partitions(
            partitioned.select("shard", "columns"), process_partition, schema
        )

    def _split_again(
        self, stride: int, _: int, batches: Iterator[Records]
    ) -> Iterator[Columns]:
        return (self._split(records, stride) for records in rebatch_records(batches))

    def _split(self, records: Records, stride: int) -> Columns:
        shards = self.of(records[0]) // stride * stride
        order = np.argsort(shards, kind="stable")
        shards, records = shards[order], [column.take(order) for column in records]
        starts, sizes = find_runs(shards)
        compressor = zstandard.ZstdCompressor(level=1)
        spans = map(slice, starts, starts + sizes)
        batches = [
            compress_columns(
                (column[span] for column in records), compressor, self.mixed
            )
            for span in spans
        ]
        return {"shard": shards[starts], "columns": batches}
