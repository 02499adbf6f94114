"""Helpers for running vectorized code in Spark tasks on size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from pennyloom.llm.arrays import find_runs
from pennyloom.sources.shipping import ship_library

CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A batch of output rows, as a mapping from column name to values.
Columns = dict[str, np.ndarray | pa.Array | list]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty strings."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text``, so other columns are not read and cannot collide with new ones."""
    return documents.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.select(F.sum(octet_length("text"))).first()[0] or 0


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group rows into chunks of about ``chunk_bytes``. An oversized value is never split."""
    starts, _ = find_runs(np.cumsum(pc.binary_length(values).to_numpy()) // chunk_bytes)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts, casting the output to ``schema``."""
    ship_library(df.sparkSession)
    target_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=target_schema) for columns in func(batches)
        )

    return df.mapInArrow(map_batches, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to each chunk of a DataFrame with a binary ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def map_values(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function to each chunk of a binary column without nulls."""
    ship_library(SparkSession.active())
    target_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[chunk]).cast(target_type)
                for chunk in chunk_slices(batch, chunk_bytes)
            ]
        )

    return arrow_udf(map_chunks, result_type)(values)
