"""Scalable ``lag`` and ``row_number`` for ordered series of any length.

A standard window sends an entire series to one task. These operators split a series into *range buckets* of
consecutive rows. Buckets are processed in parallel, and only their boundary rows or sizes are combined.
Results match the standard window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pennyloom.operators.columns import is_small, mark_for_shuffle_reuse

# Buckets are hash partitioned across tasks, so many are needed for an even distribution.
MIN_CUTS, MAX_CUTS = 511, 16_383

_BOUNDARIES_PER_TASK = 8
_SAMPLES_PER_BOUNDARY = 8
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _sample_range_boundaries(keys_df: DataFrame, num_boundaries: int) -> Column:
    """Return up to ``num_boundaries`` values of ``key`` as a sorted constant array, sampling one key per hash bucket."""
    key_hash = xxhash64("key")
    sample_size = num_boundaries * _SAMPLES_PER_BOUNDARY
    sample_df = (
        keys_df.groupBy(pmod(key_hash, sample_size))
        .agg(min_by("key", key_hash).alias("drawn"))
        .orderBy("drawn")
    )
    json_keys = [
        row[0]
        for row in sample_df.select(
            to_json("drawn", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).take(sample_size)
    ]
    boundaries_json = lit(f"[{','.join(json_keys[::_SAMPLES_PER_BOUNDARY])}]")
    return from_json(
        boundaries_json,
        ArrayType(keys_df.schema["key"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )


def range_bucket_id(df: DataFrame, *order: Column | str) -> Column:
    """Return a bucket id, non-decreasing in ascending ``order``, that splits ``df`` into ranges of similar size.

    Up to ``MAX_CUTS`` boundaries are spaced evenly over a sample of the actual keys, so a shared date or id prefix
    causes no skew. Sampling runs a job eagerly. The boundaries are then constants, so task retries are deterministic.
    """
    sort_cols = (F.col(col) if isinstance(col, str) else col for col in order)
    sort_key = struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_boundaries = min(max(_BOUNDARIES_PER_TASK * num_partitions, MIN_CUTS), MAX_CUTS)
    boundaries = _sample_range_boundaries(
        df.select(sort_key.alias("key")), num_boundaries
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= sort_key, index + step
        ).otherwise(index)

    # Binary search for the number of boundaries less than or equal to the row's sort key.
    return aggregate(
        lit([2**power for power in reversed(range(num_boundaries.bit_length()))]),
        lit(0),
        advance,
    )


def range_bucket_id_if_large(df: DataFrame, *order: Column | str) -> Column | None:
    """Return ``range_bucket_id``, or None if ``df`` is small enough to broadcast, which skips the sampling job."""
    return None if is_small(df) else range_bucket_id(df, *order)


def with_lags(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column | str],
    slicing: Column | None,
    lags: Mapping[str, tuple[Column | str, int]],
) -> DataFrame:
    """For each ``name: (value, n)`` in ``lags``, add a column with the value ``n`` rows earlier in the series.

    ``slicing`` is a bucket id such as ``range_bucket_id``. With ``max_lag`` the largest ``n``, only a bucket's first
    ``max_lag`` rows read from earlier buckets, and only its last ``max_lag`` rows are read by later ones. Only these
    boundary rows share a series-wide window. Without ``slicing``, a standard window is used.
    """
    if slicing is None:
        series_window = Window.partitionBy(*series).orderBy(*order)
        return df.withColumns(
            {
                name: lag(value, offset).over(series_window)
                for name, (value, offset) in lags.items()
            }
        )
    max_lag = max(offset for _, offset in lags.values())
    bucket_window = Window.partitionBy(*series, "_slice").orderBy(*order)
    is_head = row_number().over(bucket_window) <= max_lag
    is_tail = lead(lit(True), max_lag).over(bucket_window).isNull()
    bucketed_df = df.withColumn("_slice", slicing).withColumns(
        {
            name: lag(value, offset).over(bucket_window)
            for name, (value, offset) in lags.items()
        }
        # Interior rows already have their lags. A separate partition key keeps them out of the boundary rows' window.
        | {"_is_head": is_head, "_aside": when(~is_head & ~is_tail, F.hash("_slice"))}
    )
    boundary_window = Window.partitionBy(*series, "_aside").orderBy(*order)
    lag_cols = {
        name: when(
            F.col("_is_head"), lag(value, offset).over(boundary_window)
        ).otherwise(F.col(name))
        for name, (value, offset) in lags.items()
    }
    return bucketed_df.withColumns(lag_cols).drop("_slice", "_is_head", "_aside")


def with_row_number(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column | str],
    slicing: Column | None,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Number each series from 1 in the bigint column ``output_col``. If given, each row counts as ``weight`` rows.

    ``slicing`` must be non-decreasing in ``order``, with nulls first. A row's number is its position in its
    bucket plus the sizes of all preceding buckets. Without ``slicing``, a standard window is used.
    """

    def get_row_number(keys: Sequence[str]) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            (F.sum(weight) if weight else row_number())
            .over(running_window)
            .cast("long")
        )

    if slicing is None:
        return df.withColumn(output_col, get_row_number(series))
    # Struct fields use null-safe equality, so the join and the subsequent window can share the same keys.
    bucket_key = struct(struct(*series).alias("series"), slicing.alias("part"))
    bucketed_df = (
        mark_for_shuffle_reuse(df)
        .withColumn("_slice", bucket_key)
        .withColumn("_slice_hash", xxhash64("_slice"))
    )
    keys = ["_slice_hash", "_slice"]
    size = F.col("_size")
    offset_window = Window.partitionBy(
        xxhash64("_slice.series"), "_slice.series"
    ).orderBy("_slice.part")
    bucket_sizes = bucketed_df.groupBy(*keys).agg(
        F.sum(weight or lit(1)).alias("_size")
    )
    offsets = bucket_sizes.select(
        *keys, (F.sum(size).over(offset_window) - size).alias("_offset")
    )
    return (
        bucketed_df.join(offsets, keys)
        .withColumn(output_col, F.col("_offset") + get_row_number(keys))
        .drop(*keys, "_offset")
    )
