"""Joins that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

MAX_BROADCAST_KEYS = 2_000_000
SIEVE_SLOTS = 1 << 20


def join_per_group(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group-level aggregates, treating null keys as equal.

    Spark splits a skewed join partition only when both sides read directly from a shuffle, and an aggregate
    on the same keys is already partitioned for the join. Packing the join keys into a struct forces that
    shuffle, so the rows of a hot key are spread across many tasks.
    """
    # Spark sorts on an 8-byte prefix of the first key where possible, so lead with a hash to avoid prefix ties.
    join_cols = {"_group_hash": xxhash64(*keys), "_group": struct(*keys)}
    return (
        df.withColumns(join_cols)
        .join(aggregates.withColumns(join_cols).drop(*keys), list(join_cols), how)
        .drop(*join_cols)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    key_aliases = {name: f"_other_{name}" for name in keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def build_key_prefilter(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps all rows whose key is in ``lookup``, with possible false positives.

    The filter is a broadcast semi join on the 64-bit hashes of up to ``MAX_BROADCAST_KEYS`` distinct keys, and a no-op
    above that limit. Either way, rows with equal keys are kept or dropped together. ``lookup`` should be materialized
    or cached.
    """
    hashes = lookup.select(xxhash64(*keys).alias("_wanted"))
    if (
        lookup.count() > MAX_BROADCAST_KEYS
        and (hashes := hashes.distinct()).count() > MAX_BROADCAST_KEYS
    ):
        return lambda df: df
    return lambda df: df.join(
        broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with ``build_key_prefilter`` before a join with ``lookup``."""
    return build_key_prefilter(lookup, keys)(df)


def bloom_filter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter. Use instead of ``prefilter_by_keys`` when the key count grows with ``df``.

    Each ``lookup`` key's hash sets four bits in one of ``SIEVE_SLOTS`` 64-bit slots. The slots are broadcast, and rows
    with any of their bits unset are dropped. There are no false negatives; false positives increase as the slots fill.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    slot = pmod(key_hash, lit(SIEVE_SLOTS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        lookup.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (slot == col("_slot")) & (mask.bitwiseAND(bitwise_not("_bits")) == 0),
        "left_semi",
    )
