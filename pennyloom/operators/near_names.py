"""Find all pairs of names within an edit distance of two, without a cross join.

If a *target* is split into three segments, two edits leave at least one unchanged. A *probe* is therefore only
compared with targets that share a segment at about the same position (Li et al., "Pass-Join", 2011).
When many targets share a segment, such as the common suffix " market", the block is too large to compare
directly: both sides drop the shared segment and are blocked again on the remainder. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from pennyloom.operators.columns import union_all, with_computed_once
from pennyloom.operators.joins import join_per_group
from pennyloom.sources.scratch import materialize

MAX_EDITS = 2
BLOCK_SIZE = 200

_SEGMENTS = MAX_EDITS + 1

# Possible positions of an unchanged segment in a probe that is ``length_diff`` longer than the target. If segment i
# is the first match, at most i edits come before it and the rest after it, which bounds its ``shift``.
_PLACEMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_OWN_SEGMENTS = [(0, segment, 0) for segment in range(_SEGMENTS)]


def _with_blocking_keys(
    df: DataFrame, placements: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per valid placement, with its segment removed from ``rest`` and hashed into the ``block`` key."""
    rest = col("rest")
    length_diff, segment, shift = (col("placement")[i] for i in range(3))
    target_length = length(rest) - length_diff

    def get_segment_offset(index: Column) -> Column:
        return floor(index * target_length / _SEGMENTS).cast("int") + shift

    start = get_segment_offset(segment)
    end = get_segment_offset(segment + 1)
    exploded_df = df.withColumn(
        "placement", explode(lit([list(placement) for placement in placements]))
    )
    in_bounds_df = exploded_df.filter(
        (target_length >= 0) & (start >= 0) & (end <= length(rest))
    )
    # Hash collisions only add candidates, which the edit distance filter then drops.
    block = xxhash64(
        "block", target_length, segment, rest.substr(start + 1, end - start)
    )
    remainder = concat(left(rest, start), substr(rest, end + 1))
    return in_bounds_df.withColumns({"block": block, "rest": remainder}).drop(
        "placement"
    )


def find_fuzzy_pairs(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return pairs of rows with equal ``keys`` whose ``name`` differs by one or two edits.

    The result holds the rows as ``probe`` and ``target`` structs, along with their ``distance``. A pair that
    shares several segments appears more than once.
    """

    def init_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct("*").alias(side),
            xxhash64(*keys).alias("block"),
            col("name").alias("rest"),
        )

    probes = init_blocks(probes, "probe")
    targets = init_blocks(targets, "target")
    candidates = []
    while True:
        probes = _with_blocking_keys(probes, _PLACEMENTS)
        targets = _with_blocking_keys(targets, _OWN_SEGMENTS)
        # Targets that share all but two characters already match each other, so no blocking key can separate them.
        block_sizes = (
            targets.filter(length("rest") > MAX_EDITS).groupBy("block").count()
        )
        oversized_blocks = block_sizes.filter(col("count") > block_size).select("block")
        if oversized_blocks.isEmpty():
            candidates.append(probes.drop("rest").join(targets.drop("rest"), "block"))
            break
        oversized_blocks = materialize(oversized_blocks, "crowded-blocks")
        small_block_targets = join_per_group(
            targets, oversized_blocks, ["block"], "left_anti"
        )
        candidates.append(
            probes.drop("rest").join(small_block_targets.drop("rest"), "block")
        )
        probes = materialize(
            probes.join(oversized_blocks, "block", "left_semi").distinct(), "probes"
        )
        targets = materialize(
            targets.join(oversized_blocks, "block", "left_semi"), "targets"
        )

    keys_match = struct(*(f"probe.{key}" for key in keys)) == struct(
        *(f"target.{key}" for key in keys)
    )
    # Most candidates are self-matches, so drop them before computing the edit distance.
    pairs = (
        union_all(candidates)
        .select("probe", "target")
        .filter(col("probe.name") != col("target.name"))
    )
    scored_pairs = with_computed_once(
        pairs, "distance", levenshtein("probe.name", "target.name", MAX_EDITS)
    )
    return scored_pairs.filter((col("distance") > 0) & keys_match)
