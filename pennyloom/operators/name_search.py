"""Match many search terms against many names without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from pennyloom.functions.patterns import contains_pattern, extract_literal_segments
from pennyloom.operators.columns import mark_for_shuffle_reuse, with_computed_once
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.salting import SALT, Salting

FEW_SEARCHES_THRESHOLD = 32

# The n-gram lengths used to index names.
_ANCHOR_LENGTHS = (0, 1, 2, 3, 5, 8, 13)


def _with_anchor(searches: DataFrame) -> DataFrame:
    """Add an ``anchor`` that every match must contain: the longest indexable prefix of the longest literal segment."""
    segments = transform(
        extract_literal_segments(col("search")),
        lambda x: struct(length(x), x.alias("run")),
    )
    longest_segment_df = with_computed_once(
        searches, "anchor", array_max(segments)["run"]
    )
    anchor_length = greatest(
        *(when(length("anchor") >= size, size) for size in _ANCHOR_LENGTHS)
    )
    return longest_segment_df.withColumn("anchor", left("anchor", anchor_length))


def _substrings(name: Column, lengths: Column) -> Column:
    """Return a name's distinct n-grams of the given lengths. A regex lookahead needs only one pass per length."""

    def extract_ngrams(size: int) -> Column:
        ngrams = (
            regexp_extract_all(name, lit(f"(?s)(?=(.{{{size}}}))"), 1)
            if size
            else lit([""])
        )
        return when(array_contains(lengths, size), ngrams).otherwise(array())

    return array_distinct(concat(*map(extract_ngrams, _ANCHOR_LENGTHS)))


def search_names(
    names: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    index_threshold: int = FEW_SEARCHES_THRESHOLD,
) -> DataFrame:
    """Return ``keys``, ``search`` and ``name`` for every name that matches the pattern ``%search%``.

    ``names`` has ``keys`` and ``name``; ``searches`` has ``keys`` and ``search``. Both are deduplicated.
    Groups with up to ``index_threshold`` searches compare every search with every name. Larger groups index
    their names by n-gram and compare each search only with the names that contain its anchor. Joins that need
    all the names in a group are salted to handle skew.
    """
    anchored_searches = _with_anchor(
        mark_for_shuffle_reuse(searches.select(*keys, "search").distinct())
    )
    lengths = collect_set(length("anchor")).alias("lengths")
    group_stats = mark_for_shuffle_reuse(
        anchored_searches.groupBy(*keys).agg(
            (count("*") > index_threshold).alias("indexed"), lengths
        )
    )
    is_indexed = col("indexed")
    probes = join_per_group(anchored_searches, group_stats, keys).select(
        *keys, "search", when(is_indexed, col("anchor")).otherwise("").alias("anchor")
    )
    anchors = when(
        is_indexed, _substrings(col("lower_name"), col("lengths"))
    ).otherwise(array(lit("")))
    distinct_names = mark_for_shuffle_reuse(
        names.filter(col("name").isNotNull()).select(*keys, "name").distinct()
    )
    salting = Salting(distinct_names, keys)
    is_empty_anchor = col("anchor") == ""
    name_index = (
        join_per_group(
            salting.dealt(distinct_names), salting.repeated(group_stats), [*keys, SALT]
        )
        .withColumn("lower_name", lower("name"))
        .select(*keys, SALT, "name", explode(anchors).alias("anchor"))
        .withColumn(SALT, when(is_empty_anchor, col(SALT)).otherwise(0))
    )
    candidates = name_index.join(
        salting.repeated(probes, only=is_empty_anchor), [*keys, "anchor", SALT]
    )
    return candidates.filter(contains_pattern(col("name"), col("search"))).select(
        *keys, "search", "name"
    )
