"""Cluster near-duplicate documents using SimHash and an exact Hamming distance search with pigeonring filtering.

Based on Qin and Xiao, "Pigeonring" (2018). The 64 bits are split into a ring of ``m`` segments. If two fingerprints
differ in at most ``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs
in at most ``l * d / m`` bits. With ``m = d + 1`` that first segment matches exactly, so candidates are bucketed by
segment value. Longer chains then prune the candidate pairs before the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from pennyloom.llm.arrays import unpack_list_array, sizes_to_offsets, ranges
from pennyloom.llm.linking import UnionFind, with_component
from pennyloom.llm.tasks import Columns, map_partitions, map_values, encode_utf8
from pennyloom.llm.words import LOWER_WHITESPACE_TO_SPACE, Words
from pennyloom.operators.columns import union_all
from pennyloom.session import configure
from pennyloom.sources.scratch import materialize

BITS = 64
SHINGLE_SEED = 42

_BUCKET_KEYS = ["start", "bucket"]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, LOWER_WHITESPACE_TO_SPACE)
    starts, ends, shingle_counts = words.shingles(shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(SHINGLE_SEED)),
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    bit_counts = np.array(
        [
            bits[start:stop].sum(axis=0, dtype=np.int32)
            for start, stop in pairwise(sizes_to_offsets(shingle_counts))
        ]
    )
    return pa.array(np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8"))


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_values(
        encode_utf8(text), lambda texts: _fingerprints(texts, shingle_words), "long"
    )


@dataclass(frozen=True)
class Pigeonring:
    """Pigeonring filter that splits fingerprints into a ring of ``max_distance + 1`` segments."""

    max_distance: int

    @property
    def segments(self) -> np.ndarray:
        """The bit mask of each segment."""
        boundaries = [
            BITS * i // (self.max_distance + 1) for i in range(self.max_distance + 2)
        ]
        return np.array(
            [(1 << high) - (1 << low) for low, high in pairwise(boundaries)], np.uint64
        )

    @property
    def chains(self) -> list[tuple[np.ndarray, int]]:
        """The masks (indexed by start segment) and distance threshold for each chain length from 2 to ``max_distance``."""
        num_segments = self.max_distance + 1
        masks = np.bitwise_or.accumulate(
            [np.roll(self.segments, -shift) for shift in range(num_segments)]
        )
        return [
            (masks[length - 1], length * self.max_distance // num_segments)
            for length in range(2, num_segments)
        ]

    def links(self, buckets: pa.RecordBatch) -> Columns:
        """Return edges connecting near-duplicates, comparing all pairs in each bucket, vectorized across buckets."""
        nodes, sizes = unpack_list_array(buckets["nodes"])
        fingerprints = unpack_list_array(buckets["fingerprints"])[0].view(np.uint64)
        start_segments = np.repeat(buckets["start"].to_numpy(), sizes)
        remaining_in_bucket = -ranges(1 - sizes, sizes)
        union_find = UnionFind(nodes)
        chains = self.chains
        active_indices = np.arange(len(nodes))
        for offset in count(1):
            candidates = active_indices = active_indices[
                remaining_in_bucket[active_indices] >= offset
            ]
            if not len(active_indices):
                break
            diff_bits = fingerprints[candidates] ^ fingerprints[offset:][candidates]
            for masks, threshold in chains:
                within_threshold = np.flatnonzero(
                    np.bitwise_count(diff_bits & masks[start_segments[candidates]])
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[np.bitwise_count(diff_bits) <= self.max_distance]
            union_find.link(matches, matches + offset)
        parents = union_find.least_linked()
        is_child = parents < union_find.nodes
        return {"node": union_find.nodes[is_child], "parent": parents[is_child]}


def _round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    single_bit_masks = lit(
        (np.uint64(1) << np.arange(BITS, dtype=np.uint64)).view(np.int64)
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _assign_bounded_buckets(
    distinct_df: DataFrame, ring: Pigeonring, bucket_size: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to size-limited buckets so that every near-duplicate pair shares at least one bucket.

    Oversized buckets are split repeatedly using the pigeonhole principle: the bits that vary within a bucket are
    distributed across ``max_distance + 1`` masks, and two near-duplicates must match under at least one mask.
    """
    hash_cols = col("mask"), col("fingerprint").bitwiseAND(col("mask"))
    bucketed_df = distinct_df.select(
        "*", posexplode(lit(ring.segments.view(np.int64))).alias("start", "mask")
    )
    bucketed_df = bucketed_df.withColumn("bucket", xxhash64(*hash_cols)).drop("mask")
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    # A bucket with more than 2**max_distance fingerprints has enough varying bits to give each mask at least one.
    is_oversized = col("size") > max(bucket_size, 2**ring.max_distance)
    while True:
        bucket_stats_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = materialize(
            bucket_stats_df.filter(is_oversized), "crowded-buckets"
        )
        if oversized_df.isEmpty():
            yield bucketed_df
            return
        yield bucketed_df.join(oversized_df, _BUCKET_KEYS, "left_anti")
        split_masks_df = oversized_df.select(
            *_BUCKET_KEYS,
            explode(_round_robin_masks(col("varying"), ring.max_distance + 1)).alias(
                "mask"
            ),
        )
        rebucketed_df = (
            bucketed_df.join(split_masks_df, _BUCKET_KEYS)
            .withColumn("bucket", xxhash64("bucket", *hash_cols))
            .drop("mask")
        )
        bucketed_df = materialize(rebucketed_df, "finer-buckets")


def hamming_classes(
    fingerprints_df: DataFrame, max_distance: int = 4, bucket_size: int = 2048
) -> DataFrame:
    """Label each ``doc_id`` and 64-bit ``fingerprint`` with the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The input is read twice and
    should be materialized. Fingerprints are deduplicated before the search, and ``bucket_size`` only affects
    performance, not the result.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    configure(fingerprints_df.sparkSession)
    ring = Pigeonring(max_distance)
    input_df = fingerprints_df.select("doc_id", "fingerprint")
    distinct_df = materialize(
        input_df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprints",
    )
    bucketed_df = union_all(_assign_bounded_buckets(distinct_df, ring, bucket_size))
    members_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        collect_list(struct("node", "fingerprint")).alias("members")
    )
    candidates_df = members_df.filter(size("members") > 1).select(
        "start",
        col("members.node").alias("nodes"),
        col("members.fingerprint").alias("fingerprints"),
    )
    edges_df = map_partitions(
        candidates_df,
        lambda batches: map(ring.links, batches),
        "node long, parent long",
    )
    components_df = with_component(
        distinct_df, materialize(edges_df, "near-fingerprints")
    )
    return input_df.join(components_df, "fingerprint", "left").select(
        *input_df.columns, "component_id"
    )


def simhash_classes(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its near-duplicate cluster.

    Null and empty texts have fingerprint 0 and are clustered normally. Duplicate rows are preserved. A row with a null
    ID adds no edges; it gets the component of a document with the same fingerprint, or null if there is none. Other
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints_df = documents.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    return hamming_classes(materialize(fingerprints_df, "simhashes"), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate cluster, preserving all columns.

    Rows are also deduplicated on ``doc_id`` and ``text``. Rows with a null ID cannot be ranked and are retained.
    """
    components_df = simhash_classes(documents, shingle_words, max_distance)
    # If several texts share an ID, keep them all unless every one is in a cluster with a lower ID.
    duplicates_df = (
        components_df.groupBy("doc_id")
        .agg(F.max("component_id").alias("least"))
        .filter(col("least") < col("doc_id"))
    )
    return (
        documents.join(duplicates_df, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .select(documents["*"])
    )
