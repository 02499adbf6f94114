"""Deduplicate substrings across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover modulo ``v`` is a set of residues whose differences give all residues (Burkhardt and Kärkkäinen,
2003). Any two positions can therefore be shifted into the cover by a common offset less than ``v``. As a result, two
identical windows share an anchor of ``window - v + 1`` words at the same offset, and anchors only need to be hashed at
cover positions. Only anchors found in multiple documents are expanded to their enclosing windows and compared again.

Both comparisons run map-side within each text chunk first, so only one document's occurrences of a key are shuffled to
that key's shard. This limits skew: a passage found in a third of all documents adds just one record per chunk to its
shard, and no document pairs are generated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from pennyloom.llm.arrays import (
    unpack_list_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    find_runs,
)
from pennyloom.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Records,
    Shards,
    concat_batches,
    rebatch_records,
)
from pennyloom.llm.tasks import (
    Columns,
    map_texts,
    shuffles_released,
    total_text_bytes,
    encode_utf8,
)
from pennyloom.llm.words import WHITESPACE_TO_SPACE, SPACE, Words
from pennyloom.operators.columns import quoted
from pennyloom.session import configure
from pennyloom.sources.scratch import materialize

TEXT_BYTES_PER_SHARD = 16 << 20

_CHUNK_BYTES = 4 << 20

# Vectorized predicate that selects occurrences, given each one's doc ID and the min and max doc IDs for its key.
Test = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _is_in_multiple_documents(
    _: np.ndarray, least: np.ndarray, greatest: np.ndarray
) -> np.ndarray:
    return least < greatest


def _is_in_earlier_document(
    doc_ids: np.ndarray, least: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return least < doc_ids


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues modulo ``period`` whose pairwise differences cover all residues."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _min_max_doc_ids(
    doc_ids: np.ndarray, key: np.ndarray, key_suffix: np.ndarray
) -> np.ndarray:
    """Return the minimum and maximum doc ID for each occurrence's key."""
    order = np.argsort(key)
    starts, sizes = find_runs(key[order], key_suffix[order])
    if (np.diff(key[order[starts]]) == 0).any():
        order = np.lexsort((key_suffix, key))
        starts, sizes = find_runs(key[order], key_suffix[order])
    bounds = np.empty((2, len(order)), np.int64)
    doc_ids = doc_ids[order]
    bounds[0, order] = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    bounds[1, order] = np.repeat(np.maximum.reduceat(doc_ids, starts), sizes)
    return bounds


def _span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, end)`` span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


@dataclass(frozen=True)
class _OccurrenceSearch:
    """Distributed search for key occurrences that satisfy a corpus-wide predicate.

    An occurrence consists of a 64-bit key with a 32-bit suffix, and a location: a ``doc_id``, a ``variant`` that
    distinguishes texts sharing an ID, and a position in the text.
    """

    shards: Shards
    test: Test

    def positions(
        self,
        texts_df: DataFrame,
        extract_occurrences: Callable[[pa.RecordBatch], Records],
        label: str,
    ) -> DataFrame:
        """Materialize the ``positions`` of matching occurrences for each ``doc_id`` and ``variant`` with a match."""
        # Shard assignment depends on an occurrence's chunk, so chunking must be deterministic across task retries.
        sorted_df = texts_df.sortWithinPartitions("doc_id")
        batches_df = map_texts(
            sorted_df,
            lambda chunk: self._send(*extract_occurrences(chunk)),
            PACKED_BATCH_SCHEMA,
            _CHUNK_BYTES,
        )
        matches_df = self.shards.map(
            [self.shards.delivered(batches_df)], self._settle, PACKED_BATCH_SCHEMA
        )
        schema = "doc_id long, variant int, positions array<int>"
        return materialize(
            self.shards.map(
                [self.shards.delivered(matches_df)], self._by_document, schema
            ),
            label,
        )

    def _send(
        self,
        key: np.ndarray,
        key_suffix: np.ndarray,
        doc_ids: np.ndarray,
        *location_cols: np.ndarray,
    ) -> Columns:
        """Evaluate the predicate within a chunk and partition its occurrences across shards.

        Occurrences above their key's minimum doc ID are already resolved, so they are partitioned by ID instead of key.
        """
        least, greatest = _min_max_doc_ids(doc_ids, key, key_suffix)
        is_pending = doc_ids == least
        key = np.where(is_pending, key, doc_ids.view(np.uint64))
        return self.shards.send(
            key,
            key_suffix * is_pending,
            self.test(doc_ids, least, greatest),
            doc_ids,
            *location_cols,
        )

    def _settle(self, _: int, batches: Iterator[Records]) -> Iterator[Columns]:
        """Evaluate the predicate across a shard and yield the matching locations.

        Only occurrences with their key's running minimum doc ID are buffered; all others satisfy both predicates.
        """
        pending = []
        for records in rebatch_records(batches):
            key, key_suffix, is_match, *location_cols = columns = concat_batches(
                [*pending, records]
            )
            least, greatest = _min_max_doc_ids(location_cols[0], key, key_suffix)
            is_match |= self.test(location_cols[0], least, greatest)
            is_pending = location_cols[0] == least
            pending = [[column[is_pending] for column in columns]]
            yield self.shards.send(*(column[~is_pending] for column in location_cols))
        _, _, is_match, *location_cols = pending[0]
        yield self.shards.send(*(column[is_match] for column in location_cols))

    @staticmethod
    def _by_document(_: int, batches: Iterator[Records]) -> Iterator[Columns]:
        location_cols = concat_batches(batches)
        order = np.lexsort(location_cols[::-1])
        distinct_indices, _ = find_runs(*(column[order] for column in location_cols))
        doc_ids, variants, positions = (
            column[order[distinct_indices]] for column in location_cols
        )
        starts, sizes = find_runs(doc_ids, variants)
        position_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), positions)
        yield {
            "doc_id": doc_ids[starts],
            "variant": variants[starts],
            "positions": position_lists,
        }


def _find_shared_anchors(
    texts_df: DataFrame, shards: Shards, window: int, period: int
) -> DataFrame:
    anchor_length = window - period + 1
    is_in_cover = np.isin(np.arange(period), difference_cover(period))

    def extract_anchors(chunk: pa.RecordBatch) -> Records:
        words = Words.of(chunk["text"], WHITESPACE_TO_SPACE)
        candidate_counts = np.where(
            words.counts >= window, words.counts - anchor_length + 1, 0
        )
        row_indices = sizes_to_row_indices(candidate_counts)
        positions = ranges(0, candidate_counts).astype(np.int32)
        cover_indices = np.flatnonzero(is_in_cover[positions % period])
        row_indices = row_indices[cover_indices]
        positions = positions[cover_indices]
        starts = words.offsets[row_indices] + positions
        # Anchors only generate candidate windows, so a 64-bit key and a single variant per doc ID are sufficient.
        zeros = np.zeros(len(row_indices), np.int8)
        return (
            words.phrase_hashes(starts, starts + anchor_length),
            zeros,
            chunk["doc_id"].to_numpy()[row_indices],
            zeros,
            positions,
        )

    return (
        _OccurrenceSearch(shards, _is_in_multiple_documents)
        .positions(texts_df, extract_anchors, "shared-anchors")
        .drop("variant")
    )


def _find_repeated_windows(
    anchored_df: DataFrame, shards: Shards, window: int, period: int
) -> DataFrame:
    def extract_candidate_windows(chunk: pa.RecordBatch) -> Records:
        words = Words.of(chunk["text"], WHITESPACE_TO_SPACE)
        positions, anchor_counts = unpack_list_array(chunk["positions"])
        row_indices = sizes_to_row_indices(anchor_counts)
        lower = np.maximum(positions - period + 1, 0)
        upper = np.minimum(positions, words.counts[row_indices] - window) + 1
        start_ranges = (words.offsets[row_indices] + np.stack([lower, upper]))[
            :, lower < upper
        ]
        starts = np.flatnonzero(_span_mask(len(words), *start_ranges))
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window))
        )
        key, key_suffix = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        doc_ids = chunk["doc_id"].to_numpy()[row_indices]
        variants = chunk["variant"].to_numpy()[row_indices]
        return (
            key,
            key_suffix.astype(np.uint32),
            doc_ids,
            variants,
            (starts - words.offsets[row_indices]).astype(np.int32),
        )

    return _OccurrenceSearch(shards, _is_in_earlier_document).positions(
        anchored_df, extract_candidate_windows, "repeated-windows"
    )


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove flagged words and their trailing whitespace, right-trimming the result if the last word is removed."""
    if not is_removed.any():
        return text
    is_whitespace = (
        np.frombuffer(b" " + text.translate(WHITESPACE_TO_SPACE), np.uint8) == SPACE
    )
    starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(starts, prepend=0, append=len(text))
    )
    filtered_text = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    return filtered_text.rstrip() if is_removed[-1] else filtered_text


def _remove_repeated_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(chunk["text"], WHITESPACE_TO_SPACE)
    positions, window_counts = unpack_list_array(chunk["positions"])
    starts = words.offsets[sizes_to_row_indices(window_counts)] + positions
    is_removed = _span_mask(len(words), starts, starts + window)
    masks = [is_removed[start:end] for start, end in pairwise(words.offsets)]
    removed_counts = [np.count_nonzero(mask) for mask in masks]
    texts = list(map(_remove_words, chunk["text"].to_pylist(), masks))
    return {
        "carried": chunk["carried"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": removed_counts,
    }


def _deduplicate_texts(
    documents: DataFrame, carried: list[str], window: int, period: int | None
) -> DataFrame:
    """Return each row's deduplicated ``text``, ``n_words``, ``n_removed`` and ``carried`` struct of passthrough columns."""
    period = period or max(
        size for size in (1, 3, 7, 13, 21, 31) if 2 * size <= max(window, 1) + 1
    )
    if not 1 <= period <= min(window, 31):
        raise ValueError(
            "the period must be from 1 to 31, and no longer than the window"
        )
    spark = configure(documents.sparkSession)
    text = encode_utf8("text")
    input_df = documents.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        F.hash(text).alias("variant"),
        struct(isnull("text").alias("text"), *map(quoted, carried)).alias("carried"),
    )
    keyed_df = input_df.drop("carried").filter(isnotnull("doc_id"))
    with shuffles_released(spark):
        shards = Shards.for_size(
            spark, total_text_bytes(keyed_df), TEXT_BYTES_PER_SHARD
        )
        anchors_df = _find_shared_anchors(
            keyed_df.drop("variant"), shards, window, period
        )
        duplicates_df = _find_repeated_windows(
            keyed_df.join(anchors_df, "doc_id"), shards, window, period
        )
    annotated_df = input_df.join(duplicates_df, ["doc_id", "variant"], "left").select(
        "carried", "text", "positions"
    )
    schema = f"{input_df.select('carried').schema.toDDL()}, text binary, n_words long, n_removed long"
    deduplicated_df = map_texts(
        annotated_df, lambda chunk: _remove_repeated_windows(chunk, window), schema
    )
    return deduplicated_df.withColumn(
        "text", when(~col("carried.text"), col("text").cast("string"))
    )


def deduplicate_substrings(
    documents: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, word counts ``n_words`` and ``n_removed``, and the remaining ``text``.

    Text is split on ASCII whitespace and words are compared without normalization. A word is removed if it belongs to
    a sequence of ``window`` words that also occurs in a document with a lower ID. All comparisons use 96-bit digests
    of the original input. The difference cover's ``period`` defaults to about half the window and only affects
    performance, not the result. The remaining text keeps its whitespace and line breaks.

    Null, empty and short texts are unchanged, as are duplicates within a single document. Rows sharing an ID are not
    deduplicated against each other, whether or not they are identical. Rows with a null ID pass through unchanged and
    do not affect other rows. Other columns are ignored, and empty input produces an empty result.
    """
    return _deduplicate_texts(documents, ["doc_id"], window, period).select(
        "carried.doc_id", "n_words", "n_removed", "text"
    )


def with_deduplicated_text(
    documents: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Replace ``text`` with the possibly empty result of ``deduplicate_substrings``, preserving all rows and columns."""
    deduplicated_df = _deduplicate_texts(
        documents,
        [name for name in documents.columns if name != "text"],
        window,
        period,
    )
    return deduplicated_df.select(
        [
            name if name == "text" else deduplicated_df["carried"][name].alias(name)
            for name in documents.columns
        ]
    )
