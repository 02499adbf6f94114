"""Pack related documents into training sequences using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023). A first
pass computes BM25 weights over the whole corpus. The texts are then shuffled once into shards of bounded size, and each
shard is tokenized, indexed and packed by a single task, so that no two tasks compete for a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, make_valid_utf8, pmod, xxhash64

from pennyloom.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    mix64,
    sizes_to_offsets,
)
from pennyloom.llm.bm25 import (
    BUCKETS,
    CorpusWeights,
    InvertedIndex,
    hash_to_bucket,
    build_postings,
)
from pennyloom.llm.bpe import TOKEN_ID, Tokenizer
from pennyloom.llm.parcels import MAX_TASKS
from pennyloom.llm.tasks import (
    Columns,
    arrow_schema,
    select_id_and_text,
    map_partitions,
    map_values,
    text_chunks,
)
from pennyloom.llm.words import LOWER_ALPHANUMERIC, Words

PIECE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

SHARD_BYTES = 8 << 20

# Bytes added to each document's size, so that the shard size also bounds the number of documents per shard.
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class _BucketStats:
    """Statistics per word bucket: document frequency, and the documents, words and bytes assigned to it by MinHash."""

    holding: np.ndarray
    documents: np.ndarray
    words: np.ndarray
    sizes: np.ndarray


def _min_hash_buckets(words: Words) -> np.ndarray:
    """Return each text's MinHash bucket. Two texts share one with a probability close to their Jaccard similarity."""
    min_hashes = np.zeros(len(words.counts), np.uint64)
    min_hashes[words.counts > 0] = np.minimum.reduceat(
        words.hashes, words.offsets[:-1][words.counts > 0]
    )
    return hash_to_bucket(mix64(min_hashes))


def _collect_bucket_stats(texts: DataFrame) -> _BucketStats:
    """Aggregate bucket statistics over all documents, collecting at most ``BUCKETS`` rows to the driver."""
    stat_names = [field.name for field in fields(_BucketStats)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros((4, BUCKETS), np.int64)
        stats = _BucketStats(*totals)
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"], LOWER_ALPHANUMERIC)
            buckets = _min_hash_buckets(words)
            np.add.at(stats.holding, hash_to_bucket(build_postings(words)[0]), 1)
            np.add.at(stats.documents, buckets, 1)
            np.add.at(stats.words, buckets, words.counts)
            np.add.at(
                stats.sizes,
                buckets,
                pc.binary_length(chunk["text"]).to_numpy() + _DOCUMENT_OVERHEAD,
            )
        used_buckets = np.flatnonzero(totals.any(axis=0))
        yield {
            "bucket": used_buckets,
            **dict(zip(stat_names, totals[:, used_buckets], strict=True)),
        }

    counts = map_partitions(
        texts,
        count_partition,
        ", ".join(f"{name} long" for name in ["bucket", *stat_names]),
    )
    sums = (
        counts.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in stat_names))
        .toArrow()
    )
    totals = np.zeros((4, BUCKETS), np.int64)
    totals[:, sums["bucket"].to_numpy()] = [
        sums[name].to_numpy() for name in stat_names
    ]
    return _BucketStats(*totals)


def _with_shard(
    texts: DataFrame, bucket_sizes: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Add ``shard`` by hashing each document into its MinHash bucket's byte range and splitting every ``shard_bytes``.

    The ranges are contiguous. Similar documents tend to share a shard, while a large bucket spans as many as it needs.
    """
    offsets = texts.sparkSession.sparkContext.broadcast(sizes_to_offsets(bucket_sizes))

    def get_ranges(chunk: pa.Array) -> pa.Array:
        buckets = _min_hash_buckets(Words.of(chunk, LOWER_ALPHANUMERIC))
        return pa.StructArray.from_arrays(
            [offsets.value[buckets], offsets.value[buckets + 1]], ["start", "end"]
        )

    with_ranges = texts.withColumn(
        "stretch", map_values(col("text"), get_ranges, "struct<start: long, end: long>")
    )
    start = col("stretch.start")
    end = col("stretch.end")
    position = start + pmod(xxhash64("doc_id", "text"), end - start)
    return with_ranges.select(
        "doc_id", "text", floor(position / shard_bytes).cast("int").alias("shard")
    )


def _order_by_retrieval(
    index: InvertedIndex, lengths: list[int], sequence_length: int
) -> list[int]:
    """Order documents so that each sequence has a seed followed by its highest-ranked unused neighbours.

    A document that overflows a sequence seeds the next one. If none overflows, or a seed runs out of neighbours, the
    first unused document becomes the seed.
    """
    is_unused = np.ones(len(lengths), bool)
    unused_seeds = (doc_idx for doc_idx in range(len(lengths)) if is_unused[doc_idx])
    order, offset, neighbours = [], 0, iter(())
    while len(order) < len(lengths):
        neighbour = next(neighbours, None) if offset else None
        doc_idx = next(unused_seeds) if neighbour is None else neighbour
        is_unused[doc_idx] = False
        order.append(doc_idx)
        completed_sequences, offset = divmod(offset + lengths[doc_idx], sequence_length)
        if offset and (completed_sequences or neighbour is None):
            neighbours = index.neighbours(doc_idx, is_unused)
    return order


def _split_into_sequences(
    doc_ids: pa.Array, token_ids: pa.Array, sequence_length: int, first_sequence: int
) -> Columns:
    """Concatenate tokenized documents and split them into pieces at document and sequence boundaries."""
    data, byte_offsets = unpack_binary_array(token_ids)
    offsets = byte_offsets // TOKEN_ID.itemsize
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], sequence_length))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": np.diff(boundaries),
        "token_ids": to_binary_array(data.view(TOKEN_ID), boundaries),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "sequence_id": first_sequence + starts // sequence_length,
        "offset": starts % sequence_length,
    }


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 1024,
    eos_token_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences in which a seed document is followed by its BM25 neighbours.

    Each output row is one piece of a document: its ``token_ids``, its ``start`` among the document's ``doc_tokens``
    tokens, and its ``offset`` in sequence ``sequence_id``. Every token is in exactly one piece, and all sequences are
    full except the last of each shard. The entire seed is used as the query, and retrieval is limited to the seed's
    shard of about ``shard_bytes``.

    Each document ends with ``eos_token_id``, which is the only token of a null or empty text. Long texts span multiple
    sequences. Every row is packed, including duplicates and rows with a null ``doc_id``; ties go to the smaller id.
    Other columns are ignored, and empty input produces no rows.
    """
    texts = select_id_and_text(documents)
    stats = _collect_bucket_stats(texts.select("text"))
    weights = CorpusWeights.of(stats.holding, stats.documents.sum(), stats.words.sum())
    broadcast = texts.sparkSession.sparkContext.broadcast((tokenizer, weights))
    schema = arrow_schema(PIECE_SCHEMA)

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        encoder, corpus_weights = broadcast.value
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = rows["doc_id"].combine_chunks()
        shard_texts = rows["text"].combine_chunks()
        eos_bytes, separator = pa.array(
            [np.array(eos_token_id, TOKEN_ID).tobytes(), b""], pa.large_binary()
        )
        token_ids = pc.binary_join_element_wise(
            encoder.encode_batch(shard_texts), eos_bytes, separator
        )
        lengths = pc.binary_length(token_ids).to_numpy() // TOKEN_ID.itemsize
        index = InvertedIndex(Words.of(shard_texts, LOWER_ALPHANUMERIC), corpus_weights)
        order = _order_by_retrieval(index, lengths.tolist(), sequence_length)
        pieces = _split_into_sequences(
            doc_ids.take(order),
            token_ids.take(order),
            sequence_length,
            key[0].as_py() << 32,
        )
        return pa.table(pieces, schema=schema)

    valid_text = make_valid_utf8(col("text").cast("string")).cast("binary")
    sharded = _with_shard(texts, stats.sizes, shard_bytes).withColumn(
        "text", valid_text
    )
    n_tasks = min(int(stats.sizes.sum()) // shard_bytes + 1, MAX_TASKS)
    return (
        sharded.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )
