"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) for quality filtering.

A context is the sequence of words before a token. The tree keeps every context, however rare, whose next-word
distribution diverges from that of its parent (the context without its oldest word). A token is predicted from the
longest retained context, with Witten-Bell smoothing through its ancestors down to additively smoothed unigram counts.

The number of contexts grows with the corpus, so contexts and their counts are stored in a table of subtrees
(``twigs``), sharded by context. Only the trunk is broadcast: the contexts frequent enough to cause shard skew. Its
next-word counts are sharded by word, with frequent words salted across many shards. The trunk cutoff does not affect
which contexts are retained. A token's stem is its longest matching context in the trunk. Words and contexts are
identified by 63-bit and 64-bit hashes, respectively.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property, partial
from secrets import randbits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, pmod, xxhash64

from pennyloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    find_runs,
)
from pennyloom.llm.lookups import HashIndex, find_sorted_indices, sort_with_indices
from pennyloom.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    SMALL_INT_LIMIT,
    Records,
    Shards,
    concat_batches,
    rebatch_records,
    decompress_columns,
    compress_columns,
)
from pennyloom.llm.tasks import (
    Columns,
    chunk_slices,
    select_id_and_text,
    map_partitions,
    map_texts,
    shuffles_released,
    total_text_bytes,
    text_chunks,
)
from pennyloom.llm.twigs import (
    SubtreeTable,
    grow_subtrees,
    extend_context_hashes,
    prune_subtrees,
    smoothed_probabilities,
)
from pennyloom.llm.words import LOWER_WHITESPACE_TO_SPACE, Words
from pennyloom.operators.columns import union_all
from pennyloom.sources.scratch import materialize, temporary_results

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

TOKENS_PER_SHARD = 4_000_000

# Contexts that precede this fraction of all tokens go in the trunk, which holds fewer than ``_TRUNK_SIZE`` contexts.
TRUNK_SHARE = 2e-5
_TRUNK_SIZE = 1 << 20

# Subtree records carry their context words and are not pre-aggregated, so subtrees get this many times more shards.
_SUBTREE_SHARDS_PER_SHARD = 4

# Starting a Python task costs about as much as serving one shard's queries, so each task handles several shards.
_SHARDS_PER_TASK = 2

# A large corpus is processed in several passes, each freeing its temporary files before the next. Once the pass limit
# is reached, the passes get larger. The scoring limit rises with the fraction of tokens that need a subtree lookup.
TOKENS_PER_FITTING_PASS = 16_000_000
_MOST_FITTING_PASSES = 2
BYTES_PER_SCORING_PASS = 64 << 20
_MOST_SCORING_PASSES = (2, 8)

_BLOCK_BYTES = 6 << 20

# A task processes its block or shard in chunks of these sizes to keep intermediate arrays small.
_PIECE_BYTES, _PIECE_RECORDS = 1 << 18, 1 << 17

# Bloom filter size per subtree shard, and the maximum total size across all shards.
_SIEVE_BYTES = 1 << 16
_MOST_SIEVE_BYTES = 16 << 20

_ROOT = 0

# End-of-text token, which also serves as the start marker before a text's first word.
_END_TOKEN = np.uint64(0)

# Flag bit set on the keys of rare words.
_RARE = np.uint64(1 << 63)

# A frequent word gets this many salted keys for each shard that its tokens would fill.
_KEYS_PER_SHARD = 4


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into a flat array of token hashes and a token count per text."""
    words = Words.of(texts, LOWER_WHITESPACE_TO_SPACE)
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), words.counts + 1


def _map_token_chunks(
    texts: pa.Array, func: Callable[[np.ndarray, np.ndarray], Records]
) -> Records:
    """Apply ``func`` to the ``_tokens`` output of each chunk of whole texts and concatenate the results."""
    return concat_batches(
        func(*_tokens(texts[chunk])) for chunk in chunk_slices(texts, _PIECE_BYTES)
    )


def _chunk_by_key(*records: np.ndarray) -> Iterator[Records]:
    """Split records sorted by their first column into one or more chunks, keeping equal keys together."""
    boundaries = np.unique(
        np.searchsorted(records[0], records[0][_PIECE_RECORDS::_PIECE_RECORDS])
    )
    return zip(*(np.split(column, boundaries) for column in records), strict=True)


def _hash_unigram_contexts(tokens: np.ndarray) -> np.ndarray:
    """Hash each token as a one-word context. The offset keeps the end token from colliding with the root."""
    return tokens + GOLDEN_GAMMA


def _extend_contexts(
    tokens: np.ndarray, positions: np.ndarray, contexts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the ``length``-token contexts at ``positions`` by one token, dropping any that reach their text's start.

    Returns the remaining positions with their original and extended contexts. Index -1 wraps around to the last
    text's end token, which serves as the first text's start marker.
    """
    if not length:
        return positions, contexts, _hash_unigram_contexts(tokens.take(positions - 1))
    can_extend = tokens.take(positions - length) != _END_TOKEN
    positions = positions[can_extend]
    contexts = contexts[can_extend]
    return (
        positions,
        contexts,
        extend_context_hashes(contexts, tokens.take(positions - (length + 1))),
    )


@dataclass(frozen=True, eq=False)
class ContextTree:
    """A tree stored as hash and parent arrays indexed by context ID. The root has ID 0 and is its own parent."""

    hashes: np.ndarray
    parents: np.ndarray
    depth: int

    @cached_property
    def _numbers(self) -> HashIndex:
        return HashIndex(self.hashes)

    @cached_property
    def branches(self) -> np.ndarray:
        """The unigram ancestor (most recent word) of each context. The root maps to itself."""
        branches = np.arange(len(self.parents))
        for _ in range(self.depth):
            branches = np.where(
                self.parents[branches] == _ROOT, branches, self.parents[branches]
            )
        return branches

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each context in tokens."""
        lengths = np.zeros(len(self.parents), np.int64)
        for _ in range(self.depth):
            lengths[1:] = lengths[self.parents[1:]] + 1
        return lengths

    def of_one_word(self, tokens: np.ndarray) -> np.ndarray:
        """Return the ID of each token as a unigram context, or -1 if it is not in the tree."""
        return self._numbers.places(_hash_unigram_contexts(tokens))

    def longest(self, tokens: np.ndarray, unigram_ids: np.ndarray) -> np.ndarray:
        """Return the longest context matching the words before each token, given the IDs from ``of_one_word``."""
        matches = np.maximum(np.roll(unigram_ids, 1), _ROOT)
        positions = np.flatnonzero(matches > _ROOT)
        hashes = self.hashes[matches[positions]]
        for length in range(1, self.depth):
            positions, _, hashes = _extend_contexts(tokens, positions, hashes, length)
            context_ids = self._numbers.places(hashes)
            found = np.flatnonzero(context_ids > _ROOT)
            positions = positions[found]
            hashes = hashes[found]
            matches[positions] = context_ids[found]
        return matches

    def nearest_kept(self, is_selected: np.ndarray) -> np.ndarray:
        """Map each context to its longest suffix among the selected contexts and their ancestors."""
        is_retained = is_selected.copy()
        is_retained[_ROOT] = True
        for _ in range(self.depth):
            is_retained[self.parents[is_retained]] = True
        nearest = np.arange(len(is_retained))
        for _ in range(self.depth):
            nearest = np.where(is_retained[nearest], nearest, self.parents[nearest])
        return nearest


@dataclass(frozen=True, eq=False)
class _WordShardKeys:
    """Assigns shard keys to words. A rare word has a single key, its hash.

    A word that is itself a context in the tree would skew its shard, so it is salted into ``spreads`` keys using the
    preceding word. A context shares that word with all its ancestors except the root, so their counts are co-located.
    Its root count is not stored: it equals the number of tokens that followed the word, which every task already has.
    """

    tree: ContextTree
    spreads: np.ndarray

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded word and the longest matching context for each token.

        A frequent word is encoded as its unigram context ID, and a rare word as its key, which is negative.
        """
        ids = self.tree.of_one_word(tokens)
        return ids + (ids < 0) * (
            (tokens | _RARE).view(np.int64) + 1
        ), self.tree.longest(tokens, ids)

    def keys(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the shard key for each (word, context) pair."""
        frequent = np.flatnonzero(words > _ROOT)
        keys = words.copy()
        ids = words.take(frequent)
        branches = self.tree.branches.take(contexts.take(frequent))
        keys[frequent] = ids * _TRUNK_SIZE + branches.astype(
            np.uint32
        ) % self.spreads.take(ids).astype(np.uint32)
        return keys.view(np.uint64)


@dataclass(frozen=True, eq=False)
class _RareWordEncoder:
    """Dictionary-encodes the most common rare words as IDs starting at ``first`` to shrink the subtree shuffle."""

    first: int
    keys: np.ndarray

    @cached_property
    def _numbers(self) -> HashIndex:
        return HashIndex(self.keys)

    def shortened(self, words: np.ndarray) -> np.ndarray:
        """Encode words for the subtrees. Rare words outside the dictionary keep their hash."""
        rare = np.flatnonzero(words < 0)
        words = words.astype(np.uint64)
        indices = self._numbers.places(words[rare])
        found = np.flatnonzero(indices >= 0)
        words[rare[found]] = indices[found] + self.first
        return words

    def in_full(self, words: np.ndarray) -> np.ndarray:
        """Decode words encoded by ``shortened``."""
        encoded = np.flatnonzero(words.view(np.int64) >= self.first)
        words = words.copy()
        words[encoded] = self.keys[words[encoded] - self.first]
        return words.view(np.int64)


@dataclass(frozen=True, eq=False)
class _ContextBloomFilter:
    """A single-hash Bloom filter with one bitmap row per subtree shard. An unset bit proves a context is absent."""

    rows: np.ndarray

    @staticmethod
    def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
        return ((hashes >> 32) * (8 * size) >> 32).view(np.int64)

    @classmethod
    def row(cls, hashes: np.ndarray, size: int) -> bytes:
        """Build a bitmap of ``size`` bytes from one shard's context hashes."""
        is_set = np.zeros(8 * size, bool)
        is_set[cls._bits(hashes, size)] = True
        return np.packbits(is_set, bitorder="little").tobytes()

    @property
    def fullness(self) -> float:
        """The false positive rate, which equals the fraction of bits set."""
        return np.bitwise_count(self.rows).mean() / 8

    def passing(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the contexts that may be present in their shards."""
        size = self.rows.shape[1]
        bits = self._bits(hashes, size)
        bitmap_bytes = self.rows.take(shard_ids.astype(np.int64) * size + (bits >> 3))
        return np.flatnonzero(
            (bitmap_bytes >> (bits.astype(np.uint8) & 7) & 1).view(bool)
        )


class _SubtreeShards(Shards):
    """Shards of whole subtrees. A record's first column is its shard ID, which takes no space in a packed batch."""

    mixed = True

    def of(self, keys: np.ndarray) -> np.ndarray:
        return keys

    @property
    def sieve_bytes(self) -> int:
        """The size in bytes of each shard's Bloom filter row."""
        return min(_SIEVE_BYTES, math.ceil(_MOST_SIEVE_BYTES / self.count))

    def records(
        self,
        trunk: ContextTree,
        words: np.ndarray,
        stems: np.ndarray,
        token_counts: np.ndarray,
        part: int = 0,
        parts: int = 1,
        sieve: _ContextBloomFilter | None = None,
    ) -> Records:
        """Return a mask of the tokens whose context extends past the trunk, then their shard IDs, stems and words.

        Only tokens with ``shard_id % parts == part`` are included. If a Bloom filter (``sieve``) is given, a context
        is extended only while it passes the filter.
        """
        lengths = trunk.lengths.take(stems)
        padded = np.append(words[-1:].repeat(trunk.depth + 1), words)
        limits = np.minimum(ranges(1, token_counts), trunk.depth) - lengths
        starts = np.arange(trunk.depth, trunk.depth + len(words)) - lengths
        hashes = extend_context_hashes(trunk.hashes.take(stems), padded.take(starts))
        shards = super().of(hashes)
        if sieve:
            positions, match_lengths = np.arange(len(words)), np.zeros_like(limits)
            for step in range(1, trunk.depth + 1):
                hits = sieve.passing(shards.take(positions), hashes)
                positions = positions.take(hits)
                match_lengths[positions] = step
                hashes = extend_context_hashes(
                    hashes.take(hits), padded.take(starts.take(positions) - step)
                )
            limits = np.minimum(limits, match_lengths)
        is_selected = (limits > 0) & (shards - shards // parts * parts == part)
        positions = np.flatnonzero(is_selected)
        limits, starts, shards, stems, words = (
            col.take(positions) for col in (limits, starts, shards, stems, words)
        )
        # Past a context's extension limit, multiplying by the mask gives ``NO_WORD``.
        context_words = [
            padded.take(starts - step) * (limits > step) for step in range(trunk.depth)
        ]
        return [is_selected, shards, stems.astype(np.int32), words, *context_words]


def _to_step_columns(**batches: Columns) -> Columns:
    """Combine packed batches for several steps into one table, with a column per step so each reads only its own."""
    rows = [
        (step, columns)
        for step, batch in batches.items()
        for columns in batch["columns"]
    ]
    by_step = {
        target: [columns if step == target else None for step, columns in rows]
        for target in batches
    }
    return {
        "shard": [int(shard) for batch in batches.values() for shard in batch["shard"]],
        **by_step,
    }


def _build_step_schema(*steps: str) -> str:
    return ", ".join(["shard int", *(f"{step} array<binary>" for step in steps)])


def _select_step_batches(step: str, batches_df: DataFrame) -> DataFrame:
    return batches_df.where(isnotnull(step)).select(
        "shard", F.col(step).alias("columns")
    )


def _materialise_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then free its intermediate results and shuffle files."""
    outer_context = copy_context()
    with temporary_results(spark), shuffles_released(spark):
        return outer_context.run(materialize, build_df(), label)


def _count_key_context_pairs(
    keys: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (key, context) pairs, their counts, and the indices that sort the input."""
    pairs, vocabulary = pd.factorize(keys, sort=True, size_hint=len(keys) // 8)
    pairs *= _TRUNK_SIZE
    pairs += contexts
    pairs, order = sort_with_indices(pairs)
    starts, sizes = find_runs(pairs)
    pairs = pairs[starts]
    return (
        vocabulary[pairs // _TRUNK_SIZE],
        pairs.astype(np.int32) & _TRUNK_SIZE - 1,
        sizes,
        order,
    )


def _sum_pair_counts(
    keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> Records:
    keys, contexts, sizes, order = _count_key_context_pairs(keys, contexts)
    return (
        keys,
        contexts,
        np.diff(sizes_to_offsets(counts[order])[sizes_to_offsets(sizes)]),
    )


class _NextWordCounts:
    """Lookup table of one shard's next-word counts, sorted by key and context."""

    def __init__(
        self, keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> None:
        starts, sizes = find_runs(keys)
        self._vocabulary = pd.Index(keys[starts])
        self._pairs = sizes_to_row_indices(sizes) * _TRUNK_SIZE + contexts
        self._counts = np.append(counts, 0)
        self._at_root = np.append(counts[starts] * (contexts[starts] == _ROOT), 0)

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to the vocabulary codes used by ``count`` and ``at_root``."""
        return self._vocabulary.get_indexer(keys)

    def count(self, codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the number of times each word followed its context."""
        return self._counts[
            find_sorted_indices(self._pairs, codes * _TRUNK_SIZE + contexts)
        ]

    def at_root(self, codes: np.ndarray) -> np.ndarray:
        """Return the unigram count of each rare word."""
        return self._at_root[codes]


@dataclass(frozen=True, eq=False)
class _Smoothing:
    """Converts counts to probabilities, given the number of ``tokens`` and ``distinct`` words after each context."""

    tree: ContextTree
    tokens: np.ndarray
    distinct: np.ndarray
    pseudocount: float

    def at_root(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities, with one extra vocabulary entry for all unseen words."""
        return (counts + self.pseudocount) / (
            self.tokens[_ROOT] + self.pseudocount * (self.distinct[_ROOT] + 1)
        )

    def frequencies(
        self, table: _NextWordCounts, codes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the total count of each key's word across all contexts."""
        counts = table.at_root(codes)
        is_frequent = keys < _RARE
        counts[is_frequent] = self.tokens[keys[is_frequent] // _TRUNK_SIZE]
        return counts

    def probability(
        self,
        table: _NextWordCounts,
        codes: np.ndarray,
        frequencies: np.ndarray,
        contexts: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed probability of each word given its context, holding out ``left_out`` occurrences."""
        probs = self.at_root(frequencies - left_out)
        if len(non_root := np.flatnonzero(contexts != _ROOT)):
            codes = codes[non_root]
            contexts = contexts[non_root]
            counts = table.count(codes, contexts)
            parent_probs = self.probability(
                table,
                codes,
                frequencies[non_root],
                self.tree.parents[contexts],
                left_out,
            )
            probs[non_root] = smoothed_probabilities(
                counts,
                self.tokens[contexts],
                self.distinct[contexts],
                parent_probs,
                left_out,
            )
        return probs

    def gain_over_parent(
        self, keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the leave-one-out log-likelihood gain over the parent context, in nats, for each row of a shard."""
        table = _NextWordCounts(keys, contexts, counts)
        codes = table.codes(keys)
        frequencies = self.frequencies(table, codes, keys)
        parent_probs = self.probability(
            table, codes, frequencies, self.tree.parents[contexts], left_out=1
        )
        probs = smoothed_probabilities(
            counts,
            self.tokens[contexts],
            self.distinct[contexts],
            parent_probs,
            left_out=1,
        )
        return np.where(contexts == _ROOT, 0, counts * np.log(probs / parent_probs))


def _find_frequent_contexts(
    texts: DataFrame, depth: int, min_support: float
) -> tuple[ContextTree, np.ndarray]:
    """Return a tree with every context preceding at least ``min_support`` of the tokens, and the reported counts.

    Each block reports the contexts whose local support is at least half the threshold. Unreported occurrences then
    total less than half the threshold, so a frequent context's reported count covers the other half. At most
    ``2 / min_support`` contexts of each length qualify.
    """

    def find_locally_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_chunks(batches, _BLOCK_BYTES):
            (tokens,) = _map_token_chunks(block["text"], lambda tokens, _: [tokens])
            yield {"context": [_ROOT], "parent": [_ROOT], "tokens": [len(tokens)]}
            positions = np.arange(len(tokens))
            hashes = np.zeros(len(tokens), np.uint64)
            for length in range(depth):
                positions, parents, hashes = _extend_contexts(
                    tokens, positions, hashes, length
                )
                codes, distinct = pd.factorize(
                    hashes.view(np.int64), size_hint=len(hashes) // 4
                )
                counts = np.bincount(codes)
                parent_hashes = np.empty_like(distinct)
                parent_hashes[codes] = parents.view(np.int64)
                is_frequent = counts >= min_support / 2 * len(tokens)
                block_counts = {
                    "context": distinct,
                    "parent": parent_hashes,
                    "tokens": counts,
                }
                yield {
                    name: column[is_frequent] for name, column in block_counts.items()
                }
                # Apriori pruning: a context minus its newest word is the previous token's context, and no rarer.
                can_extend = np.zeros(len(tokens), bool)
                can_extend[positions] = is_frequent.take(codes)
                active = np.flatnonzero(
                    (can_extend & np.roll(can_extend, 1)).take(positions)
                )
                positions = positions.take(active)
                hashes = hashes.take(active)

    partials_df = map_partitions(
        texts, find_locally_frequent, "context long, parent long, tokens long"
    )
    sums_df = materialize(
        partials_df.groupBy("context", "parent").agg(F.sum("tokens").alias("tokens")),
        "contexts",
    )
    is_root = F.col("context") == _ROOT
    total = sums_df.where(is_root).select(F.sum("tokens")).first()[0] or 0
    frequent = (
        sums_df.where(~is_root & (F.col("tokens") >= min_support / 2 * total))
        .toArrow()
        .sort_by("context")
    )
    hashes, parents = (
        np.append(_ROOT, frequent[name].to_numpy()).view(np.uint64)
        for name in ("context", "parent")
    )
    return ContextTree(hashes, pd.Index(hashes).get_indexer(parents), depth), np.append(
        total, frequent["tokens"]
    )


def _count_next_words(
    texts: DataFrame, shard_keys: Broadcast[_WordShardKeys], shards: Shards
) -> DataFrame:
    """Count how often each word follows each context and materialize one packed batch per shard."""

    def assign_keys(tokens: np.ndarray, _: np.ndarray) -> Records:
        words, contexts = shard_keys.value.read(tokens)
        return shard_keys.value.keys(words, contexts), contexts.astype(np.int32)

    def count_block(block: pa.RecordBatch) -> Columns:
        keys, contexts, counts, _ = _count_key_context_pairs(
            *_map_token_chunks(block["text"], assign_keys)
        )
        return shards.send(keys, contexts, counts.astype(np.int32))

    def roll_up_counts(records: Records) -> Records:
        tree, levels = shard_keys.value.tree, [records]
        for _ in range(tree.depth):
            keys, contexts, counts = (
                column[levels[-1][1] != _ROOT] for column in levels[-1]
            )
            levels.append(_sum_pair_counts(keys, tree.parents[contexts], counts))
        keys, contexts, counts = _sum_pair_counts(*concat_batches(levels))
        is_stored = (contexts != _ROOT) | (keys >= _RARE)
        return [column[is_stored] for column in (keys, contexts, counts)]

    def merge_counts(shard: int, batches: Iterator[Records]) -> Iterator[Columns]:
        sums = []
        for records in rebatch_records(batches):
            sums = [concat_batches([*sums, records])]
            records.clear()
            sums = [_sum_pair_counts(*sums.pop())]
        # So far each token is counted only under its longest context; roll the counts up to all ancestors.
        yield {
            "shard": [shard],
            "columns": [
                compress_columns(
                    concat_batches(map(roll_up_counts, _chunk_by_key(*sums.pop())))
                )
            ],
        }

    empty_batch = lit(
        compress_columns(
            np.empty(0, dtype) for dtype in (np.uint64, np.int32, np.int32)
        )
    )
    all_shards_df = texts.sparkSession.range(shards.count).select(
        F.col("id").cast("int"), empty_batch
    )
    batches_df = shards.delivered(
        map_texts(texts, count_block, PACKED_BATCH_SCHEMA, _BLOCK_BYTES)
    )
    return materialize(
        shards.map(
            [all_shards_df.toDF(*batches_df.columns), batches_df],
            merge_counts,
            PACKED_BATCH_SCHEMA,
        ),
        "next-words",
    )


def _decompress_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    return (
        decompress_columns(columns.as_py())
        for batch in batches
        for columns in batch["columns"]
    )


def _sum_by_context(
    next_words_df: DataFrame, size: int, metric: Callable[..., np.ndarray]
) -> list[np.ndarray]:
    """Return the sum of ``metric(keys, contexts, counts)`` and the distinct word count for each context."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(size)
        distinct = np.zeros(size, np.int64)
        for keys, contexts, counts in (
            chunk
            for shard in _decompress_counts(batches)
            for chunk in _chunk_by_key(*shard)
        ):
            sums += np.bincount(contexts, metric(keys, contexts, counts), size)
            distinct += np.bincount(contexts, minlength=size)
        yield {"context": np.arange(size), "sum": sums, "distinct": distinct}

    partials_df = map_partitions(
        next_words_df, aggregate_partition, "context long, sum double, distinct long"
    )
    names = ("sum", "distinct")
    totals = (
        partials_df.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    return [
        np.bincount(totals["context"].to_numpy(), totals[name].to_numpy(), size)
        for name in names
    ]


def _count_context_totals(
    next_words_df: DataFrame, tree: ContextTree
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens and distinct words that followed each context."""
    tokens, distinct = _sum_by_context(
        next_words_df, len(tree.hashes), lambda keys, contexts, counts: counts
    )
    frequent_words = np.flatnonzero(tree.parents == _ROOT)[1:]
    tokens[_ROOT] += tokens[frequent_words].sum()
    distinct[_ROOT] += len(frequent_words)
    return tokens, distinct


def _build_rare_word_encoder(
    next_words_df: DataFrame, tree: ContextTree, shards: Shards
) -> _RareWordEncoder:
    """Build an encoder for each shard's most common rare words, evenly splitting the small IDs unused by the trunk."""
    ids_per_shard = max(SMALL_INT_LIMIT - len(tree.hashes), 0) // shards.count

    def select_top_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, contexts, counts in _decompress_counts(batches):
            rare = np.flatnonzero(contexts == _ROOT)
            yield {
                "key": keys[rare[np.argsort(-counts[rare])[:ids_per_shard]]].view(
                    np.int64
                )
            }

    keys = (
        map_partitions(next_words_df, select_top_rare_words, "key long")
        .toArrow()["key"]
        .to_numpy()
    )
    return _RareWordEncoder(len(tree.hashes), np.sort(keys).view(np.uint64))


def _fit_subtrees(
    texts: DataFrame,
    next_words_df: DataFrame,
    trunk: Broadcast[tuple[_WordShardKeys, _RareWordEncoder, _Smoothing]],
    word_shards: Shards,
    shards: _SubtreeShards,
    passes: Callable[[np.ndarray, np.ndarray], np.ndarray],
    part: int,
    parts: int,
) -> DataFrame:
    """Fit the subtrees in this ``part`` and return one packed batch for each shard that retains any contexts.

    Each row also holds the number of ``contexts``, their ``stems``, the number of ``tokens`` that followed them and
    the shard's Bloom filter row (``sieve``).
    """

    def build_records(tokens: np.ndarray, token_counts: np.ndarray) -> Records:
        shard_keys, encoder, _ = trunk.value
        words, stems = shard_keys.read(tokens)
        return shards.records(
            shard_keys.tree, encoder.shortened(words), stems, token_counts, part, parts
        )[1:]

    def partition_block(block: pa.RecordBatch) -> Columns:
        return shards.send(*_map_token_chunks(block["text"], build_records))

    def generate_candidates(
        shard: int, batches: Iterator[Records]
    ) -> Iterator[Columns]:
        (shard_keys, encoder, _), (shard_ids, *records) = trunk.value, concat_batches(
            batches
        )
        stems, words, *_ = candidates = grow_subtrees(shard_keys.tree.hashes, *records)
        query_ids = np.arange(len(stems), dtype=np.int32)
        queries = word_shards.send(
            shard_keys.keys(encoder.in_full(words), stems),
            stems,
            shard_ids[: len(stems)],
            query_ids,
        )
        yield _to_step_columns(
            questions=queries,
            candidates={"shard": [shard], "columns": [compress_columns(candidates)]},
        )

    def look_up_probs(_: int, batches: Iterator[Records]) -> Iterator[Columns]:
        (_, _, smoothing), table = trunk.value, _NextWordCounts(*next(batches))
        for keys, stems, source_shards, query_ids in rebatch_records(
            batches, _PIECE_RECORDS
        ):
            codes = table.codes(keys)
            frequencies = smoothing.frequencies(table, codes, keys)
            yield shards.send(
                source_shards,
                query_ids,
                smoothing.probability(table, codes, frequencies, stems, left_out=1),
            )

    def prune(shard: int, batches: Iterator[Records]) -> Iterator[Columns]:
        candidates = next(batches)
        stem_probs = np.empty(len(candidates[0]))
        for _, query_ids, probs in batches:
            stem_probs[query_ids] = probs
        table, stems = prune_subtrees(candidates, stem_probs, passes)
        if len(stems):
            hashes, _, _, counts, _ = table
            bitmap = _ContextBloomFilter.row(hashes, shards.sieve_bytes)
            summary = {
                "contexts": [len(hashes)],
                "stems": [stems],
                "tokens": [counts.sum()],
                "sieve": [bitmap],
            }
            yield {"shard": [shard], "columns": [compress_columns(table)], **summary}

    tokens_df = shards.delivered(
        map_texts(texts, partition_block, PACKED_BATCH_SCHEMA, _BLOCK_BYTES)
    )
    candidates_df = materialize(
        shards.map(
            [tokens_df],
            generate_candidates,
            _build_step_schema("questions", "candidates"),
        ),
        "candidates",
    )
    probs_df = word_shards.map(
        [
            next_words_df,
            word_shards.delivered(_select_step_batches("questions", candidates_df)),
        ],
        look_up_probs,
        PACKED_BATCH_SCHEMA,
    )
    inputs = [
        _select_step_batches("candidates", candidates_df),
        shards.delivered(probs_df),
    ]
    return shards.map(
        inputs,
        prune,
        f"{PACKED_BATCH_SCHEMA}, contexts long, stems array<int>, tokens long, sieve binary",
    )


class _ScoreAccumulator:
    """Accumulates per-text scores for one block, given each token's query ID. Trunk results must arrive first."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        null_mask: np.ndarray,
        token_counts: np.ndarray,
        questions: np.ndarray,
    ) -> None:
        self._texts = {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "n_tokens": token_counts,
        }
        self._offsets = sizes_to_offsets(token_counts)
        self._questions = questions
        self._counts, self._scores = (
            np.zeros(questions.max() + 1, dtype) for dtype in (np.int64, np.float32)
        )
        self._refinements = np.zeros(len(token_counts))

    def take(self, query_ids: np.ndarray, *results: np.ndarray) -> None:
        """Merge a batch of query results so that it does not have to stay in memory."""
        if query_ids[0] >= 0:
            self._counts[query_ids], self._scores[query_ids] = results
            return
        positions, (bases, weights) = ~query_ids, results
        stem_scores = self._scores[self._questions[positions]].astype(np.float64)
        text_indices = np.searchsorted(self._offsets, positions, "right") - 1
        np.add.at(
            self._refinements,
            text_indices,
            np.log10(bases + weights * 10**stem_scores) - stem_scores,
        )

    def sums(self, smoothing: _Smoothing) -> Columns:
        """Return the per-text totals as columns matching ``SCORES_SCHEMA``."""

        def sum_by_text(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
            return np.add.reduceat(
                values.take(self._questions), self._offsets[:-1], dtype=dtype
            )

        return self._texts | {
            "n_known": sum_by_text(self._counts > 0, np.int64),
            "base_score": sum_by_text(np.log10(smoothing.at_root(self._counts))),
            "score": sum_by_text(self._scores) + self._refinements,
        }


@dataclass(frozen=True, eq=False)
class _Scorer:
    """Implements the scoring steps. Trunk queries are deduplicated by (word, context) within each block."""

    nearest_kept: np.ndarray
    filing: _WordShardKeys
    shorthand: _RareWordEncoder
    smoothing: _Smoothing
    word_shards: Shards
    twig_shards: _SubtreeShards
    sieve: _ContextBloomFilter
    block_shards: Shards

    def _questions(self, tokens: np.ndarray, token_counts: np.ndarray) -> Records:
        words, stems = self.filing.read(tokens)
        contexts = self.nearest_kept[stems]
        encoded = self.shorthand.shortened(words)
        subtree_records = self.twig_shards.records(
            self.filing.tree, encoded, stems, token_counts, sieve=self.sieve
        )
        return [
            token_counts,
            self.filing.keys(words, contexts),
            contexts.astype(np.int32),
            *subtree_records,
        ]

    def ask(self, block: pa.RecordBatch) -> Columns:
        """Build a block's trunk and subtree queries, plus a layout that maps each token to its trunk query."""
        block_id = np.array([randbits(64)], np.uint64)
        token_counts, keys, contexts, needs_subtree, *subtree_queries = (
            _map_token_chunks(block["text"], self._questions)
        )
        positions = np.flatnonzero(needs_subtree).astype(np.int32)
        subtree_queries = self.twig_shards.send(
            *subtree_queries, positions, block_id.repeat(len(positions))
        )
        keys, contexts, sizes, order = _count_key_context_pairs(keys, contexts)
        query_ids = np.arange(len(keys), dtype=np.int32)
        token_query_ids = np.empty(len(order), np.int32)
        token_query_ids[order] = query_ids.repeat(sizes)
        doc_ids = np.asarray(block["doc_id"].fill_null(0))
        null_mask = np.asarray(block["doc_id"].is_null())
        layout = block_id, doc_ids, null_mask, token_counts, token_query_ids
        return _to_step_columns(
            trunk=self.word_shards.send(
                keys, contexts, block_id.repeat(len(keys)), query_ids
            ),
            twigs=subtree_queries,
            layout={
                "shard": self.block_shards.of(block_id),
                "columns": [compress_columns(layout)],
            },
        )

    def answer(self, batches: Iterator[Records]) -> Iterator[Columns]:
        """Yield each queried word's frequency and conditional log10 probability. The shard's counts must come first."""
        table = _NextWordCounts(*next(batches))
        for keys, contexts, block_ids, query_ids in rebatch_records(
            batches, _PIECE_RECORDS
        ):
            codes = table.codes(keys)
            frequencies = self.smoothing.frequencies(table, codes, keys)
            scores = np.log10(
                self.smoothing.probability(table, codes, frequencies, contexts)
            ).astype(np.float32)
            yield self.block_shards.send(block_ids, query_ids, frequencies, scores)

    def refine(self, batches: Iterator[Records]) -> Iterator[Columns]:
        """Yield probability adjustments for tokens that match a subtree context. The subtree table must come first.

        Token positions in the block layout are returned bitwise inverted to distinguish these from trunk results.
        """
        table = SubtreeTable(*next(batches))
        for _, stems, *words, positions, block_ids in rebatch_records(
            batches, _PIECE_RECORDS
        ):
            found, *terms = table.predict(self.filing.tree.hashes[stems], *words)
            yield self.block_shards.send(
                block_ids[found],
                ~positions[found],
                *(term.astype(np.float32) for term in terms),
            )

    def add_up(self, batches: Iterator[Records]) -> Iterator[Columns]:
        """Aggregate the blocks' scores by text. Batches must be ordered: layouts, trunk results, subtree results."""
        accumulators: dict[int, _ScoreAccumulator] = {}
        for block_ids, *columns in batches:
            starts, _ = find_runs(block_ids)
            groups = zip(
                *(np.split(column, starts[1:]) for column in columns), strict=True
            )
            for block_id, group in zip(block_ids[starts].tolist(), groups, strict=True):
                if block_id in accumulators:
                    accumulators[block_id].take(*group)
                else:
                    accumulators[block_id] = _ScoreAccumulator(*group)
        return (
            accumulator.sums(self.smoothing) for accumulator in accumulators.values()
        )


@dataclass(frozen=True, eq=False)
class SuffixTree:
    """A fitted model: trunk counts, subtrees, and masks of the trunk contexts that passed pruning or have subtrees."""

    passed: np.ndarray
    has_twigs: np.ndarray
    filing: _WordShardKeys
    shorthand: _RareWordEncoder
    smoothing: _Smoothing
    next_words: DataFrame
    shards: Shards
    twigs: DataFrame
    twig_shards: _SubtreeShards

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        depth: int = 4,
        *,
        min_odds: float = 400_001,
        min_divergence: float = 0.01,
        pseudocount: float = 0.1,
    ) -> SuffixTree:
        """Fit on all tokens: words split on ASCII whitespace with A-Z lowercased, plus one end token per document.

        A context of up to ``depth`` tokens is retained if its Kullback-Leibler divergence from its parent is at least
        ``min_divergence`` nats. To guard against overfitting, the estimate uses leave-one-out counts, and each
        context's total gain is penalized by the log of ``min_odds``, which must be greater than 1.

        Null texts are treated as empty, and duplicate rows are each counted. With no documents, every token has
        probability 1.
        """
        if min_odds <= 1 or min_divergence < 0:
            raise ValueError(
                "min_odds must be above 1, and min_divergence must not be negative"
            )

        def is_significant(gains: np.ndarray, tokens: np.ndarray) -> np.ndarray:
            return gains - np.log(min_odds) >= min_divergence * tokens

        spark = documents.sparkSession
        texts = select_id_and_text(documents).select("text")
        with temporary_results(spark), shuffles_released(spark):
            trunk, approx_counts = _find_frequent_contexts(
                texts, depth, max(TRUNK_SHARE, 2 * depth / (_TRUNK_SIZE - 2))
            )
        total = int(approx_counts[_ROOT])
        shards = Shards.for_size(spark, total, TOKENS_PER_SHARD, _SHARDS_PER_TASK)
        shard_keys = _WordShardKeys(
            trunk, spreads=_KEYS_PER_SHARD * approx_counts // TOKENS_PER_SHARD + 1
        )
        with shuffles_released(spark):
            next_words_df = _count_next_words(
                texts, spark.sparkContext.broadcast(shard_keys), shards
            )
        tokens, distinct = _count_context_totals(next_words_df, trunk)
        smoothing = _Smoothing(trunk, tokens, distinct, pseudocount)
        gains, _ = _sum_by_context(
            next_words_df, len(tokens), smoothing.gain_over_parent
        )

        shards_per_task = _SUBTREE_SHARDS_PER_SHARD * _SHARDS_PER_TASK
        subtree_shards = _SubtreeShards.for_size(
            spark, _SUBTREE_SHARDS_PER_SHARD * total, TOKENS_PER_SHARD, shards_per_task
        )
        encoder = _build_rare_word_encoder(next_words_df, trunk, shards)
        trunk_bc = spark.sparkContext.broadcast((shard_keys, encoder, smoothing))
        fit_pass = partial(
            _fit_subtrees,
            texts,
            next_words_df,
            trunk_bc,
            shards,
            subtree_shards,
            is_significant,
        )
        num_passes = min(total // TOKENS_PER_FITTING_PASS + 1, _MOST_FITTING_PASSES)
        subtrees_df = union_all(
            [
                _materialise_and_clean_up(
                    spark, partial(fit_pass, i, num_passes), "twigs"
                )
                for i in range(num_passes)
            ]
        )
        has_subtrees = np.zeros(len(tokens), bool)
        has_subtrees[
            subtrees_df.select(explode("stems")).distinct().toArrow()[0].to_numpy()
        ] = True
        passed = is_significant(gains, tokens)
        return cls(
            passed,
            has_subtrees,
            shard_keys,
            encoder,
            smoothing,
            next_words_df,
            shards,
            subtrees_df,
            subtree_shards,
        )

    def size(self) -> int:
        """Count the retained contexts: those that passed pruning and their ancestors, including the root."""
        trunk_size = len(
            np.unique(self.filing.tree.nearest_kept(self.passed | self.has_twigs))
        )
        return trunk_size + (self.twigs.select(F.sum("contexts")).first()[0] or 0)

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return int(self.smoothing.tokens[_ROOT])

    def _sieve(self) -> tuple[_ContextBloomFilter, float]:
        """Return the subtree Bloom filter and its estimated hit rate on texts similar to the training data."""
        summary = self.twigs.select("shard", "sieve", "tokens").toArrow()
        bloom_filter = _ContextBloomFilter(
            np.zeros((self.twig_shards.count, self.twig_shards.sieve_bytes), np.uint8)
        )
        for shard, bitmap in zip(
            summary["shard"].to_pylist(), summary["sieve"], strict=True
        ):
            bloom_filter.rows[shard] = np.frombuffer(bitmap.as_buffer(), np.uint8)
        match_rate = sum(summary["tokens"].to_pylist()) / max(
            self.train_tokens * self.filing.tree.depth, 1
        )
        return bloom_filter, match_rate + bloom_filter.fullness

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute each text's total log10 probability under the tree (``score``) and unigram model (``base_score``).

        ``n_known`` is how many of its ``n_tokens`` were seen in training. A null or empty text is scored as one end
        token. Duplicate rows and null IDs are preserved. Other columns are ignored, and empty input returns no rows.
        """
        spark = documents.sparkSession
        texts = select_id_and_text(documents)
        total_bytes, (bloom_filter, hit_rate) = total_text_bytes(texts), self._sieve()
        num_passes = min(
            total_bytes // BYTES_PER_SCORING_PASS + 1,
            math.ceil(np.interp(hit_rate, (0, 1), _MOST_SCORING_PASSES)),
        )
        block_shards = Shards.for_size(
            spark, total_bytes // num_passes, 4 * _BLOCK_BYTES
        )
        nearest_retained = self.filing.tree.nearest_kept(self.passed | self.has_twigs)
        trunk = nearest_retained, self.filing, self.shorthand, self.smoothing
        scorer_bc = spark.sparkContext.broadcast(
            _Scorer(*trunk, self.shards, self.twig_shards, bloom_filter, block_shards)
        )

        empty_batch = lit(
            compress_columns(
                np.empty(0, dtype)
                for dtype in (np.uint64, np.int32, np.int32, np.int32, np.uint64)
            )
        )
        all_shards_df = spark.range(self.twig_shards.count).select(
            F.col("id").cast("int").alias("shard")
        )
        empty_shards_df = all_shards_df.join(
            self.twigs.select("shard"), "shard", "left_anti"
        ).withColumn("columns", empty_batch)
        subtrees_df = union_all(
            [self.twigs.select("shard", "columns"), empty_shards_df]
        )

        def score_pass(pass_index: int) -> DataFrame:
            pass_df = texts.where(
                pmod(xxhash64("doc_id", "text"), lit(num_passes)) == pass_index
            )
            schema = _build_step_schema("trunk", "twigs", "layout")
            queries_df = map_texts(
                pass_df, lambda block: scorer_bc.value.ask(block), schema, _BLOCK_BYTES
            )
            queries_df = materialize(queries_df, "questions")
            inputs = [
                self.next_words,
                self.shards.delivered(_select_step_batches("trunk", queries_df)),
            ]
            trunk_scores_df = self.shards.map(
                inputs,
                lambda _, batches: scorer_bc.value.answer(batches),
                PACKED_BATCH_SCHEMA,
            )
            inputs = [
                subtrees_df,
                self.twig_shards.delivered(_select_step_batches("twigs", queries_df)),
            ]
            adjustments_df = self.twig_shards.map(
                inputs,
                lambda _, batches: scorer_bc.value.refine(batches),
                PACKED_BATCH_SCHEMA,
            )
            inputs = [
                _select_step_batches("layout", queries_df),
                block_shards.delivered(trunk_scores_df),
                block_shards.delivered(adjustments_df),
            ]
            return block_shards.map(
                inputs,
                lambda _, batches: scorer_bc.value.add_up(batches),
                SCORES_SCHEMA,
            )

        return union_all(
            [
                _materialise_and_clean_up(spark, partial(score_pass, i), "scores")
                for i in range(num_passes)
            ]
        )
