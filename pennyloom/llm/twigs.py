"""One shard of a suffix tree, holding the contexts that are too numerous to replicate to every task.

A subtree is a context just outside the tree's trunk plus all of its extensions. Its stem is the trunk context that it
attaches to. Each input token is represented by its stem, its word, and one column per word preceding the stem.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd

from pennyloom.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_row_indices, find_runs
from pennyloom.llm.lookups import find_sorted_indices, sort_with_indices
from pennyloom.llm.parcels import Records, concat_batches

# Sentinel for where a context cannot be extended: beyond the maximum tree depth or the start of its text.
NO_WORD = 0

# Smoothing weight of the parent context, in pseudo-counts per distinct word seen after the child context.
_WEIGHT_PER_WORD = 4


def extend_context_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context with one more word prepended."""
    return mix64((contexts + 1) * GOLDEN_GAMMA + words)


def smoothed_probabilities(
    counts: np.ndarray | int,
    totals: np.ndarray,
    distinct: np.ndarray,
    parent_probs: np.ndarray,
    left_out: int = 0,
) -> np.ndarray:
    """Interpolate ``counts / totals`` with ``parent_probs``, first subtracting ``left_out`` from counts and totals."""
    parent_weight = _WEIGHT_PER_WORD * np.maximum(
        distinct - left_out * (counts == left_out), 1
    )
    return (counts - left_out + parent_weight * parent_probs) / (
        totals - left_out + parent_weight
    )


def _filter_repeated_contexts(
    hashes: np.ndarray, codes: np.ndarray, can_grow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token indices for contexts with a repeated next word, sorted by (context, word), and each pair's count."""
    contexts, uniques = pd.factorize(hashes, size_hint=len(hashes) // 4)
    active = np.flatnonzero(can_grow & (np.bincount(contexts) > 1)[contexts]).astype(
        np.int32
    )
    code_bits = int(codes.max(initial=0)).bit_length()
    contexts = contexts.take(active)
    contexts <<= code_bits
    contexts |= codes.take(active)
    contexts, order = sort_with_indices(contexts)
    active, is_duplicate, has_duplicate = (
        active.take(order),
        np.zeros(len(active), bool),
        np.zeros(len(uniques), bool),
    )
    is_duplicate[1:] = contexts[1:] == contexts[:-1]
    contexts >>= code_bits
    has_duplicate[contexts[is_duplicate]] = True
    is_kept = has_duplicate[contexts]
    return active[is_kept], np.diff(
        np.flatnonzero(np.append(~is_duplicate[is_kept], True))
    ).astype(np.int32)


def grow_subtrees(
    trunk_hashes: np.ndarray, stems: np.ndarray, words: np.ndarray, *history: np.ndarray
) -> Records:
    """Count the next words of every context that is followed by the same word at least twice.

    Under leave-one-out estimation, a word seen once after a context is no more likely there than after the parent. No
    other context can therefore improve on its parent, and neither can its extensions.

    The output starts with the stems and words whose probabilities ``prune_subtrees`` needs, then the vocabulary indexed
    by code. Six columns follow per context length: each context's hash, parent and distinct word count; each next
    word's code and count; and each repeated word's index among the repeated words of the parent level.
    """
    codes, vocabulary = pd.factorize(words, size_hint=len(words) // 4)
    codes = codes.astype(np.int32)
    positions = np.arange(len(words), dtype=np.int32)
    hashes = trunk_hashes[stems]
    parents = stems
    columns = []
    for previous_words in history:
        previous_words = previous_words.take(positions)
        hashes = extend_context_hashes(hashes, previous_words)
        active, counts = _filter_repeated_contexts(
            hashes, codes, previous_words != NO_WORD
        )
        pairs = active[np.cumsum(counts) - 1]
        repeated, (starts, distinct) = pairs[counts > 1], find_runs(hashes.take(pairs))
        if not columns:
            keys, parent_pairs = np.unique(
                codes[repeated].astype(np.int64) << 32 | stems[repeated],
                return_inverse=True,
            )
            columns += keys.astype(np.int32), vocabulary[keys >> 32], vocabulary
        else:
            parent_pairs = parent_pairs[repeated]
        hashes = hashes[pairs[starts]]
        parents = parents[pairs[starts]]
        columns += (
            hashes,
            parents,
            distinct.astype(np.int32),
            codes.take(pairs),
            counts,
            parent_pairs.astype(np.int32),
        )
        parents = sizes_to_row_indices(distinct).astype(np.int32).repeat(counts)
        parent_pairs = (np.cumsum(counts > 1, dtype=np.int32) - 1).repeat(counts)
        positions = positions.take(active)
        codes = codes.take(active)
        hashes = hashes.take(parents)
    return columns


def prune_subtrees(
    candidates: Records,
    parent_probs: np.ndarray,
    should_keep: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[Records, np.ndarray]:
    """Prune the output of ``grow_subtrees`` and return the table of retained contexts and their stems.

    A context is retained, along with its ancestors, if ``should_keep`` accepts its log-likelihood gain and token count.
    ``parent_probs`` holds the leave-one-out probability of each (stem, word) pair.
    """
    _, _, vocabulary, *columns = candidates
    levels, tables = [], []
    for start in range(0, len(columns), 6):
        hashes, parents, distinct, codes, counts, parent_pairs = columns[
            start : start + 6
        ]
        contexts = sizes_to_row_indices(distinct)
        repeated = np.flatnonzero(counts > 1)
        # A singleton word's probability drops by the same factor whatever its backoff probability, so default to 1.
        totals = np.bincount(contexts, counts)
        backoff_probs = np.ones(len(counts))
        backoff_probs[repeated] = parent_probs[parent_pairs]
        probs = smoothed_probabilities(
            counts, totals[contexts], distinct[contexts], backoff_probs, left_out=1
        )
        levels.append(
            (
                should_keep(
                    np.bincount(contexts, counts * np.log(probs / backoff_probs)),
                    totals,
                ),
                parents,
            )
        )
        tables.append((hashes, distinct, codes, counts))
        parent_probs = probs[repeated]
    for (is_kept, parents), (is_parent_kept, _) in pairwise(reversed(levels)):
        is_parent_kept[parents[is_kept]] = True
    hashes, distinct, codes, counts = concat_batches(
        (
            hashes[is_kept],
            distinct[is_kept],
            codes[is_kept.repeat(distinct)],
            counts[is_kept.repeat(distinct)],
        )
        for (is_kept, _), (hashes, distinct, codes, counts) in zip(
            levels, tables, strict=True
        )
    )
    is_used, (is_kept, stems) = (
        np.bincount(codes, minlength=len(vocabulary)) > 0,
        levels[0],
    )
    codes = (np.cumsum(is_used, dtype=np.int32) - 1).take(codes)
    return (hashes, distinct, codes, counts, vocabulary[is_used]), np.unique(
        stems[is_kept]
    )


class SubtreeTable:
    """A lookup index over the table returned by ``prune_subtrees``."""

    def __init__(
        self,
        hashes: np.ndarray,
        distinct: np.ndarray,
        codes: np.ndarray,
        counts: np.ndarray,
        vocabulary: np.ndarray,
    ) -> None:
        contexts = sizes_to_row_indices(distinct)
        self._contexts = pd.Index(hashes)
        self._vocabulary = pd.Index(vocabulary)
        self._tokens = np.bincount(contexts, counts)
        self._distinct = distinct
        self._pairs = self._pair(contexts, codes)
        self._counts = np.append(counts, 0)

    def _pair(self, contexts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Combine each context and word code into one integer key. Unknown words have code -1."""
        return contexts * (len(self._vocabulary) + 1) + codes

    def predict(
        self, stem_hashes: np.ndarray, words: np.ndarray, *history: np.ndarray
    ) -> Records:
        """Return the index, ``base`` and ``weight`` of each token whose longest matching context is in this table.

        A token's probability is ``base + weight * P(word | stem)``.
        """
        positions = np.arange(len(words))
        hashes = stem_hashes
        codes = self._vocabulary.get_indexer(words)
        bases = np.zeros(len(words))
        weights = np.ones(len(words))
        for previous_words in history:
            hashes = extend_context_hashes(hashes, previous_words[positions])
            contexts = self._contexts.get_indexer(hashes)
            matched = np.flatnonzero(contexts >= 0)
            positions = positions[matched]
            hashes = hashes[matched]
            contexts = contexts[matched]
            counts = self._counts[
                find_sorted_indices(self._pairs, self._pair(contexts, codes[positions]))
            ]
            totals = self._tokens[contexts]
            distinct = self._distinct[contexts]
            bases[positions] = smoothed_probabilities(
                counts, totals, distinct, bases[positions]
            )
            weights[positions] = smoothed_probabilities(
                0, totals, distinct, weights[positions]
            )
        matched = np.flatnonzero(weights < 1)
        return matched, bases[matched], weights[matched]
