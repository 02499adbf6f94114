"""Word features for the text classifier: a word embedding plus a character n-gram embedding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pennyloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    find_runs,
)
from pennyloom.llm.recurrent import Weights
from pennyloom.llm.words import PREFIX_BYTE_MASKS, SPACE, Words, sliding_uint64

# Character n-gram lengths in bytes. Each word is padded with a space on both sides.
NGRAM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Number of most frequent words that get an embedding regardless of label, to give the network context for the rest.
COMMON_WORDS = 200

# Minimum class 1 to class 0 frequency ratio and minimum G statistic for selecting any other word or n-gram.
_MIN_RATIO, _MIN_SIGNIFICANCE = 5, 14

_WORD_BATCH_SIZE = 10_000


def _iter_ngrams(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of integer-encoded n-grams for the given words, with each n-gram's word index."""
    windows = sliding_uint64(np.insert(words.data, 0, SPACE))
    for batch in np.array_split(
        word_indices, len(word_indices) // _WORD_BATCH_SIZE + 1
    ):
        sizes = words.bounds[batch + 1] - words.bounds[batch]
        packed = windows[ranges(words.bounds[batch], sizes)]
        bytes_left = -ranges(-1 - sizes, sizes)
        word_ids = batch.repeat(sizes)
        for length in NGRAM_LENGTHS:
            in_bounds = bytes_left >= length
            yield packed[in_bounds] & PREFIX_BYTE_MASKS[length], word_ids[in_bounds]


def _lookup_ngrams(
    ngram_index: pd.Index, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's position in ``ngram_index`` and its word index in batches, skipping unknown n-grams."""
    for keys, word_ids in _iter_ngrams(words, np.arange(len(words))):
        rows = ngram_index.get_indexer(keys)
        yield rows[rows >= 0], word_ids[rows >= 0]


def _count_distinct_contexts(token_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Count the distinct (previous, next) token pairs around each of the ``vocab_size`` words in a token stream."""
    context_hashes = mix64(
        np.roll(token_ids, 1).astype(np.int64) << 32 | np.roll(token_ids, -1)
    ).view(np.int64)
    return np.bincount(
        _distinct(context_hashes << 32 | token_ids) & 0xFFFF_FFFF, minlength=vocab_size
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[find_runs(values)[0]]


def _significant_log_ratios(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Return each feature's class 1 to class 0 log frequency ratio, or 0 if the ratio or G statistic is too low."""
    priors = (class_totals[:, None] + 1) / (class_totals.sum() + 2)
    expected = counts.sum(axis=0) * priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    negative_log_freq, positive_log_freq = np.log(counts / priors + 1)
    log_ratio = positive_log_freq - negative_log_freq
    return np.where(
        (log_ratio >= np.log(_MIN_RATIO)) & (g_statistic >= _MIN_SIGNIFICANCE),
        log_ratio,
        0,
    )


@dataclass(frozen=True)
class WordInputs:
    """Embedding indices for a batch of words. Each word has one word table row and any number of n-gram table rows."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> WordInputs:
        """Return the inputs for the words at ``indices``."""
        starts = self.gram_offsets[indices]
        sizes = self.gram_offsets[indices + 1] - self.gram_offsets[indices]
        return WordInputs(
            self.word_rows[indices],
            self.gram_rows[ranges(starts, sizes)],
            sizes_to_offsets(sizes),
        )

    def vectors(self, weights: Weights) -> np.ndarray:
        """Concatenate each word's embedding with the tanh of its summed n-gram embeddings."""
        ngram_sums = np.zeros(
            (len(self.word_rows), weights["grams"].shape[1]), weights["grams"].dtype
        )
        np.add.at(
            ngram_sums,
            sizes_to_row_indices(np.diff(self.gram_offsets)),
            weights["grams"][self.gram_rows],
        )
        return np.hstack([weights["words"][self.word_rows], np.tanh(ngram_sums)])

    def gradients(
        self, weights: Weights, vectors: np.ndarray, grad_vectors: np.ndarray
    ) -> Weights:
        """Backpropagate the gradient with respect to ``vectors`` to the word and n-gram embedding tables."""
        grads = {name: np.zeros_like(weights[name]) for name in ("words", "grams")}
        embedding_dim = weights["words"].shape[1]
        grad_ngram_sums = grad_vectors[:, embedding_dim:] * (
            1 - vectors[:, embedding_dim:] ** 2
        )
        np.add.at(grads["words"], self.word_rows, grad_vectors[:, :embedding_dim])
        np.add.at(
            grads["grams"],
            self.gram_rows,
            grad_ngram_sums[sizes_to_row_indices(np.diff(self.gram_offsets))],
        )
        return grads


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The word hashes and n-grams that have embeddings, mapped to their class 1 log ratios in the training texts."""

    words: pd.Series
    grams: pd.Series

    @classmethod
    def select(cls, words: Words, labels: np.ndarray) -> Vocabulary:
        """Select features from labelled texts. Words count once per distinct context, so duplicate texts add nothing."""
        unique_words, token_ids = words.distinct()
        token_labels = np.repeat(labels.astype(np.int8), words.counts)
        counts = np.stack(
            [
                _count_distinct_contexts(
                    token_ids[token_labels == label], len(unique_words)
                )
                for label in (0, 1)
            ]
        )
        class_totals = counts.sum(axis=1)

        word_scores = pd.Series(
            _significant_log_ratios(counts, class_totals), unique_words.hashes
        )
        is_selected = word_scores.to_numpy() > 0
        is_selected[np.argsort(-counts.sum(axis=0), kind="stable")[:COMMON_WORDS]] = (
            True
        )

        positive_ngrams = (
            _distinct(keys)
            for keys, _ in _iter_ngrams(unique_words, np.flatnonzero(counts[1]))
        )
        candidates = pd.Index(_distinct(np.concatenate(list(positive_ngrams))))
        ngram_counts = np.zeros((2, len(candidates)), np.int32)
        for rows, word_ids in _lookup_ngrams(candidates, unique_words):
            for label in (0, 1):
                np.add.at(
                    ngram_counts[label], rows, counts[label, word_ids].astype(np.int32)
                )
        is_repeated = ngram_counts[1] > 1
        ngram_scores = pd.Series(
            _significant_log_ratios(ngram_counts[:, is_repeated], class_totals),
            candidates[is_repeated],
        )
        return cls(word_scores[is_selected], ngram_scores[ngram_scores > 0])

    def initial_weights(self, embedding_dim: int, rng: np.random.Generator) -> Weights:
        """Initialize small random embeddings, adding the scaled log ratio to the first component.

        Word row 0 is reserved for out-of-vocabulary words.
        """
        table_scores = {
            "words": np.append(0, self.words) / 8,
            "grams": self.grams.to_numpy() / 32,
        }
        return {
            name: (
                rng.normal(0, 0.01, (len(scores), embedding_dim))
                + np.outer(scores, np.eye(embedding_dim)[0])
            ).astype(np.float32)
            for name, scores in table_scores.items()
        }

    def inputs(self, unique_words: Words) -> WordInputs:
        """Look up the words' embedding indices, appending one out-of-vocabulary entry for padding short texts."""
        rows, word_ids = np.concatenate(
            list(_lookup_ngrams(self.grams.index, unique_words)), axis=1
        )
        word_rows = np.append(self.words.index.get_indexer(unique_words.hashes) + 1, 0)
        gram_offsets = sizes_to_offsets(np.bincount(word_ids, minlength=len(word_rows)))
        return WordInputs(
            word_rows, rows[np.argsort(word_ids, kind="stable")], gram_offsets
        )
