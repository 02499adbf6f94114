"""BM25 inverted index over one shard of documents, using the documents themselves as queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pennyloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    find_runs,
)
from pennyloom.llm.words import Words

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75

# Corpus-wide statistics are stored per word hash bucket, so their size is fixed.
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS

_DOCUMENT_BITS = 20

# Posting lists covering more than this fraction of a shard's documents are stored as dense rows, which sum faster.
_DENSE_THRESHOLD = 1 / 16


def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each word hash."""
    return (hashes >> 64 - BUCKET_BITS).astype(np.int64)


def build_postings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and term frequency of each posting, sorted by term (a truncated word hash)."""
    doc_mask = np.uint64((1 << max(_DOCUMENT_BITS, len(words.counts).bit_length())) - 1)
    pairs = np.sort(
        words.hashes & ~doc_mask | sizes_to_row_indices(words.counts).view(np.uint64)
    )
    starts, term_freqs = find_runs(pairs)
    pairs = pairs[starts]
    return pairs & ~doc_mask, (pairs & doc_mask).view(np.int64), term_freqs


@dataclass(frozen=True)
class CorpusWeights:
    """Corpus-wide BM25 statistics (IDF and mean document length) that keep scores consistent across shards."""

    inverse_frequencies: np.ndarray
    mean_words: float

    @classmethod
    def of(
        cls, docs_per_bucket: np.ndarray, num_docs: int, num_words: int
    ) -> CorpusWeights:
        """Compute the weights from per-bucket document frequencies and total document and word counts."""
        doc_freqs = np.minimum(docs_per_bucket, num_docs)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_words, 1) / max(num_docs, 1))


class InvertedIndex:
    """Posting lists for one shard. Terms found in only one document are dropped, as they cannot match a neighbour."""

    def __init__(self, words: Words, corpus_weights: CorpusWeights) -> None:
        num_docs, (terms, doc_indices, term_freqs) = len(words.counts), build_postings(
            words
        )
        _, list_sizes = find_runs(terms)
        shared_postings = np.flatnonzero(np.repeat(list_sizes > 1, list_sizes))
        terms = terms[shared_postings]
        doc_indices = doc_indices[shared_postings]
        term_freqs = term_freqs[shared_postings]
        length_norm = K1 * (1 - B + B * words.counts / corpus_weights.mean_words)
        saturation = term_freqs * (K1 + 1) / (term_freqs + length_norm[doc_indices])

        self._documents = doc_indices
        self._weights = (
            corpus_weights.inverse_frequencies[hash_to_bucket(terms)] * saturation
        )
        self._list_sizes = list_sizes[list_sizes > 1]
        self._list_starts = sizes_to_offsets(self._list_sizes)
        term_ids = sizes_to_row_indices(self._list_sizes)
        self._queries = term_ids[
            np.argsort(doc_indices.astype(np.min_scalar_type(num_docs)), kind="stable")
        ]
        self._query_starts = sizes_to_offsets(
            np.bincount(doc_indices, minlength=num_docs)
        ).tolist()

        is_dense = self._list_sizes > _DENSE_THRESHOLD * num_docs
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), num_docs), np.float32)
        in_dense = is_dense[term_ids]
        self._dense[self._dense_rows[term_ids[in_dense]], doc_indices[in_dense]] = (
            self._weights[in_dense]
        )

    def neighbours(self, query_doc: int, is_unused: np.ndarray) -> Iterator[int]:
        """Yield unused documents sharing a term with ``query_doc``, by descending BM25 score and then by position."""
        query = self._queries[
            self._query_starts[query_doc] : self._query_starts[query_doc + 1]
        ]
        dense_rows = self._dense_rows[query]
        sparse_postings = ranges(
            self._list_starts[query[dense_rows < 0]],
            self._list_sizes[query[dense_rows < 0]],
        )
        scores = np.bincount(
            self._documents[sparse_postings],
            self._weights[sparse_postings],
            len(is_unused),
        )
        scores = (
            scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
        ) * is_unused
        while scores[best_doc := int(scores.argmax())] > 0:
            yield best_doc
            scores[best_doc] = 0
