import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pennyloom.llm import bm25, packing, parcels, queries
from pennyloom.llm.packing import pack_by_retrieval
from pennyloom.llm.tasks import select_id_and_text
from pennyloom.llm.words import LOWER_ALPHANUMERIC, Words
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents_df, random_text


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by document or sequence in offset order, asserting they are non-empty and contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=itemgetter(offset_col)):
        assert piece["length"] > 0 and piece[offset_col] == sum(
            previous["length"] for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def assert_packs_exactly(pieces, ids_by_document, sequence_length):
    pieces_by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert pieces_by_document.keys() == ids_by_document.keys()
    for doc_id, doc_pieces in pieces_by_document.items():
        ids = np.array(ids_by_document[doc_id], "<u4")
        assert (
            {piece["doc_tokens"] for piece in doc_pieces}
            == {len(ids)}
            == {sum(piece["length"] for piece in doc_pieces)}
        )
        assert all(
            piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]])
            for piece in doc_pieces
        )
    lengths = [
        sum(piece["length"] for piece in sequence)
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(lengths) <= sequence_length and set(sorted(lengths)[1:]) == {
        sequence_length
    }


def test_packs_each_corpus_token_exactly_once_into_full_sequences(
    spark, corpus, corpus_texts, library_ids
):
    ids = {doc_id: [*library_ids(text), 0] for doc_id, text in corpus_texts.items()}
    assert_packs_exactly(
        collect_rows(queries.packed_sequences(spark, corpus)), ids, 1024
    )


def test_neighbours_returns_unused_documents_ranked_by_bm25():
    rng = Random(0)
    texts = [random_text(rng, rng.randint(3, 40), 400) for _ in range(60)]
    term_counts = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def score(counts):
        doc_freqs = {
            term: sum(term in other for other in term_counts) for term in term_counts[0]
        }
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return sum(
            math.log(61 / (n + 0.5)) * 2.2 * counts[term] / (counts[term] + length_norm)
            for term, n in doc_freqs.items()
        )

    words = Words.of(pa.array([text.encode() for text in texts]), LOWER_ALPHANUMERIC)
    doc_freqs = np.bincount(
        bm25.hash_to_bucket(bm25.build_postings(words)[0]), minlength=bm25.BUCKETS
    )
    index = bm25.InvertedIndex(
        words, bm25.CorpusWeights.of(doc_freqs, len(texts), len(words))
    )
    actual = [
        score(term_counts[doc_index])
        for doc_index in index.neighbours(0, np.arange(60) % 2 == 1)
    ]
    assert actual == pytest.approx(
        sorted(filter(None, map(score, term_counts[1::2])), reverse=True)
    )


def test_bucket_stats_aggregate_across_tasks_without_shard_map(spark, monkeypatch):
    monkeypatch.delattr(parcels.Shards, "map")
    stats = packing._collect_bucket_stats(
        select_id_and_text(
            make_documents_df(spark, enumerate(["a b a", "b c", None] * 5))
        )
    )
    assert sorted(stats.holding[stats.holding > 0]) == [5, 5, 10]
    assert (stats.documents.sum(), stats.words.sum(), stats.sizes.sum()) == (
        15,
        25,
        40 + 15 * 256,
    )


def test_packs_same_topic_documents_together(spark, tokenizer):
    rng = Random(1)
    texts = [
        f"{random_text(rng, 20, 30)} {random_text(rng, 15, 40).replace('w', f't{n % 10}x')}"
        for n in range(300)
    ]
    pieces = collect_rows(
        pack_by_retrieval(
            make_documents_df(spark, enumerate(texts)), tokenizer, sequence_length=512
        )
    )
    pairs = [
        pair
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
        for pair in pairwise(sequence)
    ]
    assert (
        np.mean([left["doc_id"] % 10 == right["doc_id"] % 10 for left, right in pairs])
        > 0.9
    )


def test_large_duplicate_group_is_spread_across_shards_regardless_of_input_order(
    spark, tokenizer
):
    documents_df = make_documents_df(spark, enumerate(["the same text"] * 3000))
    input_dfs = documents_df, documents_df.orderBy("doc_id", ascending=False)
    first, second = (
        collect_rows(pack_by_retrieval(df, tokenizer, shard_bytes=100_000))
        for df in input_dfs
    )
    assert max(Counter(piece["sequence_id"] >> 32 for piece in first).values()) < 500
    assert group_contiguous_pieces(
        first, "sequence_id", "offset"
    ) == group_contiguous_pieces(second, "sequence_id", "offset")


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, tokenizer):
    documents_df = make_documents_df(
        spark, [(1, "hi"), (1, "hi"), (None, None), (2, "")]
    )
    pieces = collect_rows(pack_by_retrieval(documents_df, tokenizer, sequence_length=3))
    actual = [
        itemgetter("doc_id", "start", "length", "sequence_id")(piece)
        for piece in pieces
    ]
    assert actual == [
        (1, 0, 2, 0),
        (1, 0, 1, 0),
        (1, 1, 1, 1),
        (2, 0, 1, 1),
        (None, 0, 1, 1),
    ]
    assert pack_by_retrieval(documents_df.limit(0), tokenizer).isEmpty()
