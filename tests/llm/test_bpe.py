import hashlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pennyloom.llm import bpe, queries
from pennyloom.llm.arrays import unpack_binary_array
from pennyloom.llm.token_automaton import Merge, TokenAutomaton
from tests.comparing import collect_by_key
from tests.llm.corpora import make_documents_df

FRAGMENTS = [
    *"ast' \n\t1!é漢\N{NO-BREAK SPACE}\N{EM SPACE}🙂\x1c\x85",
    "'re",
    "'ll",
    "  ",
    "<|endoftext|>",
    "aaaa",
    "==",
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_arcs_and_encoding_match_sequential_merges(seed):
    rng = Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    tokens = list(b"ab")
    merges = []
    while len(merges) < 3 * seed:
        left, right = rng.choices(
            tokens, [1 / len(labels[token]) ** 2 for token in tokens], k=2
        )
        if labels[left] + labels[right] not in labels:
            merges.append(Merge(left, right, len(labels)))
            tokens.append(len(labels))
            labels.append(labels[left] + labels[right])
    automaton = TokenAutomaton(labels, merges)

    pairs = list(
        product(
            [
                token
                for token in tokens
                if apply_merges_sequentially(labels[token], merges) == [token]
            ],
            repeat=2,
        )
    )
    expected_arcs = [
        apply_merges_sequentially(labels[left] + labels[right], merges) == [left, right]
        for left, right in pairs
    ]
    assert automaton.has_arc(*np.array(pairs).T).tolist() == expected_arcs

    words = [bytes(rng.choices(b"aab", k=rng.randint(1, 25))) for _ in range(200)]
    for batch in (words, words[:20]):
        ids, offsets = automaton.encode(*unpack_binary_array(pa.array(batch)))
        encoded_words = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert encoded_words == [
            apply_merges_sequentially(word, merges) for word in batch
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_library_and_round_trips(tokenizer, library_ids, texts):
    utf8_texts = [text.encode() for text in texts]
    ids = tokenizer.encode_batch(pa.array(utf8_texts))
    assert ids.to_pylist() == [packed(library_ids(text)) for text in texts]
    assert tokenizer.decode_batch(ids).to_pylist() == utf8_texts


def test_encoding_matches_library_for_full_vocabulary_and_all_unicode_planes(
    tokenizer, library_ids
):
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{chr(code_point)}'s" for code_point in code_points),
        b"\n".join(tokenizer.labels).decode(errors="ignore"),
    ]
    texts += [
        "a" * 200_001,
        " " * 5000 + "x",
        "".join(Random(0).choices("acgt", k=100_000)),
    ]
    ids = tokenizer.encode_batch(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [packed(library_ids(text)) for text in texts]


def test_corpus_round_trip(spark, corpus, corpus_texts, library_ids):
    def compute_expected_row(text):
        ids = library_ids(text)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    actual = collect_by_key(
        queries.token_round_trip(spark, corpus),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_expected_row(text) for doc_id, text in corpus_texts.items()
    }


def test_handles_duplicate_rows_malformed_input_and_empty_tables(
    spark, tokenizer, library_ids
):
    documents_df = make_documents_df(spark, [(1, "hi"), (1, "hi"), (None, None)])
    # Deliberately malformed input: an invalid UTF-8 byte, and token IDs truncated mid-character.
    invalid_utf8 = lit(b"a\xff").cast("string")
    truncated_ids = lit(packed([10**6, *library_ids("a🙂")[:-1]]))
    columns = [
        bpe.encode("text", tokenizer),
        bpe.encode(invalid_utf8, tokenizer),
        bpe.decode(truncated_ids, tokenizer),
    ]
    expected_replacements = (
        packed(library_ids("a\N{REPLACEMENT CHARACTER}")),
        "a\N{REPLACEMENT CHARACTER}",
    )
    assert documents_df.select(columns).collect() == [
        (packed(library_ids(text)), *expected_replacements) for text in ("hi", "hi", "")
    ]
    assert documents_df.limit(0).select(columns).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Tokenizer.from_file("word_bpe_49k.json")
