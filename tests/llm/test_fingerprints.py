from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pennyloom.llm.fingerprints import MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.samples import make_df


def estimate_similarities(spark, minhash, pairs):
    similarity = minhash.likeness(
        minhash.fingerprint("left"), minhash.fingerprint("right")
    )
    return np.array(
        make_df(spark, "left string, right string", pairs).select(similarity).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimates_are_unbiased_across_shingle_counts(spark, bits):
    rng = Random(0)
    sizes = np.repeat([1, 10, 600], 100)
    word_lists = [random_text(rng, 4 * size + 4, 10**9).split() for size in sizes]
    # Each pair's shingle sets have a Jaccard similarity of 0.5.
    pairs = [
        (" ".join(words[size:]), " ".join(words[:-size]))
        for words, size in zip(word_lists, sizes, strict=True)
    ]
    for estimates in estimate_similarities(spark, MinHash(bits=bits), pairs).reshape(
        3, -1
    ):
        assert (
            estimates.mean() == pytest.approx(0.5, abs=0.015) and estimates.std() < 0.06
        )


def test_unrelated_texts_have_low_similarity_despite_densification(spark):
    assert (
        estimate_similarities(
            spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(300)]
        ).max()
        < 0.06
    )


def test_long_texts_are_not_truncated(spark):
    prefix, left_suffix, right_suffix = (
        random_text(Random(seed), 100_000, 10**9) for seed in range(3)
    )
    assert estimate_similarities(
        spark, MinHash(), [(f"{prefix} {left_suffix}", f"{prefix} {right_suffix}")]
    )[0] == pytest.approx(1 / 3, abs=0.08)


def test_fingerprint_depends_only_on_normalized_words(spark):
    minhash = MinHash()
    texts = [*EDGE_CASE_TEXTS, "two\nwords", *reversed(EDGE_CASE_TEXTS)]
    documents_df = make_documents_df(spark, [(None, text) for text in texts])
    rows = documents_df.select("text", minhash.fingerprint("text")).collect()
    words = [tuple(split_words(text, lower=True)) for text, _ in rows]
    fingerprints = [bytes(fingerprint) for _, fingerprint in rows]
    assert (
        len(set(words))
        == len(set(fingerprints))
        == len(set(zip(words, fingerprints, strict=True)))
    )
    assert len(rows) == len(texts) and set(map(len, fingerprints)) == {256}
    assert documents_df.limit(0).select(minhash.fingerprint("text")).collect() == []


def test_similarity_is_null_for_null_or_wrong_size_fingerprints(spark):
    fingerprints_df = make_df(
        spark, "print binary", [(bytes(256),), (bytes(8),), (None,)]
    )
    assert fingerprints_df.select(
        MinHash().likeness("print", lit(bytes(256)))
    ).collect() == [(1,), (None,), (None,)]
