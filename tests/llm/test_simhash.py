from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from pennyloom.llm import queries
from pennyloom.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    hamming_classes,
    simhash_classes,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    reference_connected_components,
    split_words,
)
from tests.samples import make_df


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_corpus_fingerprints_and_clusters_match_brute_force(
    spark, corpus, corpus_texts
):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus_texts.items()
    }
    clusters = reference_clusters(fingerprints, 4)
    actual = collect_by_key(
        queries.near_duplicate_documents(spark, corpus),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (f"{bits:016x}", clusters[doc_id])
        for doc_id, bits in fingerprints.items()
    }


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_pigeonring_filter_has_no_false_negatives(distance):
    rng, ring = Random(distance), Pigeonring(distance)
    differences = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(3000)],
        "u8",
    )
    constraints = [(ring.segments, 0), *ring.chains]
    is_viable = np.all(
        [
            np.bitwise_count(differences[:, None] & masks) <= threshold
            for masks, threshold in constraints
        ],
        axis=0,
    )
    assert is_viable.any(axis=1).all()


@pytest.mark.parametrize(
    "bucket_size", [2048, 150], ids=["whole buckets", "crowded buckets split"]
)
def test_dense_cluster_and_chain_match_brute_force(spark, bucket_size):
    rng = Random(5)

    def flip_random_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    values = (
        chain
        + [flip_random_bits(centre, 6, range(36, 64)) for _ in range(500)]
        + [centre] * 50
    )
    ids = rng.sample(range(-999, 999), len(values))
    fingerprints = {
        doc_id: bits - 2**63 for doc_id, bits in zip(ids, values, strict=True)
    }
    actual_df = hamming_classes(
        make_df(spark, "doc_id long, fingerprint long", fingerprints.items()),
        4,
        bucket_size,
    )
    assert collect_by_key(actual_df, "doc_id", "component_id") == reference_clusters(
        fingerprints, 4
    )


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (5, None),
        (4, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    clusters = [(2, 2), (2, 2), (3, 2), (None, 2), (None, None), (5, 4), (4, 4)]
    expected = [
        {"doc_id": doc_id, "component_id": component_id}
        for doc_id, component_id in clusters
    ]
    assert_same_rows(
        collect_rows(simhash_classes(documents_df).drop("fingerprint")), expected
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df),
        collect_rows(
            make_documents_df(spark, [(2, "a b"), (4, ""), (None, "a b"), (None, "c")])
        ),
    )
    assert drop_near_duplicates(documents_df.limit(0)).isEmpty()
