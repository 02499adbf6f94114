import numpy as np
import pytest

from pennyloom.llm import embeddings, queries
from pennyloom.llm.binary_codes import Quantiser, normalize_rows
from pennyloom.llm.embeddings import embedding_classes
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.samples import make_df


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    cell_ids = np.zeros(1, int)
    centroid = normalize_rows(rng.normal(size=(1, 24)))
    vector = make_vectors_at_cosine(centroid, 0.5, rng)
    query_vector = make_vectors_at_cosine(vector, 0.95, rng)
    deviations = []
    for seed in range(300):
        quantiser = Quantiser.fit(centroid, 1, 0.95, seed)
        code, correction, error = quantiser.encode(vector, cell_ids)
        deviations.append(
            (quantiser.estimates(code, correction, cell_ids, query_vector)[0, 0] - 0.95)
            / error[0]
        )
    assert (
        abs(np.mean(deviations)) < 0.2
        and 0.5 < np.std(deviations) < 1.05
        and np.abs(deviations).max() < 4
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    anchors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(anchors[:1000], 0.950001, rng),
            make_vectors_at_cosine(anchors[1000:], 0.949999, rng),
        ]
    )
    actual = collect_by_key(
        embedding_classes(make_embeddings_df(spark, enumerate(vectors))),
        "vec_id",
        "n_links",
    )
    counts = np.array([actual[vec_id] for vec_id in range(len(vectors))])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (counts <= expected).all() and counts.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.parametrize("tile_size", [1024, 60], ids=["whole cells", "cells in tiles"])
def test_clusters_match_brute_force_with_many_exact_and_near_duplicates(
    spark, tile_size
):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(500, 32)))
    near_duplicates = make_vectors_at_cosine(base_vectors[[0] * 200], 0.972, rng)
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, near_duplicates[[1] * 50]])
    )
    adjacency = brute_force_adjacency(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual_df = embedding_classes(
        make_embeddings_df(spark, enumerate(vectors)), tile_size=tile_size
    )
    assert collect_by_key(actual_df, "vec_id", "n_links", "component_id") == {
        i: (adjacency[i].sum(), components[i]) for i in components
    }


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_by_tile = embeddings._by_tile

    def spy_by_tile(probe_side, index_side, tile_size, function, schema):
        def count_comparisons(*tile):
            comparison_count.add(len(tile[0]) * len(tile[1]))
            return function(*tile)

        return original_by_tile(
            probe_side, index_side, tile_size, count_comparisons, schema
        )

    monkeypatch.setattr(embeddings, "_by_tile", spy_by_tile)
    rng = np.random.default_rng(3)
    centroid = normalize_rows(rng.normal(size=(1, 32)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(centroid[[0] * 3000], 0.995, rng),
            make_vectors_at_cosine(centroid[[0] * 20], 0.955, rng),
        ]
    )
    actual = collect_by_key(
        embedding_classes(make_embeddings_df(spark, enumerate(vectors))),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == {
        vec_id: (links.sum(), 0)
        for vec_id, links in enumerate(brute_force_adjacency(vectors))
    }
    assert 0 < comparison_count.value < len(vectors) ** 2 / 20


def test_vectors_on_opposite_sides_of_centroid_link_only_within_threshold(spark):
    angles = np.linspace(-0.25, 0.25, 400)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    actual = collect_by_key(
        embedding_classes(make_embeddings_df(spark, enumerate(vectors))),
        "vec_id",
        "n_links",
    )
    assert actual == dict(enumerate(brute_force_adjacency(vectors).sum(axis=1)))


def test_handles_edge_case_vectors_duplicate_rows_and_empty_tables(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
    ]
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors),
            *similar_rows,
            (23, [1.0, 1.0, 0.0]),
            (None, [1.0, 1.0]),
        ],
    )
    expected = [(vec_id, 0, vec_id) for vec_id in (*range(12), 23, None)] + [
        (vec_id, 3, 20) for vec_id, _ in similar_rows
    ]
    actual_df = embedding_classes(embeddings_df)
    assert_same_rows(
        collect_rows(actual_df),
        (dict(zip(actual_df.columns, row, strict=True)) for row in expected),
    )
    assert embedding_classes(embeddings_df.limit(0)).isEmpty()


def test_keeps_lowest_vec_id_per_cluster(spark, corpus, corpus_sql):
    actual = collect_by_key(
        queries.near_duplicate_embeddings(spark, corpus),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    singletons = {
        vec_id: (0, vec_id, True)
        for (vec_id,) in corpus_sql.sql("SELECT vec_id FROM embeddings").fetchall()
    }
    assert actual == singletons | {
        0: (2, 0, True),
        9003: (2, 0, False),
        9004: (2, 0, False),
    }
