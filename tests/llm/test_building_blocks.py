from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pennyloom.llm.linking import UnionFind
from pennyloom.llm.lookups import HashIndex, find_sorted_indices
from pennyloom.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Shards,
    concat_batches,
    decompress_columns,
    compress_columns,
)
from pennyloom.llm.tasks import chunk_slices, map_partitions
from pennyloom.llm.words import LOWER_WHITESPACE_TO_SPACE, Words
from tests.llm.corpora import reference_connected_components, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aBé\0 \n", "abcdefgh", "x" * 31])).map("".join),
        max_size=5,
    )
)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(
        pa.array([text.encode() for text in texts], pa.binary()),
        LOWER_WHITESPACE_TO_SPACE,
    )
    expected = [split_words(text, lower=True) for text in texts]
    flat_words = [word.encode() for row in expected for word in row]
    indices = np.arange(len(words))
    assert (
        list(words.counts) == list(map(len, expected))
        and words.phrases(indices, indices + 1) == flat_words
    )
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes, strict=True)))
    )


def test_chunk_slices_cover_each_row_exactly_once():
    values = pa.array([b"", b"abc", b"x" * 50, b"", b"de", b"f" * 9])
    chunks = [
        values[chunk_slice].to_pylist() for chunk_slice in chunk_slices(values, 10)
    ]
    assert len(chunks) == 3 and sum(chunks, []) == values.to_pylist()


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_column_compression_round_trips(size):
    columns = [
        (np.arange(size) * 7919).astype(dtype)
        for dtype in (np.uint64, np.int64, np.int32, np.float32, bool)
    ]
    for original, decompressed in zip(
        columns, decompress_columns(compress_columns(columns)), strict=True
    ):
        np.testing.assert_array_equal(decompressed, original, strict=True)


@pytest.mark.parametrize(
    "values", [[], [3], [2**63], [0, 0xFFFE, 0xFFFF, 0x10000, 2**64 - 1, 7]]
)
def test_mixed_compression_round_trips_small_integers_and_hashes(values):
    column = np.array(values, np.uint64)
    np.testing.assert_array_equal(
        decompress_columns(compress_columns([column], mixed=True))[0],
        column,
        strict=True,
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(-20, 20)),
    st.lists(st.integers(-20, 20)),
    st.sampled_from([0, 5, 58]),
)
def test_lookups_match_list_index(keys, lookup_keys, shift):
    keys = sorted(keys)
    expected = [keys.index(value) if value in keys else -1 for value in lookup_keys]
    keys, lookup_keys = (
        np.array(values, np.int64) << shift for values in (keys, lookup_keys)
    )
    assert find_sorted_indices(keys, lookup_keys).tolist() == expected
    assert (
        HashIndex(keys.view(np.uint64)).places(lookup_keys.view(np.uint64)).tolist()
        == expected
    )


def test_shards_in_same_task_are_processed_separately(spark):
    shards = Shards(count=7, fan_out=4, per_task=3)
    ids_df = spark.range(100, numPartitions=2)
    packed_df = map_partitions(
        ids_df,
        lambda batches: (shards.send(batch["id"].to_numpy()) for batch in batches),
        PACKED_BATCH_SCHEMA,
    )

    def count_records(shard, batches):
        yield {"shard": [shard], "size": [len(concat_batches(batches)[0])]}

    sizes_df = shards.map(
        [shards.delivered(packed_df)], count_records, "shard int, size long"
    )
    assert sorted(map(tuple, sizes_df.collect())) == sorted(
        Counter(shards.of(np.arange(100))).items()
    )
    assert sizes_df.rdd.getNumPartitions() == 3


def test_multi_stage_shuffle_routes_records_to_correct_shard(spark):
    shards = Shards(count=7, fan_out=2)
    packed_df = map_partitions(
        spark.range(-500, 500, numPartitions=2),
        lambda batches: (shards.send(batch["id"].to_numpy() // 2) for batch in batches),
        PACKED_BATCH_SCHEMA,
    )

    def unpack_keys(shard, batches):
        (keys,) = concat_batches(batches)
        yield {"shard": [shard] * len(keys), "key": keys}

    keys = np.arange(-500, 500) // 2
    shuffled_df = shards.map(
        [shards.delivered(packed_df)], unpack_keys, "shard int, key long"
    )
    assert packed_df.count() == 4
    assert Counter(map(tuple, shuffled_df.collect())) == Counter(
        zip(shards.of(keys), keys, strict=True)
    )


@pytest.mark.parametrize("density", [0, 0.02, 0.05, 0.9])
def test_union_find_from_adjacency_matrix_matches_reference_components(density):
    adjacency = np.random.default_rng(0).random((40, 60)) < density
    union_find = UnionFind(np.arange(100))
    union_find.link_matrix(adjacency)
    assert dict(enumerate(union_find.least_linked())) == reference_connected_components(
        range(100), np.argwhere(adjacency) + [0, 40]
    )


def test_union_find_labels_components_by_minimum_node():
    rng = Random(1)
    nodes = rng.choices(range(-200, 200), k=300)
    edges = np.array([rng.sample(range(300), 2) for _ in range(150)])
    union_find = UnionFind(np.array(nodes))
    for batch in np.array_split(edges, 4):
        union_find.link(*batch.T)
    expected = reference_connected_components(
        nodes, ((nodes[left], nodes[right]) for left, right in edges)
    )
    assert (
        dict(zip(union_find.nodes, union_find.least_linked(), strict=True)) == expected
    )
