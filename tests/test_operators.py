"""Tests that the skew-resistant operators match their naive implementations."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, isnull, lag, row_number

from pennyloom.operators import joins, salting
from pennyloom.operators.as_of import join_as_of
from pennyloom.operators.components import connected_components
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.name_search import search_names
from pennyloom.operators.near_names import find_fuzzy_pairs
from pennyloom.operators.series import range_bucket_id, with_lags, with_row_number
from tests.brute_force import edit_distance, pattern_matches
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.samples import make_df


@pytest.fixture
def series(spark):
    """Build time series with many rows per date for a hot key, plus a sparse key and a null key."""
    rng = Random(1)
    days = [
        None,
        *(date(2025, month, day) for month in (1, 2, 5) for day in (1, 2, 28)),
        *[date(2025, 2, 2)] * 9,
    ]
    rows = [
        (
            rng.choice([*["hot"] * 12, "sparse", None]),
            f"{rng.choice('ab')}{rng.random()}",
            rng.choice(days),
        )
        for _ in range(600)
    ]
    values = [None, 0, 1, -1, 7, 7, 7, -300, 10**6]
    return make_df(
        spark,
        "key string, id string, date date, value long",
        [(*row, rng.choice(values)) for row in rows],
    )


@pytest.mark.parametrize("steps", [1, 12])
def test_bucketed_lag_matches_window_lag(series, steps):
    order_by = [asc_nulls_last("date"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    bucket_id = range_bucket_id(series, isnull("date"), "date", "id")
    actual_df = with_lags(
        series,
        ["key"],
        order_by,
        bucket_id,
        {"far": ("id", steps), "near": ("value", 1)},
    )
    expected_df = series.withColumns(
        {"far": lag("id", steps).over(window), "near": lag("value").over(window)}
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_bucketed_row_number_matches_window_row_number(series):
    actual_df = with_row_number(
        series,
        ["key"],
        ["value", "id"],
        range_bucket_id(series, "value", "id"),
        "position",
    )
    expected_df = series.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize(
    "sampled", [0, 30, 600], ids=["no cuts", "long slices", "short slices"]
)
def test_results_are_independent_of_bucket_boundaries(series, sampled):
    order_by = ["date", "id"]
    bucket_id = range_bucket_id(series.limit(sampled), "date", "id")
    window = Window.partitionBy("key").orderBy(*order_by)
    numbered_df = with_row_number(series, ["key"], order_by, bucket_id, "position")
    actual_df = with_lags(
        numbered_df, ["key"], order_by, bucket_id, {"far": ("id", 12)}
    )
    expected_df = series.withColumns(
        {"position": row_number().over(window), "far": lag("id", 12).over(window)}
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_group_join_matches_null_keys(series):
    joined_df = join_per_group(
        series, series.groupBy("key", "date").count(), ["key", "date"]
    )
    assert joined_df.count() == 600


@pytest.mark.parametrize(
    ("limit", "kept"), [(2, 2), (1, 5)], ids=["few keys", "too many to broadcast"]
)
def test_prefilter_applies_only_within_broadcast_key_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    assert (
        joins.prefilter_by_keys(
            spark.range(5), spark.range(2).union(spark.range(2)), ["id"]
        ).count()
        == kept
    )


def test_as_of_join_returns_min_value_on_latest_date(spark):
    event_rows = [
        (1, date(2025, 1, 5), "a"),
        (1, date(2025, 1, 9), "c"),
        (1, date(2025, 1, 9), "b"),
        (1, None, "0"),
    ]
    events_df = make_df(spark, "key int, date date, label string", event_rows)
    probe_rows = [(1, date(2025, 1, day)) for day in (4, 5, 8, 9, 9, 30)] + [
        (2, date(2025, 1, 30))
    ]
    probes_df = make_df(
        spark,
        "probe int, key int, day date",
        [(i, *probe) for i, probe in enumerate(probe_rows)],
    )
    actual_df = join_as_of(probes_df, "day", events_df, ["key"], col("label"), "found")
    assert collect_by_key(actual_df, "probe", "found") == dict(
        enumerate([None, "a", "a", "b", "b", "b", None])
    )


def test_connected_components_resolves_long_unordered_chains_per_graph(spark):
    rng, edges, expected = Random(2), [], set()
    for graph in (1, 2):
        nodes = rng.sample(range(100), 100)
        for chain in (nodes[:70], nodes[70:98], nodes[98:]):
            edges += [
                (graph, max(pair), min(pair))
                for pair in zip(chain, chain[1:], strict=False)
            ]
            expected |= {
                (graph, node, min(chain)) for node in chain if node != min(chain)
            }
    actual_df = connected_components(
        make_df(spark, "graph int, node int, parent int", edges + edges[:9]), ["graph"]
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    "block_size", [1000, 12], ids=["one pass", "crowded blocks split again"]
)
def test_fuzzy_pairs_match_brute_force(spark, block_size):
    rng = Random(3)
    stems = ("".join(rng.choices("ab🙂", k=rng.randint(0, 6))) for _ in range(150))
    names = sorted(
        {
            (rng.choice([1, 1, 2]), stem + rng.choice(["", " mart", " mart"]))
            for stem in stems
        }
    )
    df = make_df(spark, "key int, name string", names)
    actual_df = find_fuzzy_pairs(df, df, ["key"], block_size).select(
        "probe.key", "probe.name", "target.name", "distance"
    )
    distances = (
        (key, a, b, edit_distance(a, b))
        for key, a in names
        for other_key, b in names
        if key == other_key
    )
    assert set(map(tuple, actual_df.distinct().collect())) == {
        pair for pair in distances if pair[3] in (1, 2)
    }


@pytest.mark.parametrize("salted_keys", [0, 1], ids=["no salts", "one group salted"])
@pytest.mark.parametrize("few", [1000, 0], ids=["tried directly", "through the index"])
def test_name_search_matches_brute_force(spark, monkeypatch, few, salted_keys):
    monkeypatch.setattr(salting, "is_small", lambda df: False)
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", salted_keys)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    rng = Random(4)

    def generate_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    def generate_rows(alphabet, max_length):
        return {
            (rng.choice([1, 2]), generate_text(alphabet, max_length))
            for _ in range(120)
        }

    names, searches = generate_rows("aaAbé%\\", 16), generate_rows("aaaaABÉ%_\\", 7)
    searches |= {(key, name) for key, name in names if len(name) > 12}
    names_df = make_df(spark, "key int, name string", names)
    searches_df = make_df(spark, "key int, search string", searches)
    actual_df = search_names(names_df, searches_df, ["key"], few)
    pairs = (
        (key, search, name)
        for key, search in searches
        for other_key, name in names
        if key == other_key
    )
    expected = [
        (key, search, name)
        for key, search, name in pairs
        if pattern_matches(f"%{search}%", name)
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
