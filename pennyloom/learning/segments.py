"""Budget segmentation by spending mix using k-means.

A budget's *profile* is each category's share of its total spend. Profiles are stored in long format, one row per budget
and category, so mean profiles and distances are exact for any number of categories.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from pennyloom.functions.money import CENTS_TOTAL_TYPE, safe_divide
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.series import range_bucket_id_if_large, with_row_number
from pennyloom.sources.scratch import cached, materialize

NUM_SEGMENTS = 5

_SEEDS = (0, 1)
_BUDGETS_PER_TASK = 2000
_MAX_TASKS = 10_000


@dataclass(frozen=True)
class Segmentation:
    """Each budget's segment and centroid distance (``members``) and each segment's mean shares (``profiles``)."""

    members: DataFrame
    profiles: DataFrame


def _deterministic_sum(value: Column) -> Column:
    """Sum shares or squared shares as decimals, so the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,20)")).cast("double")


def _compute_category_shares(spend: DataFrame) -> DataFrame:
    charges = spend.filter(col("amount_spent") > 0)
    by_category = charges.groupBy("budget_id", "category_name").agg(
        F.sum("amount_spent").alias("spend")
    )
    totals = by_category.groupBy("budget_id").agg(
        F.sum("spend").cast(CENTS_TOTAL_TYPE).alias("total_spend")
    )
    share = safe_divide(col("spend"), col("total_spend")).alias("share")
    return join_per_group(by_category, totals, ["budget_id"]).select(
        "budget_id", "category_name", "total_spend", share
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Convert each budget's profile to a sparse ``features`` vector with one dimension per category."""
    categories = materialize(
        shares.select(lit(0).alias("all"), "category_name").distinct(), "categories"
    )
    category_index = with_row_number(
        categories,
        ["all"],
        ["category_name"],
        range_bucket_id_if_large(categories, "category_name"),
        "axis",
    )
    entries = sort_array(
        collect_list(struct((col("axis") - 1).alias("index"), "share"))
    )
    fields = {
        "type": lit(0),
        "size": lit(categories.count()),
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector_json = to_json(
        struct(
            struct(*(field.alias(name) for name, field in fields.items())).alias(
                "features"
            )
        )
    )
    # Spark has no SQL function that builds a sparse vector, but from_json can parse one from VectorUDT's storage fields.
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        join_per_group(shares, category_index, ["category_name"])
        .groupBy("budget_id")
        .agg(features.alias("features"))
    )


def _assign_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each budget a ``cluster`` using the lower-cost of two k-means runs."""
    budgets = shares.select("budget_id").distinct()
    num_partitions = min(ceil(budgets.count() / _BUDGETS_PER_TASK), _MAX_TASKS)
    if not num_partitions:
        return budgets.withColumn("cluster", lit(0))
    # A seeded run is reproducible only with the same partitioning and row order.
    with cached(
        _build_feature_vectors(shares)
        .repartition(num_partitions, "budget_id")
        .sortWithinPartitions("budget_id")
    ) as features:
        # The block solver fails when there are fewer distinct profiles than segments.
        models = (
            KMeans(
                k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
            ).fit(features)
            for seed in _SEEDS
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return materialize(
            best_model.transform(features).select("budget_id", "cluster"), "clusters"
        )


def _compute_mean_profiles(
    clustered_shares: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute each cluster's ``mean_share`` per category and its ``segment`` number, ordered by lowest budget id."""
    sizes = clusters.groupBy("cluster").agg(
        count("*").alias("budgets"), F.min("budget_id").alias("lowest_id")
    )
    lowest_ids = sizes.agg(sort_array(collect_list("lowest_id"))).scalar()
    segments = sizes.withColumn(
        "segment", array_position(lowest_ids, col("lowest_id")).cast("int")
    )
    sums = clustered_shares.groupBy("cluster", "category_name").agg(
        _deterministic_sum(col("share")).alias("sum")
    )
    return sums.join(segments, "cluster").select(
        "cluster",
        "segment",
        "budgets",
        "category_name",
        (col("sum") / col("budgets")).alias("mean_share"),
    )


def _with_distance(clustered_shares: DataFrame, mean_profiles: DataFrame) -> DataFrame:
    """Return each budget's distance to its mean profile, whose squared norm covers categories the budget lacks."""
    mean, share = col("mean_share"), col("share")
    squared_norms = mean_profiles.groupBy("segment").agg(
        _deterministic_sum(mean * mean).alias("squared_length")
    )
    offsets = (
        clustered_shares.join(mean_profiles, ["cluster", "category_name"])
        .groupBy("budget_id", "total_spend", "segment")
        .agg(_deterministic_sum(share * (share - 2 * mean)).alias("offset"))
    )
    distance = sqrt(greatest(col("squared_length") + col("offset"), lit(0.0)))
    return offsets.join(squared_norms, "segment").select(
        "budget_id", "total_spend", "segment", distance.alias("distance")
    )


def segment_budgets(spend: DataFrame, num_segments: int = NUM_SEGMENTS) -> Segmentation:
    """Cluster budgets that have charges into at most ``num_segments`` segments, numbered by lowest budget id."""
    shares = materialize(_compute_category_shares(spend), "spending-mix")
    clusters = _assign_clusters(shares, num_segments)
    clustered_shares = shares.join(clusters, "budget_id")
    mean_profiles = materialize(
        _compute_mean_profiles(clustered_shares, clusters), "mean-profiles"
    )
    return Segmentation(
        members=_with_distance(clustered_shares, mean_profiles),
        profiles=mean_profiles.drop("cluster"),
    )
