"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in few
iterations even for long chains, and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pennyloom.operators.joins import join_per_group
from pennyloom.sources.scratch import materialize


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    min_parents = edges.groupBy(*keys, col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = join_per_group(edges, min_parents, [*keys, "parent"], "left")
    return joined.select(
        *keys, "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    min_parents = edges.groupBy(*keys, "node").agg(F.min("parent").alias("least"))
    joined = join_per_group(edges, min_parents, [*keys, "node"])
    return joined.select(
        *keys, child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(
        *keys, posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its component's minimum node, as ``parent``. The minimum node has no row of its own.

    ``edges`` must have the ``keys`` columns, which identify independent graphs, plus ``node`` and ``parent``,
    with ``parent < node``.
    """
    edges = materialize(edges.select(*keys, "node", "parent").distinct(), "edges")
    while not _is_star_forest(edges, keys):
        edges = materialize(_small_star(_large_star(edges, keys), keys), "edges")
    return edges
