"""Build connected components from the edges found by each task, without enumerating all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pennyloom.operators.components import connected_components


class UnionFind:
    """Union-find over the nodes of a single task. Reduces any number of input edges to one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.places = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self.places[left]
        right = self.places[right]
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def link_matrix(self, is_edge: np.ndarray) -> None:
        """Union nodes from a bipartite adjacency matrix whose rows are the first nodes and columns are the rest.

        One edge per row and column is applied first. That connects most of a dense group and leaves few edges to check.
        """
        n_rows = len(is_edge)
        rows = np.flatnonzero(is_edge.any(axis=1))
        cols = np.flatnonzero(is_edge.any(axis=0))
        if len(rows):
            self.link(rows, n_rows + is_edge.argmax(axis=1)[rows])
            self.link(is_edge.argmax(axis=0)[cols], n_rows + cols)
            roots = self._roots(self.places)
            rows, cols = np.nonzero(
                is_edge & np.not_equal.outer(roots[:n_rows], roots[n_rows:])
            )
            self.link(rows, n_rows + cols)

    def least_linked(self) -> np.ndarray:
        """Return the smallest node in the component of each of ``nodes``, which may be the node itself."""
        return self.nodes[self._roots(np.arange(len(self.nodes)))]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        while ((parents := self._parents[indices]) != indices).any():
            self._parents[indices] = self._parents[parents]
            indices = self._parents[indices]
        return indices


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest node reachable from each ``node``. Edges must have ``parent`` < ``node``.

    The edges must be materialized, because a retried task may produce different edges for the same components.
    """
    roots = connected_components(edges, [])
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component_id", coalesce("parent", "node"))
        .drop("parent")
    )
