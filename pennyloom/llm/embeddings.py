"""Semantic near-duplicate detection on embeddings, for texts with the same meaning but different wording.

Identical vectors are deduplicated before the search. Each vector is assigned to one cell of an inverted file (IVF)
index and probes its nearest cells, first using only its binary code. Similarity estimates and their confidence bounds
prune nearly all pairs. Only probes with remaining candidate pairs are repeated with the full vector for exact scoring.

Cells are compared in tiles of bounded size. A tile emits a count and one edge per vector instead of every pair. Pairs
within a cell's *core*, the vectors within half the threshold angle of its centroid, are not compared: the triangle
inequality guarantees that they match, so a dense cluster of near-duplicates is counted in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pennyloom.llm.arrays import to_binary_array, unpack_binary_array, unpack_list_array
from pennyloom.llm.binary_codes import Quantiser, normalize_rows
from pennyloom.llm.linking import UnionFind, with_component
from pennyloom.llm.tasks import Columns, arrow_schema, map_partitions
from pennyloom.operators.columns import union_all
from pennyloom.operators.joins import join_per_group
from pennyloom.session import configure
from pennyloom.sources.scratch import materialize

SAMPLE_PER_CELL = 8

_ENCODED_SCHEMA = """digest struct<low: long, high: long>, node long, copies long, vector array<{component}>,
    cells array<int>, home int, in_core boolean, code binary, correction float, error float"""
_CODE_COLUMNS = ["node", "home", "code", "correction", "error"]
_UNRESOLVED_PROBE_SCHEMA = "node long, cell int"
_LINKS_SCHEMA = "node long, parent long, links long"

# Tolerance for float32 rounding error in similarity estimates.
_ROUNDING_TOLERANCE = 1e-4

# Cosine margin that shrinks each core, so rounding cannot put two of its members below the threshold.
_CORE_MARGIN = 1e-9


def _units(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix of zero-padded, L2-normalized rows."""
    values, sizes = unpack_list_array(vectors)
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = values
    return normalize_rows(matrix)


@dataclass(frozen=True, eq=False)
class _NeighbourSearch:
    """Executor-side encoding and search using a fitted quantiser."""

    quantiser: Quantiser
    threshold: float
    probes: int
    confidence: float

    def encode(self, batch: pa.RecordBatch) -> Columns:
        """Add each vector's nearest cells, home cell, core membership flag, code, correction factor and error."""
        unit_vectors = self._units(batch)
        cells = self.quantiser.cells(unit_vectors, self.probes)
        codes, corrections, errors = self.quantiser.encode(unit_vectors, cells[:, 0])
        centroid_cosine = np.vecdot(
            unit_vectors,
            normalize_rows(self.quantiser.centroids[cells[:, 0]].astype(np.float64)),
        )
        return dict(zip(batch.column_names, batch.columns, strict=True)) | {
            "cells": list(cells.astype(np.int32)),
            "home": cells[:, 0],
            "in_core": centroid_cosine
            >= math.cos(math.acos(self.threshold) / 2) + _CORE_MARGIN,
            "code": to_binary_array(
                codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
            ),
            "correction": corrections,
            "error": errors,
        }

    def open_visits(self, queries: pa.RecordBatch, members: pa.RecordBatch) -> Columns:
        """Return the probes that still have a candidate among the cell's members after pruning by binary code."""
        queries = queries.filter(self._open_pairs(queries, members).any(axis=1))
        return {"node": queries["node"], "cell": queries["cell"]}

    def links(self, queries: pa.RecordBatch, members: pa.RecordBatch) -> Columns:
        """Score candidate pairs exactly and return each vector's link count and lowest connected node."""
        is_candidate = self._open_pairs(queries, members)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        queries, members = queries.take(rows), members.take(columns)
        same_length = np.equal.outer(
            *(side["vector"].value_lengths().to_numpy() for side in (queries, members))
        )
        meets_threshold = (
            self._units(queries) @ self._units(members).T >= self.threshold
        )
        is_link = is_candidate[np.ix_(rows, columns)] & same_length & meets_threshold

        union_find = UnionFind(np.append(queries["node"], members["node"]))
        union_find.link_matrix(is_link)
        link_counts = np.append(
            is_link @ members["copies"].to_numpy(),
            queries["copies"].to_numpy() @ is_link,
        )
        return {
            "node": union_find.nodes,
            "parent": union_find.least_linked(),
            "links": np.bincount(union_find.places, link_counts),
        }

    def _units(self, batch: pa.RecordBatch) -> np.ndarray:
        return _units(batch["vector"], len(self.quantiser.rotation))

    def _open_pairs(
        self, queries: pa.RecordBatch, members: pa.RecordBatch
    ) -> np.ndarray:
        home_cells, corrections, errors = (
            queries[name].to_numpy() for name in ("home", "correction", "error")
        )
        codes = unpack_binary_array(queries["code"])[0].reshape(len(queries), -1)
        estimates = self.quantiser.estimates(
            codes, corrections, home_cells, self._units(members)
        )
        is_candidate = (
            estimates
            >= (self.threshold - _ROUNDING_TOLERANCE - self.confidence * errors)[
                :, None
            ]
        )
        # If two vectors probe each other's cells, evaluate the pair only once, with the lower node id as the query.
        rows = np.flatnonzero(is_candidate.any(axis=1))
        cells = unpack_list_array(members["cells"])[0].reshape(len(members), -1)
        is_mutual = np.logical_or.reduce(
            [np.equal.outer(home_cells[rows], probed) for probed in cells.T]
        )
        is_candidate[rows] &= ~is_mutual | np.less.outer(
            queries["node"].to_numpy()[rows], members["node"].to_numpy()
        )
        return is_candidate


def _by_tile(
    queries: DataFrame,
    members: DataFrame,
    tile_size: int,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the queries and members of each ``cell``, in tiles of about ``tile_size`` rows per side."""
    sides = {"row": queries, "column": members}
    output_schema = arrow_schema(schema)
    num_blocks = ceil(count("*") / tile_size)
    row_blocks, column_blocks = (
        side.groupBy("cell").agg(num_blocks.alias(f"{axis}s"))
        for axis, side in sides.items()
    )
    # Safe to broadcast: the grid has one row per cell, and the quantiser's sample size bounds the number of cells.
    grid = broadcast(row_blocks.join(column_blocks, "cell"))

    def assign_tiles(axis: str, other_axis: str) -> DataFrame:
        block = pmod(xxhash64("node"), col(f"{axis}s")) + 1
        other_blocks = sequence(lit(1), col(f"{other_axis}s"))
        assigned = (
            sides[axis]
            .join(grid, "cell")
            .withColumns({axis: block, "is_visitor": lit(axis == "row")})
        )
        return assigned.withColumn(other_axis, explode(other_blocks)).drop(
            "rows", "columns"
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.to_batches())
        inputs = batch.filter(batch["is_visitor"]), batch.filter(
            pc.invert(batch["is_visitor"])
        )
        return (
            pa.table(compare(*inputs), schema=output_schema)
            if all(map(len, inputs))
            else output_schema.empty_table()
        )

    tiles = union_all([assign_tiles("row", "column"), assign_tiles("column", "row")])
    return tiles.groupBy("cell", "row", "column").applyInArrow(process_tile, schema)


def _assign_members_and_probes(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key members and probes by ``cell``. Cell ``c``'s core is ``~c``, probed with ``c`` except by its own members."""
    home_cell, cell = col("home"), col("cell")
    core_cell = when(col("in_core"), bitwise_not(home_cell))
    members = encoded.select(
        "node",
        "copies",
        "vector",
        "cells",
        coalesce(core_cell, home_cell).alias("cell"),
    )
    probes = encoded.withColumn(
        "cell", explode(concat("cells", transform("cells", bitwise_not)))
    )
    return members, probes.filter(~cell.eqNullSafe(core_cell)).select(
        *_CODE_COLUMNS, cell
    )


def _links_within_cores(encoded: DataFrame) -> DataFrame:
    """Link each core member to all other members of that core with the same vector length."""
    core_keys = ["home", "length"]
    copies = col("copies")
    members = encoded.filter("in_core").select(
        "node", copies, "home", size("vector").alias("length")
    )
    cores = members.groupBy(*core_keys).agg(
        F.min("node").alias("parent"), F.sum(copies).alias("size")
    )
    return join_per_group(members, cores, core_keys).select(
        "node", "parent", (col("size") - copies).alias("links")
    )


def _digest(vector: Column) -> Column:
    """Return a 128-bit deduplication hash of the vector, or null if the vector is invalid."""
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    return when(
        is_valid,
        struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")),
    )


def _fit_quantiser(
    valid_rows: DataFrame, threshold: float, sample_components: int, seed: int
) -> Quantiser:
    """Fit a quantiser with about ``2 * sqrt(n)`` cells for ``n`` vectors, balancing cell selection and search costs."""
    num_vectors, dimensions = valid_rows.select(
        count("*"), F.max(size("vector"))
    ).first()
    if not num_vectors:
        return Quantiser.fit(np.ones((1, 1)), 1, threshold, seed)
    num_cells = max(
        1,
        min(
            2 * math.isqrt(num_vectors),
            sample_components // max(dimensions, 64) // SAMPLE_PER_CELL,
        ),
    )
    sample = (
        valid_rows.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(SAMPLE_PER_CELL * num_cells)
        .select("vector")
        .toArrow()
    )
    return Quantiser.fit(
        _units(sample["vector"].combine_chunks(), dimensions),
        num_cells,
        threshold,
        seed,
    )


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.95,
    probes: int = 12,
    confidence: float = 4.0,
    tile_size: int = 1024,
    sample_components: int = 1 << 23,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links`` and ``component_id``, the lowest id in its connected component.

    Two rows are linked if their ``embedding`` cosine similarity, in double precision, is at least ``threshold``. A link
    is missed only if neither vector has the other's cell among its ``probes`` nearest, or if the estimate is
    ``confidence`` standard errors too low. Cells are fitted on a sample of at most ``sample_components`` vector
    components, but all rows are indexed.

    Vectors that are null, empty or zero, or have a null or non-finite component, have no links. Vectors of different
    lengths are never linked. Identical vectors are linked, including duplicate rows. Rows with a null id have no links
    and a null ``component_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    spark = configure(embeddings.sparkSession)
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vec_id = col("vec_id").cast("long")
    vector = col("embedding").cast(f"array<{element_type}>")
    digest = when(vec_id.isNotNull(), _digest(vector))
    rows = embeddings.select(vec_id, vector.alias("vector"), digest.alias("digest"))
    valid_rows = rows.filter(isnotnull("digest"))
    quantiser = _fit_quantiser(valid_rows, threshold, sample_components, seed)
    search_bc = spark.sparkContext.broadcast(
        _NeighbourSearch(quantiser, threshold, probes, confidence)
    )

    dedup_aggs = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    deduplicated = valid_rows.groupBy("digest").agg(*dedup_aggs)
    schema = _ENCODED_SCHEMA.format(component=element_type)
    encoded = materialize(
        map_partitions(
            deduplicated, lambda batches: map(search_bc.value.encode, batches), schema
        ),
        "codes",
    )

    members, queries = _assign_members_and_probes(encoded)
    queries = _by_tile(
        queries,
        members,
        tile_size,
        lambda *tile: search_bc.value.open_visits(*tile),
        _UNRESOLVED_PROBE_SCHEMA,
    )
    queries = materialize(queries.distinct(), "open-visits").join(
        encoded.select(*_CODE_COLUMNS, "copies", "vector"), "node"
    )
    links = _by_tile(
        queries,
        members,
        tile_size,
        lambda *tile: search_bc.value.links(*tile),
        _LINKS_SCHEMA,
    )
    links = materialize(links.unionByName(_links_within_cores(encoded)), "links")

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component(
        encoded.select("digest", "node", "copies"),
        links.filter(col("parent") < col("node")),
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_rows = valid_rows.select("vec_id", "digest").join(
        components.join(link_counts, "node", "left"), "digest"
    )
    invalid_rows = rows.filter(isnull("digest")).select("vec_id", lit(0), "vec_id")
    return linked_rows.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid_rows
    )
