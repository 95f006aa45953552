"""Embedding deduplication: spherical k-means cells, blockwise cosine similarity per cell, one vector kept per group."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import group_values_by_row
from millwright.llm.components import connected_components, union_sets
from millwright.llm.corpus import deduplicate_by_id
from millwright.llm.tiles import Tile, compare_in_tiles
from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table

_MAX_MATMUL_ELEMENTS = 2**21


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into k-means cells.

    There is one cell per ``rows_per_cell`` distinct vectors, but at least ``min_cells``, and no more than fit
    into ``max_centroid_bytes``, which limits the broadcast size. Centroids are fitted on about ``sample_per_cell``
    vectors each. Every vector is then assigned to its ``probes`` nearest cells; more probes raise recall and cost.
    """

    rows_per_cell: int = 1024
    min_cells: int = 16
    max_centroid_bytes: int = 64 * 2**20
    sample_per_cell: int = 64
    iterations: int = 4
    probes: int = 4
    block_rows: int = 6144


def group_similar_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.95, index: CellIndex = CellIndex()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links``, ``component_id`` and a ``kept`` flag per ``vec_id``.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at least
    ``min_cosine``. Exact duplicates are always linked and are searched once. The smallest id per component is kept.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, the rest are deduplicated by id, other columns
    are ignored, and empty input returns no rows.
    """
    vectors = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    vectors = vectors.withColumn(
        "digest",
        F.when(_is_finite_nonzero(F.col("embedding")), _digest(F.col("embedding"))),
    )
    aggs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
    distinct = stage_table(
        vectors.dropna(subset="digest").groupBy("digest", "embedding").agg(*aggs),
        "vectors",
    )

    assigned = distinct.withColumn(
        "cells", _nearest_cells(distinct, fit_centroids(distinct, index), index.probes)
    )
    members = stage_table(assigned.drop("digest"), "filed-vectors").withColumn(
        "cell", F.explode("cells")
    )
    link_fn = partial(_link_tile, min_cosine=min_cosine)
    edges = compare_in_tiles(
        members,
        "cell",
        "node",
        index.block_rows,
        link_fn,
        "node long, other long, partners long",
    )
    edges = stage_table(edges, "vector-links")

    groups = (
        distinct.join(
            edges.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    digests = stage_table(vectors.select("vec_id", "digest"), "vector-digests")
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(digests, groups, "digest", ["vec_id"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def fit_centroids(distinct_vectors: DataFrame, index: CellIndex) -> np.ndarray:
    """Fit unit centroids to vectors of the most common dimension. Each iteration is one Spark job over the sample."""
    dim_counts = distinct_vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    num_cells = max(index.min_cells, math.ceil(num_vectors / index.rows_per_cell))
    num_cells = max(1, min(num_cells, index.max_centroid_bytes // (4 * dim)))
    bucket = F.pmod(F.xxhash64("node"), max(num_vectors, 1))
    sample = distinct_vectors.filter(
        (F.size("embedding") == dim) & (bucket < num_cells * index.sample_per_cell)
    )
    sample = stage_table(sample.select("node", "embedding"), "centroid-sample")
    seeds = (
        sample.filter(bucket < 2 * num_cells + 32)
        .orderBy(bucket, "node")
        .limit(num_cells)
        .toArrow()["embedding"]
    )
    centroids = _normalize_vectors(seeds.combine_chunks(), dim).astype(np.float32)

    def sum_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, cell_indices = np.unique(
                batch["cell"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(cells), dim))
            np.add.at(sums, cell_indices, _normalize_vectors(batch["embedding"], dim))
            flat_idx = cells[:, None] * dim + np.arange(dim, dtype=np.int32)
            # Use fixed-point integers so the total does not depend on summation order.
            yield pa.record_batch(
                {
                    "slot": flat_idx.ravel(),
                    "sum": np.rint(sums.ravel() * 2**32).astype(np.int64),
                }
            )

    for _ in range(index.iterations if len(centroids) else 0):
        assigned = sample.select(
            "embedding", _nearest_cells(sample, centroids, 1)[0].alias("cell")
        )
        sums = assigned.mapInArrow(sum_by_cell, "slot int, sum long").groupBy("slot")
        sums = sums.agg(F.sum("sum").cast("float").alias("sum")).toArrow()
        new_centroids = np.zeros_like(centroids)
        new_centroids.flat[sums["slot"].to_numpy()] = sums["sum"].to_numpy()
        norms = np.linalg.norm(new_centroids, axis=1, keepdims=True)
        centroids = np.divide(
            new_centroids, norms, out=centroids.copy(), where=norms > 0
        )
    return centroids


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.size(vector), vector))
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, first scaling each by its largest absolute value to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> Column:
    """Return each vector's nearest cells. Vectors of any other dimension share one extra cell per dimension."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(centroids)
    num_cells, dim = centroids.shape
    probes = min(probes, num_cells)

    @F.arrow_udf("array<int>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        rows = np.flatnonzero(pc.list_value_length(embeddings).to_numpy() == dim)
        unit_vectors = _normalize_vectors(embeddings.take(rows), dim).astype(np.float32)
        blocks = np.array_split(
            unit_vectors, len(unit_vectors) * num_cells // _MAX_MATMUL_ELEMENTS + 1
        )
        cells = [
            np.argpartition(block @ broadcast.value.T, -probes)[:, -probes:].astype(
                np.int32
            )
            for block in blocks
        ]
        return group_values_by_row(
            np.repeat(rows, probes),
            pa.array(np.concatenate(cells).ravel()),
            len(embeddings),
        )

    size = F.size("embedding")
    return F.when(size == dim, assign_cells("embedding")).otherwise(F.array(-size))


def _link_tile(tile: Tile, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and one spanning-forest edge for each linked vector in a tile.

    A pair that shares several cells is counted only in the lowest-numbered one.
    """
    row_count = len(tile.rows)
    unit_vectors = _normalize_vectors(
        tile.rows["embedding"], len(tile.rows["embedding"][0])
    )
    cells = tile.rows["cells"].flatten().to_numpy().reshape(row_count, -1).T
    cell = tile.rows["cell"][0].as_py()
    copy_counts = tile.rows["copies"].to_numpy()
    roots = np.arange(row_count)
    degrees = np.zeros(row_count, np.int64)
    for left, right in tile.matches(
        lambda left, right: unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    ):
        left_cells = cells.take(left, axis=1)
        right_cells = cells.take(right, axis=1)
        is_first_shared_cell = ~(
            (left_cells[:, None] == right_cells).any(axis=1) & (left_cells < cell)
        ).any(axis=0)
        left, right = left[is_first_shared_cell], right[is_first_shared_cell]
        np.add.at(degrees, left, copy_counts[right])
        np.add.at(degrees, right, copy_counts[left])
        union_sets(roots, left, right)
    if (linked := degrees > 0).any():
        nodes = tile.rows["node"].to_numpy()
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "other": nodes[roots[linked]],
                "partners": degrees[linked],
            }
        )
