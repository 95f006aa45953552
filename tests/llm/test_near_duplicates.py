"""Tests that SimHash and embedding near-duplicate groups match brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from millwright.llm import queries
from millwright.llm.embedding_dedup import CellIndex, group_similar_embeddings
from millwright.llm.tiles import compare_in_tiles
from millwright.session import create_small_dataframe
from tests.support import index_by_key


def build_cosine_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def create_vector_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def test_skewed_group_pairs_are_compared_once_in_bounded_tiles(spark):
    def emit_pairs(tile):
        ids = tile.rows["id"].to_numpy()
        for left, right in tile.matches(
            lambda left, right: np.ones((len(ids[left]), len(ids[right])), bool)
        ):
            yield pa.record_batch(
                {
                    "left": ids[left],
                    "right": ids[right],
                    "held": np.full(len(left), len(ids)),
                }
            )

    df = spark.range(130).selectExpr("id", "IF(id < 100, 0, id DIV 3) AS team")
    pairs = compare_in_tiles(
        df, "team", "id", 10, emit_pairs, "left long, right long, held long"
    ).collect()
    team_by_id = dict(df.collect())
    expected = [
        (a, b) for a, b in combinations(range(130), 2) if team_by_id[a] == team_by_id[b]
    ]
    assert sorted((min(a, b), max(a, b)) for a, b, _ in pairs) == expected
    assert max(row.held for row in pairs) <= 40


def test_recall_stays_high_near_threshold_with_many_cells(spark):
    rng = np.random.default_rng(1)
    base_vectors, orthogonal_vectors = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = np.where(np.arange(2000) < 1500, 0.951, 0.949)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors,
        ]
    )
    vectors_df = create_vector_df(spark, vectors.tolist())
    groups = index_by_key(
        group_similar_embeddings(vectors_df, index=CellIndex(rows_per_cell=16)),
        "vec_id",
    )
    actual_degrees = np.array([groups[vec_id].n_links for vec_id in range(4000)])
    expected_degrees = build_cosine_adjacency(vectors).sum(axis=1)
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.97
