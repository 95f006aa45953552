"""Connected components, using union-find within a tile and iterative Spark joins across the corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id`` (smallest reachable id), given (``node``, ``other``) edges.

    The smallest node of each component is omitted. In each iteration, every node takes its smallest neighbour as
    its parent and shortcuts to its grandparent, while its other edges move to the parents of their endpoints
    (Liu and Tarjan, 2019). Long paths halve per iteration, the edge count never grows, and high-degree nodes are
    salted in the joins.
    """
    edges = _stage_canonical_edges(raw_edges.withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = stage_table(
            edges.groupBy("node").agg(F.min("other").alias("parent")),
            "component-parents",
        )
        with_parents = lookup_join(edges, parents, "node", ["other"])
        with_parents = lookup_join(
            with_parents,
            parents.toDF("other", "beyond"),
            "other",
            ["node"],
            "left",
            like=edges,
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _stage_canonical_edges(
            with_parents.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("beyond", "other").alias("other"),
                (~is_parent_edge | F.isnotnull("beyond")).alias("moved"),
            )
        )
    return edges.select("node", F.col("other").alias("component_id"))


def _stage_canonical_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller id, deduplicate and stage the result."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges = (
        raw_edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    return stage_table(edges, "component-edges")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (``left``, ``right``) pair in place. ``roots`` maps each row to its set's smallest row."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
