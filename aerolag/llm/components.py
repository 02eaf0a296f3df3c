"""Distributed connected components for graphs whose edges do not fit on one machine.

Applies the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
until every component is a star centered on its smallest node. Between iterations, each task contracts a bounded
partition of the edges in memory, which eliminates most of the iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.operators.joins import hint_sort_merge_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes themselves are omitted from the result.
    """
    edges = edges.toDF("node", "root").select(
        F.col("node").cast("long"), F.col("root").cast("long")
    )
    while True:
        edges, num_edges = materialize_with_total(
            edges.filter("node != root").distinct()
        )
        num_partitions = max(math.ceil(num_edges / links_per_task), 1)
        star_edges = materialize(
            edges.repartition(num_partitions)
            .mapInArrow(_contract_partition_edges, "node long, root long")
            .distinct()
        )
        if _has_converged(star_edges):
            return star_edges
        edges = _small_star(materialize(_large_star(star_edges)))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, roots = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(
                compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
            ),
            edges.schema,
        )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("node", "1 AS up", "0 AS down").union(
        edges.selectExpr("root", "0", "1")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    # Materialize before the downstream join so that adaptive query execution can split its skewed keys.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest neighbor of its root."""
    joined = edges.join(
        hint_sort_merge_join(
            _min_root_per_node(edges).withColumnRenamed("node", "root")
        ),
        "root",
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_roots = _min_root_per_node(edges)
    return (
        edges.join(hint_sort_merge_join(min_roots), "node")
        .select("root", "lowest")
        .union(min_roots)
        .toDF("node", "root")
    )
