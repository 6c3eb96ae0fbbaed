"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cohortmill.llm.batches import rebatch_by_key
from cohortmill.operators.relational import skew_aware_join
from cohortmill.runtime import materialize_as_parquet

EDGES = "node bigint, root bigint"
# Number of edges a task merges in memory per batch.
MERGED_AT_ONCE = 500_000


def star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star: one edge from each non-root node, in ascending order, to the smallest node."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    (a, b), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots do not get a row of their own.

    `edges` must point from a `node` to a smaller `root`, as returned by `star_edges`. Following Kiveris et al.,
    "Connected Components in MapReduce and Beyond", two steps alternate until convergence: each task merges the edges of
    its nodes into stars, then every edge is redirected to the smallest neighbour of its root. The edge count never
    grows, and the edges into a high-degree node are never collected in one task. Each iteration is materialized, so
    losing an executor only reruns that executor's tasks.
    """
    edges = edges.withColumn("moved", lit(True))
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize_as_parquet(
            by_node.mapInArrow(_merge_into_stars, f"{EDGES}, moved boolean"),
            "components",
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
        min_neighbours = (
            edges.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        edges = skew_aware_join(edges, min_neighbours, ["root"], row_id="node").select(
            "node",
            coalesce("above", "root").alias("root"),
            col("above").isNotNull().alias("moved"),
        )


def _merge_into_stars(batches):
    for edges in rebatch_by_key(batches, ["node"], MERGED_AT_ONCE):
        sources, targets, changed = (column.to_numpy() for column in edges.columns)
        nodes, roots = star_edges(sources, targets)
        changed = (
            changed.any() or (roots[np.searchsorted(nodes, sources)] != targets).any()
        )
        yield pa.record_batch(
            {"node": nodes, "root": roots, "moved": np.full(len(nodes), changed)}
        )
