"""Merge the links found by each task into table-wide duplicate classes (connected components).

Exact duplicates are first collapsed into one node. Each task then emits only a link count and one
spanning forest edge per linked node, so shuffle size does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.tasks import Batches, Columns, map_batches
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

EDGES_PER_TASK = 1_000_000
LINK_COUNT_SCHEMA = "node long, parent long, links long"


class LinkCounter:
    """Counts links between the rows of a batch with `node` and `copies` columns."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._nodes, self._node_of = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        self._copies = batch["copies"].to_numpy()
        self._roots = np.arange(len(self._nodes))
        self._links = np.zeros(len(self._nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows. Each pair of nodes must be reported once in the whole job."""
        np.add.at(self._links, self._node_of[left], self._copies[right])
        np.add.at(self._links, self._node_of[right], self._copies[left])
        self._roots = _union_find(
            self._roots, self._node_of[left], self._node_of[right]
        )

    def columns(self) -> Columns:
        has_links = self._links > 0
        return (
            self._nodes[has_links],
            self._nodes[self._roots[has_links]],
            self._links[has_links],
        )


def deduplicate_nodes(df: DataFrame) -> DataFrame:
    """Materialize one row per `key` with its minimum `id`, row count (`copies`) and other columns.

    `node` is a surrogate key assigned in `id` order. Unlike `id`, it is unique and never null.
    """
    other_aggs = [
        F.first(name).alias(name) for name in df.columns if name not in ("id", "key")
    ]
    deduped = df.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *other_aggs
    )
    ordered = deduped.orderBy(F.asc_nulls_last("id"), "key")
    return materialize(ordered.withColumn("node", F.monotonically_increasing_id()))


def assign_classes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each `key` with its per-row `n_links`, `class_id` and representative flag `leads`."""
    link_counts = materialize(link_counts)
    links = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    parents = connected_components(link_counts.select("node", "parent"))
    with_roots = (
        nodes.join(links, "node", "left")
        .join(parents, "node", "left")
        .selectExpr(
            "key",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(parent, node) AS root",
            "parent IS NULL AS leads",
        )
    )
    return join_dimension(
        with_roots, nodes.selectExpr("node AS root", "id AS class_id"), "root"
    ).drop("root")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `parent`) edges, map each node to its component's minimum, omitting roots.

    Each iteration runs union-find per partition, then applies pointer jumping. The edge count never
    grows, and edges are partitioned by their larger endpoint so that a hub is not a hot key.
    """
    num_partitions = 1 + edges.count() // edges_per_task
    while True:
        partitioned = edges.repartition(num_partitions, F.greatest("node", "parent"))
        edges = materialize(
            map_batches(partitioned, _contract_edges, "node long, parent long")
        )
        endpoints = edges.selectExpr(
            "stack(2, node, 1, parent, 0) AS (node, is_child)"
        ).groupBy("node")
        role_counts = endpoints.agg(
            F.expr("sum(is_child) + 1 - min(is_child) AS roles")
        )
        if not role_counts.filter("roles > 1").count():
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        edges = join_dimension(edges, grandparents, "parent").selectExpr(
            "node", "nvl(above, parent) AS parent"
        )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if endpoints := [np.stack([batch["node"], batch["parent"]]) for batch in batches]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        parents = nodes[_union_find(np.arange(len(nodes)), left, right)]
        yield nodes[parents < nodes], parents[parents < nodes]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each root to its smallest neighbour and compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
