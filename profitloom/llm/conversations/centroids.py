"""Compute subtree totals of a forest using centroid decomposition.

A component is a connected part of the forest, identified by its root node (`top`). Removing its
centroid leaves subcomponents of at most half its size: one under each child of the centroid, and
one above it. The centroid and its descendants belong to the subtree of exactly the nodes on the
path from the centroid to the root, so their total is added along that path. Each subcomponent is
then split recursively. Every node therefore contributes to each of its ancestors exactly once, and
the number of levels is logarithmic in the forest's size, regardless of depth or fan-out.

Large components are split in parallel with joins, one level at a time. Once a component is small
enough, a single task finishes it using the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.llm.tasks import Batches, Columns, map_batches, rebatch_by_group
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.sinks.scratch import materialize

MAX_NODES_PER_TASK = 4096

# A node is on the centroid-to-root path if its subtree has over half of the component's weight.
_ON_HEAVY_PATH = "2 * weight > top_weight"


def compute_subtree_totals(
    forest: DataFrame,
    routes: DataFrame,
    values: Sequence[str],
    task_nodes: int = MAX_NODES_PER_TASK,
) -> DataFrame:
    """Sum each of the `values` columns over every node's subtree in a materialized `forest`.

    `forest` has one row per `node`, with its `parent`, its `depth`, the root of its tree as `top`,
    a `route` that passes through it, and a `weight` that is the subtree sum of a positive quantity.
    Centroids halve that weight. `routes` lists the `node` and `parent` of every edge on each
    `route` from a root; it assigns nodes to subcomponents without traversing their ancestors.
    """
    output_cols = [name for name in forest.columns if name not in ("top", "weight")]
    added_cols = [f"added_{name}" for name in values]
    pending = forest.withColumns(dict.fromkeys(added_cols, F.lit(0).cast("long")))
    small_dfs = []
    while True:
        sizes = pending.groupBy("top").agg(
            *alias_expressions(nodes="count(*)", top_weight="max(weight)")
        )
        large_components = materialize(
            sizes.filter(f"nodes > {int(task_nodes)}").drop("nodes")
        )
        if large_components.isEmpty():
            all_nodes = reduce(DataFrame.unionByName, small_dfs, pending)
            return _aggregate_small_components(all_nodes, values, added_cols).select(
                *output_cols
            )
        small_dfs.append(join_dimension(pending, large_components, "top", "left_anti"))
        pending = _split(
            join_dimension(pending, large_components, "top", "inner"), routes, values
        )


def _split(nodes: DataFrame, routes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split each component at its centroid, which becomes a singleton with its values zeroed."""
    centroids = first_per_key(
        nodes.filter(_ON_HEAVY_PATH), ["top"], "depth DESC"
    ).selectExpr(
        "top",
        "node AS centroid",
        "depth AS centroid_depth",
        "weight AS centroid_weight",
    )
    centroids = materialize(centroids)
    child_routes = join_dimension(
        routes, centroids.selectExpr("centroid AS parent", "top"), "parent", "inner"
    )
    child_routes = child_routes.selectExpr("top", "route", "node AS exit")
    joined = join_dimension(
        join_dimension(nodes, centroids, "top"),
        child_routes,
        ["top", "route"],
        match_nulls=True,
    )
    lower_top_expr = (
        "CASE WHEN node = centroid THEN node WHEN depth > centroid_depth THEN exit END"
    )
    joined = materialize(
        joined.selectExpr(
            "* EXCEPT (centroid, centroid_depth, exit)",
            f"{lower_top_expr} AS lower_top",
        )
    )

    totals = joined.filter("lower_top IS NOT NULL").groupBy("top")
    totals = materialize(
        totals.agg(
            *alias_expressions(**{f"cut_{name}": f"sum({name})" for name in values})
        )
    )
    updates = {
        **{
            f"added_{name}": f"added_{name} + IF({_ON_HEAVY_PATH}, cut_{name}, 0)"
            for name in values
        },
        **{
            name: f"IF({_ON_HEAVY_PATH} AND node <=> lower_top, 0, {name})"
            for name in values
        },
        "weight": f"weight - IF({_ON_HEAVY_PATH} AND lower_top IS NULL, centroid_weight, 0)",
        "top": "coalesce(lower_top, top)",
    }
    output_cols = nodes.drop("top_weight").columns
    return join_dimension(joined, totals, "top").selectExpr(
        *(f"{updates.get(c, c)} AS {c}" for c in output_cols)
    )


def _aggregate_small_components(
    nodes: DataFrame, values: Sequence[str], added_cols: Sequence[str]
) -> DataFrame:
    schema = nodes.drop("top", "weight", *added_cols).schema

    def aggregate_batches(batches: Batches) -> Iterator[Columns]:
        for batch, _ in rebatch_by_group(batches, ["component"]):
            parents = pc.index_in(batch["parent"], value_set=batch["node"])
            same_component = pc.equal(batch["top"].take(parents), batch["top"])
            parents = pc.if_else(same_component, parents, -1).fill_null(-1).to_numpy()
            node_values, totals = (
                np.stack([batch[n] for n in names], axis=1)
                for names in (values, added_cols)
            )
            subtree_totals = dict(
                zip(values, (totals + decompose(parents, node_values)).T)
            )
            yield [subtree_totals.get(name, batch[name]) for name in schema.names]

    partitioned = nodes.withColumn("component", F.xxhash64("top")).repartition(
        "component"
    )
    return map_batches(
        partitioned.sortWithinPartitions("component", "depth"),
        aggregate_batches,
        schema.toDDL(),
    )


def decompose(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the subtree totals of a small forest in memory.

    Parents must precede their children, and roots have a negative parent index. All components are
    split together, one level at a time. The remaining nodes are sorted by component and then in
    depth-first order, so a node's descendants within its component directly follow it.
    """
    dfs_start, dfs_end = _depth_first_spans(parents.tolist())
    totals = np.zeros_like(values)
    nodes = np.argsort(dfs_start)
    roots = _last_marked(nodes, parents[nodes] < 0)
    while len(nodes):
        positions = np.arange(len(nodes))
        offsets = dfs_start[roots] * (len(parents) + 1)
        subtree_sizes = (
            np.searchsorted(offsets + dfs_start[nodes], offsets + dfs_end[nodes])
            - positions
        )
        starts = np.flatnonzero(nodes == roots)
        component = np.cumsum(nodes == roots) - 1
        on_path = 2 * subtree_sizes > subtree_sizes[starts][component]
        centroid = np.maximum.reduceat(positions * on_path, starts)[component]

        in_subtree = (centroid <= positions) & (
            positions < centroid + subtree_sizes[centroid]
        )
        centroid_totals = np.add.reduceat(values[nodes] * in_subtree[:, None], starts)
        totals[nodes[on_path]] += centroid_totals[component[on_path]]

        roots = np.where(
            in_subtree, _last_marked(nodes, parents[nodes] == nodes[centroid]), roots
        )
        remaining = np.flatnonzero(positions != centroid)
        remaining = remaining[np.argsort(dfs_start[roots[remaining]], kind="stable")]
        nodes, roots = nodes[remaining], roots[remaining]
    return totals


def _depth_first_spans(parents: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of each node's subtree in depth-first order."""
    virtual_root = len(parents)
    parents = [parent if parent >= 0 else virtual_root for parent in parents]
    sizes = [1] * virtual_root + [0]
    starts = [0] * (virtual_root + 1)
    for node in reversed(range(virtual_root)):
        starts[node] = sizes[parents[node]]
        sizes[parents[node]] += sizes[node]
    for node, parent in enumerate(parents):
        starts[node] += starts[parent]
    return np.array(starts[:-1]), np.add(starts, sizes)[:-1]


def _last_marked(nodes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Return the nearest marked node at or before each position (a forward fill)."""
    return nodes[np.maximum.accumulate(np.arange(len(nodes)) * marks)]
