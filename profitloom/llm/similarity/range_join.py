"""Exact cosine similarity self-join of embeddings, implemented as a metric range join.

On the unit sphere, a cosine similarity of t corresponds to a distance of r = sqrt(2 - 2t). Each
vector's home cell is the Voronoi cell of its nearest pivot. If x has a neighbour in the cell of
pivot p, then by the triangle inequality x is within r of the hyperplane between the two pivots. So
x is replicated only to such cells, and each cell is joined independently.

The bound prunes well once each cluster has a pivot, so many pivots are chosen by farthest-first
traversal. Their small cells are grouped into packs, and a vector is sent to each pack at most once.
Uniformly distributed high-dimensional vectors are near every boundary; the work is then quadratic,
but is still split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.arrays import make_list_array, lengths_to_offsets
from profitloom.llm.frames import get_shuffle_partitions
from profitloom.llm.similarity.classes import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_classes,
    deduplicate_nodes,
)
from profitloom.llm.tasks import Batches, Columns, map_batches, rebatch_by_group
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

MIN_PACKS, MAX_PIVOTS = 4, 2048
PIVOTS_PER_PACK = 64
SAMPLE_PER_PIVOT = 8

_ROWS_PER_BATCH = 256
_ROUNDING, _SINGLE_ROUNDING = 1e-9, 1e-6
_TILE_KEYS = ["cell", "block", "stripe"]
_TARGET, _RESIDENT, _VISITOR = range(3)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, *, cell_rows: int = 4096
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows link if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and `kept` marks rows with that
    id. `cell_rows` sizes the packs and tiles and does not affect the result. Pivots are chosen from
    a sample of at most 16,384 vectors.

    A row has no links if its id is null, or its vector is null, empty, zero, or contains a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link like any
    other identical vectors, extra columns are ignored regardless of name, and empty input produces
    empty output.
    """
    vector_type = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    valid_expr = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    key_expr = "concat_ws(':', hex(xxhash64(vector)), hex(xxhash64(1, vector)))"
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    df = df.selectExpr(
        "*", f"if(id IS NOT NULL AND {valid_expr}, {key_expr}, NULL) AS key"
    )
    nodes = deduplicate_nodes(df.filter("key IS NOT NULL"))

    packs = min(max(nodes.count() // cell_rows + 1, MIN_PACKS), MAX_PIVOTS)
    pivots = _choose_pivots(nodes, min(PIVOTS_PER_PACK * packs, MAX_PIVOTS))
    assign_cells = partial(_assign_cells, pivots, packs, math.sqrt(2 - 2 * threshold))
    schema = (
        f"node long, copies long, vector {vector_type}, home long, cells array<long>"
    )
    located = materialize(
        map_batches(nodes.select("node", "copies", "vector"), assign_cells, schema)
    )
    link_counts = map_batches(
        _tiles(located, cell_rows), partial(_join_tiles, threshold), LINK_COUNT_SCHEMA
    )

    return join_dimension(df, assign_classes(nodes, link_counts), "key").selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, id) AS component_id",
        "id <=> coalesce(class_id, id) AS kept",
    )


def _choose_pivots(
    nodes: DataFrame, max_pivots: int
) -> Broadcast[dict[int, np.ndarray]]:
    """Broadcast up to `max_pivots` unit vectors for each embedding size.

    Pivots are chosen by farthest-first traversal of a hash-based sample.
    """
    sample = nodes.orderBy("key").limit(SAMPLE_PER_PIVOT * max_pivots).select("vector")
    pivots = {}
    for dim, group in groupby(
        sorted(sample.toArrow()["vector"].to_numpy(), key=len), len
    ):
        normalized = _l2_normalize(_scale_rows(np.stack(list(group))))
        chosen = [0]
        normalized_f32 = normalized.astype(np.float32)
        max_cosines = np.full(len(normalized), -1, np.float32)
        while len(chosen) * SAMPLE_PER_PIVOT < len(normalized):
            np.maximum(
                max_cosines,
                np.einsum("ij,j", normalized_f32, normalized_f32[chosen[-1]]),
                out=max_cosines,
            )
            chosen.append(max_cosines.argmin())
        pivots[dim] = normalized[chosen]
    return nodes.sparkSession.sparkContext.broadcast(pivots)


def _assign_cells(
    all_pivots: Broadcast, packs: int, radius: float, batches: Batches
) -> Iterator[Columns]:
    """Append the pack of each vector's home cell and the list of all packs it is compared in."""
    padded_radius = radius + math.sqrt(_ROUNDING)
    pack_ids = np.arange(packs)
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            pivots = all_pivots.value.get(dim, np.eye(1, dim))
            margins = (
                padded_radius * _cosine_to_euclidean(pivots @ pivots.T)
                + _SINGLE_ROUNDING
            ).astype(np.float32)
            dim_batch = batch.filter(dims == dim)
            for start in range(0, dim_batch.num_rows, _ROWS_PER_BATCH):
                chunk = dim_batch.slice(start, _ROWS_PER_BATCH)
                cosines = _l2_normalize(_to_scaled_matrix(chunk["vector"])) @ pivots.T
                home = cosines.argmax(axis=1)
                in_range = cosines + margins[home] >= cosines.max(axis=1, keepdims=True)
                in_range = np.pad(in_range, [(0, 0), (0, -len(pivots) % packs)])
                in_range = in_range.reshape(len(in_range), -1, packs).any(axis=1)
                home = home % packs
                # Replicate in only one direction between any two packs, so that each pack
                # receives vectors from about half of the others.
                pack_delta = pack_ids - home[:, None]
                in_range &= (pack_delta % 2 == 1) == (pack_delta > 0)
                id_offset = dim * MAX_PIVOTS
                cells = make_list_array(
                    id_offset + np.nonzero(in_range)[1],
                    lengths_to_offsets(in_range.sum(axis=1)),
                )
                yield *chunk.columns, id_offset + home, cells


def _tiles(located: DataFrame, cell_rows: int) -> DataFrame:
    """Split each cell's home vectors into target blocks, and all its vectors into probe stripes."""
    members = located.withColumn("cell", F.explode("cells")).drop("cells")
    split_counts = members.groupBy("cell").agg(
        F.expr(f"ceil(count_if(cell = home) / {2 * cell_rows}) AS blocks"),
        F.expr(f"ceil(count(*) / {4 * cell_rows}) AS stripes"),
    )
    members = join_dimension(
        members, split_counts.filter("blocks > 0"), "cell", "inner"
    )
    probe_expr = f"""transform(sequence(0, blocks - 1), block -> struct(
        block AS block, pmod(xxhash64(node), stripes) AS stripe,
        if(cell = home, {_RESIDENT}, {_VISITOR}) AS role))"""
    target_expr = f"""transform(sequence(0, stripes - 1), stripe -> struct(
        pmod(xxhash64(node), blocks) AS block, stripe AS stripe, {_TARGET} AS role))"""
    placement_expr = (
        f"inline(if(cell = home, concat({probe_expr}, {target_expr}), {probe_expr}))"
    )
    tiles = members.selectExpr("node", "copies", "vector", "cell", placement_expr)
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "role")


def _join_tiles(threshold: float, batches: Batches) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        for start, end in pairwise(offsets):
            yield _join_tile(batch[start:end], threshold).columns()


def _join_tile(tile: pa.RecordBatch, threshold: float) -> LinkCounter:
    roles = tile["role"].to_numpy()
    node_ids = tile["node"].to_numpy()
    counter = LinkCounter(tile)
    if not (num_targets := np.count_nonzero(roles == _TARGET)):
        return counter
    targets = _to_scaled_matrix(tile["vector"][:num_targets])
    unit_targets = _l2_normalize(targets).T
    for start in range(num_targets, tile.num_rows, _ROWS_PER_BATCH):
        probes = _to_scaled_matrix(tile["vector"][start : start + _ROWS_PER_BATCH])
        cosines = (_l2_normalize(probes) @ unit_targets).ravel()
        candidates = np.flatnonzero(cosines >= threshold - _ROUNDING)
        probe_idx, target_idx = np.divmod(candidates, num_targets)
        linked = (roles[start + probe_idx] == _VISITOR) | (
            node_ids[start + probe_idx] < node_ids[target_idx]
        )
        # Rounding in a matrix product depends on its shape, so recompute pairs near the threshold.
        for pair in np.flatnonzero(
            linked & (cosines[candidates] < threshold + _ROUNDING)
        ):
            linked[pair] = (
                _cosine_similarity(probes[probe_idx[pair]], targets[target_idx[pair]])
                >= threshold
            )
        counter.add(start + probe_idx[linked], target_idx[linked])
    return counter


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    return _scale_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))
