"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Distinct texts that match on a band of their MinHash signatures share an LSH bucket. A large
   bucket is split into blocks, and each pair of blocks forms a tile, which bounds the work per
   task. A dense cluster of near-duplicates (a `crowd`) is compared once, not in every band.
2. Within each tile, pairs of signatures are compared sixteen values at a time. A pair is pruned
   once its posterior probability of reaching the threshold falls below the tolerance.
3. Only texts that still belong to a candidate pair are shuffled to the tile for exact verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.llm.arrays import (
    find_split_points,
    lengths_to_offsets,
    concat_ranges,
    as_ragged_bytes,
    get_value_offsets,
)
from profitloom.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    get_shuffle_partitions,
    text_key,
)
from profitloom.llm.similarity.classes import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_classes,
    deduplicate_nodes,
)
from profitloom.llm.similarity.crowds import OWN_BAND, with_dense_clusters
from profitloom.llm.similarity.minhash import BAND_BYTES, MinHashTest, ShingleSets
from profitloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    rebatch_by_group,
)
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.sinks.scratch import materialize

_PAIRS_PER_BATCH = 1 << 18
_TILE_KEYS = ["bucket", "band", "tile"]
_PLACEMENT_COLUMNS = [*_TILE_KEYS, "side", "node", "crowd"]
# A tile pairs the rows of its left block with those of its right block, or one block with itself.
_LEFT, _BOTH, _RIGHT = -1, 0, 1


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Texts are lowercased and split into words on ASCII whitespace. There are no false positives.
    The false negative rate is a small multiple of `tolerance` at the threshold and falls quickly
    above it. The other settings size the tiles and dense clusters and do not affect the result.

    A text shorter than `shingle_words` is a single shingle, so it links only to texts with the same
    words; null, empty and blank texts all link to each other. Every row counts as a document, even
    if its id is null or duplicated. Long texts are not truncated, extra columns may have any names,
    and empty input produces empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    block_rows: int = 2048
    block_bytes: int = 4 << 20
    crowd_rows: int = 32

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id` (its connected component's min id) and `n_links` per row."""
        signatures = self._sign(docs)
        joined = join_dimension(
            signatures, self._classify(docs, signatures, count_links=True), "key"
        )
        return joined.selectExpr("id AS doc_id", "class_id", "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each class, preserving all columns."""
        classes = self._classify(docs, self._sign(docs), count_links=False)
        duplicate_keys = classes.filter("NOT leads").select("key")
        keyed_docs = docs.select(text_key().alias("key"), F.struct("*").alias("doc"))
        distinct_docs = first_per_key(keyed_docs, ["key"], "doc.doc_id NULLS LAST")
        return distinct_docs.join(duplicate_keys, "key", "left_anti").select("doc.*")

    @cached_property
    def _test(self) -> MinHashTest:
        return MinHashTest(self.shingle_words, self.threshold, self.tolerance)

    def _sign(self, docs: DataFrame) -> DataFrame:
        def compute_signatures(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text", SLICE_BYTES):
                doc_ids, texts, keys = batch.columns
                signatures = [row.tobytes() for row in self._test.signatures(texts)]
                yield doc_ids, keys, np.diff(get_value_offsets(texts)), signatures

        keyed_docs = select_id_and_text(docs).withColumn("key", text_key())
        schema = "id long, key binary, size int, signature binary"
        return materialize(map_batches(keyed_docs, compute_signatures, schema))

    def _classify(
        self, docs: DataFrame, signatures: DataFrame, *, count_links: bool
    ) -> DataFrame:
        """Assign each distinct text to a class.

        Unless `count_links` is set, texts that link to their dense cluster's representative are
        already connected, so they are not compared with each other.
        """
        nodes = deduplicate_nodes(signatures)
        banded, clusters = with_dense_clusters(
            self._memberships(nodes), self.crowd_rows
        )
        if count_links or clusters.isEmpty():
            tiles = self._tiles(
                banded.unionByName(clusters.selectExpr("*", "false AS inside"))
            )
            return assign_classes(nodes, self._links(docs, nodes, tiles))
        representatives = clusters.groupBy("crowd").agg(F.min("node").alias("first"))
        star_members = join_dimension(clusters, representatives, "crowd").selectExpr(
            "*", "node != first AS inside"
        )
        star_links = materialize(self._links(docs, nodes, self._tiles(star_members)))
        linked = star_links.selectExpr("node", "true AS inside").distinct()
        tiles = self._tiles(
            banded.unionByName(clusters.join(linked, "node", "left").fillna(False))
        )
        return assign_classes(
            nodes, star_links.union(self._links(docs, nodes, tiles))
        ).drop("n_links")

    def _memberships(self, nodes: DataFrame) -> DataFrame:
        """Materialize one row per node and band whose LSH `bucket` holds `n` > 1 nodes."""
        bands = nodes.withColumn(
            "band", F.expr(f"explode(sequence(0, {self._test.bands - 1}))")
        )
        band_expr = f"substring(signature, 1 + {BAND_BYTES} * band, {BAND_BYTES})"
        bands = bands.selectExpr(
            "node", "size", "band", f"xxhash64(band, {band_expr}) AS bucket"
        )
        bucket_sizes = bands.groupBy("bucket").agg(F.count("*").alias("n"))
        return materialize(
            join_dimension(bands, bucket_sizes.filter("n > 1"), "bucket", "inner")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return one row per node and tile, skipping tiles in which both blocks are `inside`."""

        def block_count_expr(condition: str) -> str:
            num_rows = f"count_if({condition})"
            num_bytes = f"sum(IF({condition}, size, 0))"
            return f"ceil(greatest({num_rows} / {self.block_rows}, {num_bytes} / {self.block_bytes}))"

        block_counts = members.groupBy("bucket", "band").agg(
            *alias_expressions(
                outer=block_count_expr("NOT inside"), inner=block_count_expr("inside")
            )
        )
        block_pairs = join_dimension(
            members, block_counts.filter("outer > 0"), ["bucket", "band"], "inner"
        ).selectExpr(
            "*",
            "IF(inside, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer)) AS own",
            "explode(sequence(0, outer + IF(inside, 0, inner) - 1)) AS other",
        )
        return block_pairs.selectExpr(
            "bucket",
            "band",
            "least(own, other) * (outer + inner) + greatest(own, other) AS tile",
            "int(sign(own - other)) AS side",
            "node",
            "coalesce(crowd, node) AS crowd",
        )

    def _links(self, docs: DataFrame, nodes: DataFrame, tiles: DataFrame) -> DataFrame:
        """Prune each tile's pairs by signature, then verify the remaining pairs on their texts."""
        signatures = tiles.join(nodes.select("node", "signature"), "node").select(
            *_PLACEMENT_COLUMNS, "signature"
        )
        candidates = materialize(
            map_batches(
                _partition_by_tile(signatures), self._screen, tiles.schema.toDDL()
            )
        )

        candidate_nodes = materialize(
            nodes.join(candidates.select("node").distinct(), "node")
        )
        texts = select_id_and_text(docs).select("text", text_key().alias("key"))
        texts = texts.join(
            broadcast_if_small(candidate_nodes.select("key")), "key", "left_semi"
        )
        members = candidate_nodes.join(texts.dropDuplicates(["key"]), "key").join(
            candidates, "node"
        )
        members = members.select(*_PLACEMENT_COLUMNS, "signature", "copies", "text")
        return map_batches(_partition_by_tile(members), self._verify, LINK_COUNT_SCHEMA)

    def _screen(self, batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in self._candidates(batch, offsets):
                is_candidate[left] = is_candidate[right] = True
            yield batch.drop_columns("signature").filter(is_candidate).columns

    def _verify(self, batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            counter, cached_tile = LinkCounter(batch), None
            for left, right in self._candidates(batch, offsets):
                pair_offsets = np.searchsorted(left, offsets)
                similarity = np.empty(len(left))
                for tile in np.flatnonzero(np.diff(pair_offsets)):
                    start = offsets[tile]
                    pairs = slice(pair_offsets[tile], pair_offsets[tile + 1])
                    if tile != cached_tile:
                        texts = batch["text"][start : offsets[tile + 1]]
                        shingles = ShingleSets(texts, self.shingle_words)
                        cached_tile = tile
                    similarity[pairs] = shingles.jaccard(
                        left[pairs] - start, right[pairs] - start
                    )
                counter.add(
                    left[similarity >= self.threshold],
                    right[similarity >= self.threshold],
                )
            yield counter.columns()

    def _candidates(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs in a batch of tiles that pass pruning, ordered by left row."""
        signatures = (
            as_ragged_bytes(batch["signature"])[0]
            .view("<u2")
            .reshape(batch.num_rows, -1)
        )
        row_indices = np.arange(batch.num_rows)
        tile_sizes = np.diff(offsets)
        side = batch["side"].to_numpy()
        right_block_starts = offsets[:-1] + np.add.reduceat(
            side == _LEFT, offsets[:-1], dtype=np.int64
        )
        right_starts = np.where(
            side == _BOTH, row_indices + 1, np.repeat(right_block_starts, tile_sizes)
        )
        pair_counts = (np.repeat(offsets[1:], tile_sizes) - right_starts) * (
            side != _RIGHT
        )
        bands = batch["band"].to_numpy()
        cluster_ids = batch["crowd"].to_numpy()
        for start, end in pairwise(
            find_split_points(lengths_to_offsets(pair_counts), _PAIRS_PER_BATCH)
        ):
            left = np.repeat(row_indices[start:end], pair_counts[start:end])
            right = concat_ranges(right_starts[start:end], pair_counts[start:end])
            should_compare = (cluster_ids[left] != cluster_ids[right]) | (
                bands[left] == OWN_BAND
            )
            yield self._test.prune(
                signatures, bands, left[should_compare], right[should_compare]
            )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "side")
