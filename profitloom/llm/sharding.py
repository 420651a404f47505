"""Sharding by vector bin packing: bytes, tokens and rows are balanced together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.frames import (
    hash_bucket,
    text_key,
    sanitize_text,
    with_offsets,
    word_count,
)
from profitloom.llm.tasks import Batches, Columns, map_batches, rebatch_by_group
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

# Approximate number of groups per shard in each lane (an independently packed hash bucket).
LANE_DEPTH = 128
# Maximum number of groups per shard and dimension that can be classified as large.
LARGE_PER_SHARD = 1024

# Fraction by which a shard may exceed its byte capacity, to leave room for balancing row counts.
BYTE_SLACK = 0.01

_DIMENSIONS = ["size", "tokens", "rows"]
# Rows get the lowest weight in the dot product: small groups packed last can still balance them.
_DIMENSION_WEIGHTS = np.array([1, 1, 1 / 8])


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each row's `doc_id`, `size`, `tokens`, `text_crc32`, `shard` and 0-based `slot` in it.

    Identical texts form a group and share a shard. A group's demand is its size (UTF-8 bytes plus
    one per row), word count and row count. Largest first, each group goes to the shard that
    maximises the dot product of demand and remaining capacity, among those with room for its bytes.

    The few large groups are packed first. The rest are hashed into buckets (lanes), which fill
    their shares of the remaining capacity in parallel. Shard sizes are nearly equal unless a single
    group exceeds a shard's capacity: it then gets its own shard, and the others are balanced. The
    result does not depend on the input partitioning.

    Null and empty texts form one group, with size 1 per row, and very long texts are not split.
    Every row gets a slot, even with a null or duplicate id; ties are broken by hash. Extra columns
    are ignored regardless of name. Empty input returns no rows.
    """
    assignments, row_count = _compute_shard_assignments(docs, num_shards)
    assignments = materialize(
        assignments.withColumn("order", F.xxhash64("doc_id", "key"))
    )
    bucket = hash_bucket("order", row_count)
    with_slots = with_offsets(
        assignments, ["shard"], bucket, ["order", "doc_id", "key"], F.lit(1)
    )
    return with_slots.withColumnRenamed("offset", "slot").drop("key", "order")


def write_shards(docs: DataFrame, out_dir: str, num_shards: int) -> None:
    """Write the rows, with all their columns, as Parquet under `out_dir/shard=N`.

    Large shards are split across multiple files, so no task has to write a whole shard. An
    existing `shard` column in `docs` is overwritten. `out_dir` must not exist.
    """
    assignments, _ = _compute_shard_assignments(docs, num_shards)
    keyed = docs.select(text_key().alias("key"), F.struct("*").alias("doc"))
    joined = join_dimension(keyed, assignments.select("key", "shard").distinct(), "key")
    sharded = joined.select(
        F.col("doc").withField("shard", F.col("shard")).alias("doc")
    )
    sharded.select("doc.*").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(out_dir)


def pack(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each demand to a bin, using the one with the most free bytes if none has room."""
    demands = demands * _DIMENSION_WEIGHTS
    residual = capacity * _DIMENSION_WEIGHTS
    free_bytes = residual[:, 0]
    slack = BYTE_SLACK * residual[:, 0].mean()
    assignments = np.empty(len(demands), np.int32)
    for i in np.argsort(-demands.sum(axis=1), kind="stable"):
        demand = demands[i]
        fits = free_bytes >= min(demand[0] - slack, free_bytes.max())
        assignments[i] = best_bin = np.where(fits, residual @ demand, -np.inf).argmax()
        residual[best_bin] -= demand
    return assignments


def _compute_shard_assignments(
    docs: DataFrame, num_shards: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each row's metrics, `key` and `shard`, plus the total row count."""
    metrics = docs.select(
        "doc_id",
        (F.octet_length(sanitize_text()) + 1).cast("long").alias("size"),
        word_count(docs.sparkSession).alias("tokens"),
        F.crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        text_key().alias("key"),
    )
    rows = materialize(metrics)
    sums = [F.sum(name).alias(name) for name in _DIMENSIONS]
    groups = materialize(rows.withColumn("rows", F.lit(1)).groupBy("key").agg(*sums))
    num_groups, *totals = (
        value or 1 for value in groups.agg(F.count("*"), *sums).first()
    )

    # Normalise demands so that 1 is the average load per shard.
    groups = groups.withColumns(
        {
            name: F.col(name) * (num_shards / total)
            for name, total in zip(_DIMENSIONS, totals)
        }
    )
    num_lanes = 1 + num_groups // (LANE_DEPTH * num_shards)
    is_large = F.greatest(*_DIMENSIONS) * min(8 * num_lanes, LARGE_PER_SHARD) > 1
    large = _pack_lanes(
        groups.filter(is_large), 1, lambda _: np.ones((num_shards, len(_DIMENSIONS)))
    )
    large = materialize(large)
    loads = np.zeros((num_shards, len(_DIMENSIONS)))
    for shard, *load in large.groupBy("shard").agg(*sums).collect():
        loads[shard] = load
    fill_fractions = _compute_fill_fractions(loads.round(9))
    small = _pack_lanes(
        groups.filter(~is_large), num_lanes, lambda demand: fill_fractions * demand
    )

    return (
        join_dimension(rows, large.union(small).select("key", "shard"), "key"),
        totals[-1],
    )


def _pack_lanes(
    groups: DataFrame, num_lanes: int, capacity_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add each group's `shard`. `capacity_fn` maps a lane's total demand to shard capacities."""

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, ["lane"]):
            for lane in (batch[start:end] for start, end in pairwise(offsets)):
                demands = np.stack([lane[name] for name in _DIMENSIONS], axis=1)
                capacity = capacity_fn(demands.sum(axis=0))
                # Rotate the tie-breaking order per lane so that small imbalances cancel out.
                order = np.roll(
                    np.arange(len(capacity), dtype=np.int32), -lane["lane"][0].as_py()
                )
                yield *lane.columns[:-1], order[pack(demands, capacity[order])]

    partitioned = groups.withColumn(
        "lane", F.pmod(F.xxhash64("key"), F.lit(num_lanes))
    ).repartition("lane")
    ordered = partitioned.sortWithinPartitions("lane", "key")
    return map_batches(ordered, pack_partition, f"{groups.schema.toDDL()}, shard int")


def _compute_fill_fractions(loads: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of the remaining demand, balancing loads by water-filling."""
    remaining = np.maximum(len(loads) - loads.sum(axis=0), 1e-9)
    shard_counts = np.arange(1, len(loads) + 1)[:, None]
    target_load = (
        (remaining + np.sort(loads, axis=0).cumsum(axis=0)) / shard_counts
    ).min(axis=0)
    return np.maximum(target_load - loads, 0) / remaining
