"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by sharing them.

Texts are read once and never shuffled. Each turn is hashed to a digest, and a node's ID is the XOR
of the digests of the turns leading to it, each rehashed with its depth. This is a running
aggregate, so even a single very long conversation is distributed across tasks in segments of turns.

An attacker who knows the XOR operands could construct two conversations with colliding node IDs.
The second hash is therefore salted with random bytes generated when the trie is built.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.llm.conversations.centroids import (
    MAX_NODES_PER_TASK,
    compute_subtree_totals,
)
from profitloom.llm.frames import short_digest, sanitize_text, word_count
from profitloom.llm.tasks import Batches, rows_to_columns, map_batches, iter_rows
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.sinks.scratch import materialize

ROOT = bytes(16)

# A segment spans 2**SEGMENT_BITS consecutive turn numbers, or conversation IDs within a node.
SEGMENT_BITS = 12

_SEGMENT_KEYS = ["conv_id", "stretch"]
_SEGMENT_WINDOW = "PARTITION BY conv_id, stretch"
_PRECEDING_SEGMENTS_WINDOW = """PARTITION BY conv_id ORDER BY stretch
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
_DIGEST_HALF_POSITIONS = {"high": 1, "low": 17}


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, shared by the conversations starting with it.

    The IDs in `node` and `parent` are valid only within this trie. Use `conv_id` and `depth` to
    identify a node across runs.
    """

    nodes: DataFrame
    """One row per `node`: `parent`, `depth`, minimum `conv_id`, the `digest` and `words` of its last
    turn, `n_convs` and `n_children`. Subtree totals: `n_leaves`, and `saved_tokens`, the tokens
    that need not be stored or recomputed for each additional conversation."""
    ends: DataFrame
    """Each `conv_id` with its terminal `node`."""

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the deduplicated corpus: each node with the `role` and `text` of its last turn."""
        texts = turns.select(
            _turn_digest(),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        return join_dimension(
            self.nodes, first_per_key(texts, ["digest"], "role"), "digest"
        )

    def report(self) -> DataFrame:
        """Return nodes keyed by minimum `conv_id` and depth, with a hash of the IDs ending at each."""
        nodes = materialize(self.nodes.drop("digest", "words"))
        parents = nodes.filter("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        return join_dimension(
            join_dimension(nodes, parents, "parent"),
            _hash_conversation_ids(self.ends),
            "node",
        ).selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    task_nodes: int = MAX_NODES_PER_TASK,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    `conversations` may list additional `conv_id`s, which have no turns and end at the root. Subtree
    totals are computed by centroid decomposition, with no task processing a component of more than
    `task_nodes` nodes; this setting does not affect the result.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and long texts are hashed in full.
    Rows with a null `conv_id` form one conversation, whose ID is omitted wherever a non-null ID
    exists. Extra columns are ignored regardless of their names. If there are no conversations,
    the trie has no nodes, not even a root.
    """
    if task_nodes < 1:
        raise ValueError(f"a task must take at least one node, not {task_nodes}")
    conv_id = F.col("conv_id").cast("long")
    words = word_count(turns.sparkSession).alias("words")
    hashed_turns = materialize(turns.select(conv_id, "turn", _turn_digest(), words))
    steps = _steps(hashed_turns, secrets.token_bytes(16))

    conv_lengths = steps.filter("depth = 1").select("conv_id", "length")
    if conversations is not None:
        all_convs = conv_lengths.union(conversations.select(conv_id, F.lit(0)))
        conv_lengths = all_convs.groupBy("conv_id").agg(
            *alias_expressions(length="max(length)")
        )
    root_steps = conv_lengths.selectExpr("*", "0L AS depth", "0L AS words").withColumn(
        "node", F.lit(ROOT)
    )
    steps = materialize(steps.unionByName(root_steps, allowMissingColumns=True))

    routes = steps.selectExpr("conv_id AS route", "node", "parent")
    totals = compute_subtree_totals(
        _build_forest(steps), routes, ["n_leaves", "saved_tokens"], task_nodes
    )
    terminal_nodes = steps.filter("depth = length").select("conv_id", "node")
    return PrefixTrie(totals.withColumnRenamed("route", "conv_id"), terminal_nodes)


def add_turn_depths(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's 1-based `depth` and its conversation's `length`.

    Turns are ordered by `turn`, then `tiebreakers`. The window is partitioned by segment of turn
    numbers (`stretch`). Only conversations that span multiple segments need cross-segment counts.
    """
    turns = turns.withColumn(
        "stretch", F.shiftright(F.col("turn").cast("long"), SEGMENT_BITS)
    )
    segment_offsets = (
        turns.groupBy(*_SEGMENT_KEYS)
        .count()
        .selectExpr(
            *_SEGMENT_KEYS,
            f"sum(count) OVER ({_PRECEDING_SEGMENTS_WINDOW}) AS earlier",
            "sum(count) OVER (PARTITION BY conv_id) - count AS elsewhere",
        )
    )
    segment_offsets = materialize(segment_offsets.filter("elsewhere > 0"))
    order_by = ", ".join(["turn", *tiebreakers])
    return join_dimension(
        turns, segment_offsets, _SEGMENT_KEYS, match_nulls=True
    ).selectExpr(
        "* EXCEPT (earlier, elsewhere)",
        f"coalesce(earlier, 0) + row_number() OVER ({_SEGMENT_WINDOW} ORDER BY {order_by}) AS depth",
        f"coalesce(elsewhere, 0) + count(*) OVER ({_SEGMENT_WINDOW}) AS length",
    )


def _turn_digest() -> Column:
    role = sanitize_text("role")
    return short_digest(
        F.concat_ws(":", F.octet_length(role), role, sanitize_text())
    ).alias("digest")


def _steps(turns: DataFrame, salt: bytes) -> DataFrame:
    """Map each hashed turn to its trie edge, from `parent` to `node`."""

    def format_halves(template: str) -> list[str]:
        return [
            template.format(half=half, at=position)
            for half, position in _DIGEST_HALF_POSITIONS.items()
        ]

    def build_node_id(template: str) -> str:
        return f"unhex({' || '.join(format_halves(f'''lpad(hex({template}), 16, '0')'''))})"

    salted = add_turn_depths(turns, "digest").selectExpr(
        "*",
        f"sha2(concat(X'{salt.hex()}', digest, binary(string(depth))), 256) AS salted",
    )
    turn_hashes = salted.selectExpr(
        "* EXCEPT (turn, salted)",
        *format_halves("bigint(conv(substr(salted, {at}, 16), 16, -10)) AS own_{half}"),
    )
    running_xor = (
        f"bit_xor(own_{{half}}) OVER ({_SEGMENT_WINDOW} ORDER BY depth) AS {{half}}"
    )
    local_xors = materialize(turn_hashes.selectExpr("*", *format_halves(running_xor)))

    segment_xors = local_xors.groupBy(*_SEGMENT_KEYS).agg(
        *map(F.expr, format_halves("bit_xor(own_{half}) AS {half}"))
    )
    preceding_xor = (
        f"bit_xor({{half}}) OVER ({_PRECEDING_SEGMENTS_WINDOW}) AS earlier_{{half}}"
    )
    offsets = segment_xors.selectExpr(
        *_SEGMENT_KEYS, *format_halves(preceding_xor)
    ).filter("earlier_high IS NOT NULL")
    prefix_xor = "{half} ^ coalesce(earlier_{half}, 0)"
    return join_dimension(
        local_xors, materialize(offsets), _SEGMENT_KEYS, match_nulls=True
    ).selectExpr(
        "conv_id",
        "depth",
        "length",
        "digest",
        "words",
        f"{build_node_id(prefix_xor)} AS node",
        f"{build_node_id(prefix_xor + ' ^ own_{half}')} AS parent",
    )


def _build_forest(steps: DataFrame) -> DataFrame:
    """Aggregate steps into nodes with per-node metrics, weighted by their subtree's step count."""
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "digest", "words").agg(
            *alias_expressions(
                route="min(conv_id)",
                n_convs="count(*)",
                weight="sum(length - depth + 1)",
            )
        )
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        *alias_expressions(children="count(*)")
    )
    node_metrics = nodes.join(child_counts, "node", "left").selectExpr(
        "* EXCEPT (children)",
        "coalesce(children, 0) AS n_children",
        "bigint(children IS NULL) AS n_leaves",
        "(n_convs - 1) * words AS saved_tokens",
    )
    return materialize(node_metrics.withColumn("top", F.lit(ROOT)))


def _hash_conversation_ids(terminal_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's conversation IDs, sorted ascending and comma-separated.

    SHA-256 cannot be merged from partial results, so the IDs are sorted and serialized per segment
    in parallel, and only the resulting strings are streamed through the hash sequentially.
    """

    def compute_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        for node, segments in groupby(iter_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(segments)[1].encode())
            for _, ids in segments:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    segment = F.shiftright("conv_id", SEGMENT_BITS).alias("stretch")
    serialized_ids = (
        terminal_nodes.filter("conv_id IS NOT NULL")
        .groupBy("node", segment)
        .agg(
            *alias_expressions(ids="array_join(sort_array(collect_list(conv_id)), ',')")
        )
    )
    sorted_ids = (
        serialized_ids.repartition("node")
        .sortWithinPartitions("node", "stretch")
        .drop("stretch")
    )
    schema = "node binary, ends_sha256 string"
    return map_batches(
        sorted_ids, lambda batches: rows_to_columns(compute_digests(batches)), schema
    )
