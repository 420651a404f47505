"""Test the prefix trie against a tuple-based reference. All conversations are synthetic."""

import hashlib
import math
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profitloom.llm.conversations import centroids, trie
from profitloom.llm.conversations.trie import build_prefix_trie
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words_of,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_reference_report(conversations):
    """Compute the expected report from a dict of conversation IDs to (role, text) turns."""
    ids_by_prefix, child_counts, leaf_counts, saved_tokens = defaultdict(list), *(
        defaultdict(int) for _ in range(3)
    )
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for node in filter(None, ids_by_prefix):
        child_counts[node[:-1]] += 1
    for node, ids in ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_tokens[ancestor] += (len(ids) - 1) * len(
                words_of(node[-1][1] if node else "")
            )

    def sort_non_null(ids):
        return sorted(conv_id for conv_id in ids if conv_id is not None)

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in sort_non_null(ids)
            if conversations[conv_id] == node
        )
        parent = (
            min(sort_non_null(ids_by_prefix[node[:-1]]), default=None) if node else None
        )
        counts = len(ids), child_counts[node], leaf_counts[node], saved_tokens[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        return min(sort_non_null(ids), default=None), len(node), parent, *counts, digest

    return sort_rows(build_row(*item) for item in ids_by_prefix.items())


def make_turns_df(spark, conversations, step=1):
    rows = [
        (conv_id, step * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(-9, 9)), min_size=1, max_size=60)
)
def test_decompose_matches_bottom_up_subtree_sums(node_specs):
    parents = np.array(
        [node - parent_offset for node, (parent_offset, _) in enumerate(node_specs)]
    )
    values = np.array([[1, value] for _, value in node_specs])
    expected = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        expected[parents[node]] += expected[node]
    assert np.array_equal(centroids.decompose(parents, values), expected)


@pytest.mark.parametrize("shape", ["chain", "star", "binary", "comb", "loose"])
def test_decomposition_depth_is_logarithmic_for_any_tree_shape(monkeypatch, shape):
    nodes = np.arange(5000)
    parents = {
        "chain": nodes - 1,
        "star": np.minimum(nodes - 1, 0),
        "binary": (nodes - 1) // 2,
        "comb": nodes - 2 + nodes % 2,
        "loose": -1 - nodes,
    }[shape]
    values = np.random.default_rng(0).integers(-(2**40), 2**40, (len(nodes), 2))
    expected = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        expected[parents[node]] += expected[node]
    with mock.patch.object(
        centroids, "_last_marked", wraps=centroids._last_marked
    ) as last_marked_spy:
        assert np.array_equal(centroids.decompose(parents, values), expected)
    assert last_marked_spy.call_count <= 1 + len(nodes).bit_length()


@pytest.fixture
def splits(monkeypatch):
    """Spy on `_split`, recording one entry per decomposition level computed with joins."""
    calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids, "_split", lambda *args: calls.append(1) or original_split(*args)
    )
    return calls


@pytest.mark.parametrize("task_nodes", [12, 4096])
def test_branching_conversations_with_duplicates_match_reference(
    spark, splits, task_nodes
):
    rng = random.Random(1)
    sample_turns = [("user", "yes"), ("user", "no no"), ("bot", "yes")]
    conversations = {
        1000 * n
        - 9000: tuple(
            rng.choices(sample_turns, [6, 1, 1], k=n % 11) if n % 3 else sample_turns
        )
        for n in range(150)
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    prefix_trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, task_nodes=task_nodes
    )
    assert collect_sorted_rows(prefix_trie.report()) == compute_reference_report(
        conversations
    )
    assert len(splits) >= 3 if task_nodes == 12 else not splits


def test_deep_chain_spanning_many_buckets_needs_few_split_levels(spark, splits):
    long_chain = tuple(("user", "again " * (1 + n % 2)) for n in range(250))
    conversations = {
        7: long_chain,
        3: (*long_chain[:120], ("bot", "enough")),
        5: long_chain[:200],
    }
    turns_df = make_turns_df(spark, {7: long_chain}, step=300).union(
        make_turns_df(spark, conversations | {7: ()})
    )
    assert (
        trie.add_turn_depths(turns_df).groupBy("conv_id", "stretch").count().count()
        > 15
    )
    assert collect_sorted_rows(
        build_prefix_trie(turns_df, task_nodes=50).report()
    ) == compute_reference_report(conversations)
    num_steps = sum(len(turns) + 1 for turns in conversations.values())
    assert 0 < len(splits) <= math.ceil(math.log2(num_steps / 50))


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (1, 9, "a", "b c"),
        (1, 9, "a", "b c"),
        (2**62, -4, "", ""),
        (2**62, 2**40, "user", long_text),
        (2**62, 2**41, "ab", " c"),
        (None, 0, None, ""),
        (None, 1, "user", "alone"),
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["depth", "digest", "words", "stretch"], F.lit("mine"))
    )
    prefix_trie = build_prefix_trie(turns_df, turns_df)
    assert collect_sorted_rows(prefix_trie.report()) == compute_reference_report(
        {
            1: (("", ""), ("user", long_text), ("a", "b c"), ("a", "b c")),
            2**62: (("", ""), ("user", long_text), ("ab", " c")),
            None: (("", ""), ("user", "alone")),
        }
    )
    assert collect_sorted_rows(
        prefix_trie.with_texts(turns_df), "depth", "role", "text", "n_convs"
    ) == [
        (0, None, None, 3),
        (1, "", "", 3),
        (2, "user", "alone", 1),
        (2, "user", long_text, 2),
        (3, "a", "b c", 1),
        (3, "ab", " c", 1),
        (4, "a", "b c", 1),
    ]


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    nodes_df = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert collect_sorted_rows(nodes_df, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 2),
        (1, 2, 2),
        (2, 2, 1),
    ]


def make_colliding_conversations(salt):
    """Use Gaussian elimination to build two distinct conversations whose XOR hashes collide for a known salt."""

    def hash_turn(text, depth):
        digest = hashlib.sha256(f"4:user:{text}".encode()).digest()[:16]
        return int.from_bytes(
            hashlib.sha256(salt + digest + b"%d" % depth).digest()[:16]
        )

    basis = {}
    for max_depth in range(1, 130):
        delta, depths = hash_turn("yes", max_depth) ^ hash_turn("no", max_depth), {
            max_depth
        }
        while pivot := basis.get(delta.bit_length()):
            delta, depths = delta ^ pivot[0], depths ^ pivot[1]
        if not delta:
            break
        basis[delta.bit_length()] = delta, depths
    return [
        tuple(
            ("user", "no" if depth in flipped_depths else "yes")
            for depth in range(1, max_depth + 1)
        )
        for flipped_depths in ((), depths)
    ]


def test_crafted_hash_collision_does_not_merge_conversations(spark):
    conversations = {
        n: (*turns, ("bot", "the same end"))
        for n, turns in enumerate(make_colliding_conversations(b""))
    }
    turns_df = make_turns_df(spark, conversations)
    hashed_df = turns_df.select(
        "conv_id", "turn", trie._turn_digest(), F.lit(0).alias("words")
    )
    assert (
        len(set(trie._steps(hashed_df, b"").filter("depth = length").toArrow()["node"]))
        == 1
    )
    assert collect_sorted_rows(
        build_prefix_trie(turns_df).report()
    ) == compute_reference_report(conversations)


def test_empty_input(spark):
    assert (
        not build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))
        .report()
        .collect()
    )
