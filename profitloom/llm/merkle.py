"""Merkle tree fingerprints of documents, with section, paragraph and sentence levels.

Equal roots mean equal texts. When two roots differ, the diff descends only into subtrees whose
digests differ and reports the unmatched sentences as edits. A very long sentence, such as a text
without punctuation, is split into several leaves by content-defined chunking.

Null text is treated as empty and produces a root-only tree. Texts are never truncated. Null ids and
duplicate rows pass through, empty input returns no rows, and no shuffle is required.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.arrays import GOLDEN_GAMMA, mix64
from profitloom.llm.frames import select_id_and_text, sanitize_text
from profitloom.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
)

LEVELS = ("document", "section", "paragraph", "sentence")
# Average number of paragraphs per section in text without blank lines or headings.
SECTION_PARAGRAPHS = 8
# Sentences longer than LONG_SENTENCE code points are split into leaves of about LEAF_SIZE.
LONG_SENTENCE, LEAF_SIZE = 1024, 128
_HASH_WINDOW_SIZE = 16

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*+\n(?:[ \t\r]*+\n)*+|[^\n]++")
_SENTENCE_PATTERN = re.compile(r"(?:[^.!?。]++|[.!?]++(?!\s))*+(?:[.!?]++\s++|。|\Z)")
_SPANS_TYPE = "array<struct<start long, end long>>"


class Node(NamedTuple):
    """A Merkle tree node with its digest, size in code points and children."""

    digest: bytes
    size: int
    children: Sequence[Node] = ()


PositionedNode = tuple[int, Node]


def fingerprint_trees(docs: DataFrame, depth: int = 3) -> DataFrame:
    """Return `doc_id`, `level`, `start`, `end` and `digest` per node in the top `depth` levels.

    `depth=1` returns one root per row. Deeper results can be joined on `digest` to find the
    sections and paragraphs that documents share. Offsets are in code points.

    Null text is treated as empty and produces a root-only tree. Long texts are hashed in full.
    Null ids and duplicate rows pass through, extra columns are ignored regardless of name, and
    empty input returns no rows.
    """

    def iter_node_rows(batches: Batches) -> Iterator[tuple]:
        for doc_id, text in iter_rows(batches):
            frontier = [(0, build_tree(text))]
            for level in LEVELS[:depth]:
                yield from (
                    (doc_id, level, start, start + n.size, n.digest.hex())
                    for start, n in frontier
                )
                frontier = _expand_frontier(frontier)

    schema = "doc_id long, level string, start long, end long, digest string"
    return map_batches(
        select_id_and_text(docs),
        lambda batches: rows_to_columns(iter_node_rows(batches)),
        schema,
    )


def compare_versions(
    df: DataFrame, text: str, version_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Diff the `text` column against each column in `version_cols`.

    Returns `keep_cols`, the `fingerprint` of `text`, and a `versions` array with one entry per
    version column. Each entry has the version's `fingerprint`, the spans `removed` from the text
    and `added` in the version, and `likeness`, their Jaccard similarity measured in code points.
    Two empty texts have a similarity of 1, and moving a subtree does not count as an edit.

    Identical subtrees are matched in document order. `keep_cols` must not collide with the output
    column names. Other edge cases are handled as in `fingerprint_trees`.
    """

    def compare_row(base: str, *versions: str) -> tuple:
        build_paragraph = cache(_build_paragraph_node)
        tree = build_tree(base, build_paragraph)
        return tree.digest.hex(), [
            _diff_trees(tree, build_tree(v, build_paragraph)) for v in versions
        ]

    def compare_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            results = (
                compare_row(*texts) for texts in iter_rows([batch.drop_columns("kept")])
            )
            offset = 0
            for columns in rows_to_columns(results):
                yield batch["kept"].slice(offset, len(columns[0])), *columns
                offset += len(columns[0])

    text_cols = (
        sanitize_text(name).alias(f"text_{i}")
        for i, name in enumerate([text, *version_cols])
    )
    input_df = df.select(F.struct(*keep_cols).alias("kept"), *text_cols)
    version_type = f"struct<fingerprint string, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}>"
    schema = f"{input_df.select('kept').schema.toDDL()}, fingerprint string, versions array<{version_type}>"
    return map_batches(input_df, compare_batches, schema).select(
        "kept.*", "fingerprint", "versions"
    )


def _build_paragraph_node(text: str) -> Node:
    leaves = _SENTENCE_PATTERN.findall(text)
    if len(text) > LONG_SENTENCE:
        leaves = [leaf for sentence in leaves for leaf in _chunk_by_content(sentence)]
    return _build_parent_node(
        [
            Node(hashlib.sha256(b"\0" + leaf.encode()).digest(), len(leaf))
            for leaf in leaves
            if leaf
        ]
    )


def _chunk_by_content(sentence: str) -> list[str]:
    """Split a long sentence after each code point window whose hash is a multiple of `LEAF_SIZE`.

    This works on text without spaces. A matching window that overlaps an earlier match is skipped,
    so a run of one repeated character cannot produce a leaf per character.
    """
    if len(sentence) <= LONG_SENTENCE:
        return [sentence]
    hashes = np.frombuffer(sentence.encode("utf-32-le"), "<u4").astype(np.uint64)
    width = 1
    while width < _HASH_WINDOW_SIZE:
        hashes = mix64(hashes[:-width] * GOLDEN_GAMMA + hashes[width:])
        width = 2 * width
    ends = np.flatnonzero(hashes % LEAF_SIZE == 0) + width
    boundaries = ends[np.diff(ends, prepend=0) >= width].tolist()
    return [
        sentence[start:end] for start, end in pairwise([0, *boundaries, len(sentence)])
    ]


def build_tree(
    text: str, build_paragraph: Callable[[str], Node] = _build_paragraph_node
) -> Node:
    """Build the Merkle tree of `text`, treating each line as a paragraph.

    A section ends at a blank line, before a heading, or at a content-defined boundary. Boundaries
    do not depend on position, so an edit leaves subsequent subtrees unchanged.
    """
    sections: list[list[Node]] = []
    section_ended = True
    for line in _PARAGRAPH_PATTERN.findall(text):
        if section_ended or line.startswith("#"):
            sections.append([])
        sections[-1].append(node := build_paragraph(line))
        section_ended = line.count("\n") > 1 or node.digest[0] % SECTION_PARAGRAPHS == 0
    return _build_parent_node([_build_parent_node(section) for section in sections])


def _build_parent_node(children: list[Node]) -> Node:
    # The prefix byte provides domain separation between internal node and leaf hashes.
    digest = hashlib.sha256(
        b"\1" + b"".join([child.digest for child in children])
    ).digest()
    return Node(digest, sum([child.size for child in children]), children)


def _diff_trees(base: Node, version: Node) -> tuple:
    removed, added = [(0, base)], [(0, version)]
    for _ in LEVELS[1:]:
        removed, added = _expand_frontier(removed), _expand_frontier(added)
        removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
            added, removed
        )
    shared_size = base.size - sum(node.size for _, node in removed)
    union_size = base.size + version.size - shared_size
    return (
        version.digest.hex(),
        shared_size / union_size if union_size else 1.0,
        _merge_spans(removed),
        _merge_spans(added),
    )


def _expand_frontier(frontier: list[PositionedNode]) -> list[PositionedNode]:
    next_frontier = []
    for start, node in frontier:
        for child in node.children:
            next_frontier.append((start, child))
            start += child.size
    return next_frontier


def _find_unmatched_nodes(
    nodes: list[PositionedNode], candidates: list[PositionedNode]
) -> list[PositionedNode]:
    digest_counts = Counter([node.digest for _, node in candidates])
    unmatched = []
    for positioned_node in nodes:
        if digest_counts.get(digest := positioned_node[1].digest):
            digest_counts[digest] -= 1
        else:
            unmatched.append(positioned_node)
    return unmatched


def _merge_spans(nodes: list[PositionedNode]) -> list[tuple[int, int]]:
    starts = {start for start, _ in nodes}
    ends = {start + node.size for start, node in nodes}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))
