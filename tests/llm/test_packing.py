import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from profitloom.llm.packing import FillHistogram, Packer
from profitloom.llm.queries import packed_documents
from profitloom.llm.tables import BYTE_BPE, read_table, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

PACKER = Packer(tokenizer_file(BYTE_BPE), end_id=0)
REFERENCE_TOKENIZER = Tokenizer.from_file(PACKER.tokenizer_file)


def compute_reference_pieces(docs, capacity):
    """Tokenize and chunk documents, yielding (doc_id, start, length, doc_tokens, ids) rows."""
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def validate_and_group_by_window(pieces, capacity):
    """Group pieces by window in offset order, asserting no overlaps, gaps or overflow."""
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        windows[piece.sequence_id].append(piece)
    for window_pieces in windows.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in window_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in window_pieces]
            and total_length <= capacity
        )
    return windows


@pytest.mark.parametrize("capacity", [1, 2, 9, 40])
def test_each_placement_minimizes_sum_of_squares(capacity):
    def sum_of_squares(fills):
        return sum(n * n for fill, n in Counter(fills).items() if 0 < fill < capacity)

    rng = random.Random(capacity)
    histogram = FillHistogram(capacity)
    fills = []
    for size in (rng.randint(1, capacity) for _ in range(400)):
        candidates = [*fills, 0]
        best = min(
            (
                sum_of_squares([*candidates[:n], fill + size, *candidates[n + 1 :]]),
                -fill,
            )
            for n, fill in enumerate(candidates)
            if fill + size <= capacity
        )
        window, offset = histogram.place(size)
        assert offset == candidates[window] == -best[1]
        fills[window : window + 1] = [offset + size]


def test_packing_is_near_optimal_where_best_fit_is_not():
    rng = random.Random(0)
    histogram = FillHistogram(9)
    sizes = rng.choices([2, 3], k=6000)
    for size in sizes:
        histogram.place(size)
    assert histogram.opened - sum(sizes) / 9 < 15


def test_generated_documents_match_reference(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    pieces = packed_documents(spark, data_dir).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, doc_tokens, ids in compute_reference_pieces(docs, 1024)
    )
    assert (
        sum(piece.length for piece in pieces)
        / len(validate_and_group_by_window(pieces, 1024))
        > 0.98 * 1024
    )


def test_edge_case_rows(odd_docs):
    pieces = replace(PACKER, lane_documents=4).pieces(odd_docs).collect()
    assert validate_and_group_by_window(pieces, 1024)
    assert sort_rows((*piece[:4], bytes(piece.ids)) for piece in pieces) == sort_rows(
        compute_reference_pieces(EDGE_CASE_DOCUMENTS, 1024)
    )


@pytest.fixture(scope="module")
def short_docs(spark):
    rows = [
        (n, generate_text(n, n % 23) if n % 3 else "one of many copies")
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_packing_depends_on_seed_but_not_partitioning(short_docs):
    packer = replace(PACKER, capacity=64, lane_documents=40, lookahead=7)
    baseline = collect_sorted_rows(packer.pieces(short_docs))
    assert baseline == collect_sorted_rows(packer.pieces(short_docs.repartition(5)))
    assert baseline != collect_sorted_rows(replace(packer, seed=1).pieces(short_docs))


def test_windows_concatenate_pieces_and_pad_unless_length_is_power_of_two(short_docs):
    packer = replace(PACKER, capacity=24, lane_documents=5)
    lengths = set()
    windows = validate_and_group_by_window(packer.pieces(short_docs).collect(), 24)
    for window in packer.windows(short_docs, pad_id=7).collect():
        pieces = windows.pop(window.sequence_id)
        ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        padding = [] if len(ids) in (1, 2, 4, 8, 16) else [7] * (24 - len(ids))
        assert np.frombuffer(window.ids, "<u4").tolist() == ids + padding
        assert window[1:4] == (
            len(ids),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        lengths.add(len(ids + padding))
    assert not windows and {16, 24} <= lengths


def test_token_ids_are_never_shuffled(short_docs):
    plan = (
        PACKER.windows(short_docs, pad_id=0)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange") == 1
        and "MapInArrow" not in plan.partition("Exchange")[2]
    )


def test_empty_input(no_docs):
    assert not PACKER.pieces(no_docs).collect()
    assert not PACKER.windows(no_docs, pad_id=0).collect()
