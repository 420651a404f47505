import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profitloom.llm.arrays import lengths_to_offsets
from profitloom.llm.runs import diagonals
from profitloom.llm.runs.detection import find_runs, summarize_runs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)


def compute_reference_runs(words, min_length=12):
    """Return maximal runs as (start, length, period) by brute force over all lags and positions."""
    words, period_by_span = np.array(words), {}
    for lag in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(words[lag:] == words[:-lag], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + lag
        long_enough = lengths >= max(min_length, 2 * lag)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in period_by_span.items()), key=lambda run: run[::2]
    )


def compute_reference_report(doc_id, words):
    runs = compute_reference_runs(np.unique(words, return_inverse=True)[1])
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
        len(words),
        len(dropped_positions),
    )


def compute_actual_runs(*documents, min_length=12):
    words = np.array([word for document in documents for word in document], np.int32)
    runs = diagonals.find_maximal_runs(
        words, lengths_to_offsets(list(map(len, documents))), min_length
    )
    return list(map(tuple, runs.tolist()))


def repeated(parts):
    return st.tuples(st.lists(parts, min_size=1, max_size=3), st.integers(1, 9)).map(
        lambda parts_and_count: (sum(parts_and_count[0], []) * parts_and_count[1])[:400]
    )


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5), repeated, max_leaves=8
)


@settings(deadline=None, max_examples=400)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=3), st.sampled_from([2, 3, 7, 12]))
def test_nested_repeats_match_brute_force_search(documents, min_length):
    doc_offsets = lengths_to_offsets(list(map(len, documents))).tolist()
    assert compute_actual_runs(*documents, min_length=min_length) == [
        (doc_offset + start, length, period)
        for doc_offset, document in zip(doc_offsets, documents)
        for start, length, period in compute_reference_runs(document, min_length)
    ]


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(3000),
        [0, 1] * 300 + [0] + [0, 1] * 300,
        ([0] * 200 + [1]) * 5,
        [bin(n).count("1") % 2 for n in range(2048)],
        random.Random(0).choices([0, 1], [9, 1], k=3000),
    ],
)
def test_highly_repetitive_sequences_match_reference(words):
    assert compute_actual_runs(words) == compute_reference_runs(words)


def test_runs_require_min_length_and_two_full_periods():
    assert compute_actual_runs([0] * 11, [0] * 11) == []
    assert compute_actual_runs([1] + [0] * 12) == [(1, 12, 1)]
    assert compute_actual_runs([*range(1000), *range(999)]) == []
    assert compute_actual_runs([*range(1000), *range(1000)]) == [(0, 2000, 1000)]


def test_single_long_run_needs_few_seeds_and_extensions(monkeypatch):
    words = np.tile(np.arange(7), 50_000)
    extension_calls = []
    assert sum(
        len(lags) for lags, _ in diagonals._find_seed_matches(words, 6)
    ) < 5 * len(words)
    original_common_prefix = diagonals._common_prefix
    monkeypatch.setattr(
        diagonals,
        "_common_prefix",
        lambda *args: extension_calls.append(1) or original_common_prefix(*args),
    )
    assert compute_actual_runs(words) == [(0, len(words), 7)]
    assert len(extension_calls) < 10


def test_collapsing_runs_preserves_remaining_whitespace(spark):
    text = " Title\n\n" + "la  di\t" * 7 + "la\nend\xa0é "
    [row] = find_runs(
        spark.createDataFrame([(1, text)], "doc_id long, text string")
    ).collect()
    assert (row.n_words, row.dropped_words, row.runs) == (17, 13, [(1, 15, 2)])
    assert row.collapsed == " Title\n\nla  di\nend\xa0é "


def test_report_matches_reference(spark):
    rng = random.Random(1)

    def make_repetitive_text(seed):
        parts = (
            generate_text(seed + n, rng.choice([1, 2, 6, 30]), 9)
            for n in range(seed % 5)
        )
        return "\x0b".join(
            " \r\n".join([part] * rng.randrange(1, 14)) for part in parts
        )

    texts = [*map(make_repetitive_text, range(200)), "a " * 12 + "b " * 12]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = (
        compute_reference_report(doc_id, words_of(text))
        for doc_id, text in enumerate(texts)
    )
    assert collect_sorted_rows(summarize_runs(find_runs(docs_df))) == sort_rows(
        expected
    )


def test_edge_case_rows(odd_docs):
    assert collect_sorted_rows(find_runs(odd_docs)) == sort_rows(
        (doc_id, len(words_of(text)), 0, [], text or "")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    blank_summary_df = summarize_runs(find_runs(odd_docs.filter("doc_id IN (3, 4, 5)")))
    assert collect_sorted_rows(blank_summary_df) == [
        compute_reference_report(doc_id, []) for doc_id in (3, 4, 5)
    ]


def test_collapses_long_text_with_identical_halves(spark):
    half = generate_text(7, 150_000)
    docs_df = spark.createDataFrame([(1, f"{half} {half}")], "doc_id long, text string")
    assert collect_sorted_rows(find_runs(docs_df), "runs", "collapsed") == [
        ([(0, 300_000, 150_000)], half)
    ]


def test_empty_input(no_docs):
    assert not summarize_runs(find_runs(no_docs)).collect()
