"""Detect and collapse the repetition loops found in spam and degenerate model output."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.llm.arrays import (
    make_list_array,
    concat_ranges,
    as_ragged_bytes,
    find_word_spans,
)
from profitloom.llm.frames import select_id_and_text
from profitloom.llm.runs.diagonals import find_maximal_runs
from profitloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)

_RUNS_SCHEMA = """doc_id long, n_words long, dropped_words long,
    runs array<struct<start: long, length: long, period: long>>, collapsed string"""


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return `doc_id`, `n_words`, `dropped_words`, `runs` and the `collapsed` text for each row.

    Words are split on ASCII whitespace and indexed from 0. A run is a span of at least
    `min_length` words that contains its shortest `period` at least twice and cannot be extended
    in either direction. Runs can overlap, and are sorted by `start`, then `period`. `collapsed`
    omits every word after a run's first period, along with the whitespace before that word; all
    other whitespace is preserved. No shuffle is required.

    Null or empty text has no words or runs. Very long texts are not split, so memory use is
    proportional to their length. Duplicate rows and null ids each produce an output row, extra
    columns are ignored regardless of name, and empty input returns no rows.
    """
    if min_length < 2:
        raise ValueError(f"a run has at least two words, not {min_length}")

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            yield batch["doc_id"], *_find_runs_in_batch(batch["text"], min_length)

    return map_batches(select_id_and_text(docs), process_batches, _RUNS_SCHEMA)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the longest run and hashes of the runs and remaining words per `find_runs` row.

    Ties on length go to the earliest run. `exponent_milli` is the number of periods in that run
    multiplied by 1,000. The longest-run columns are null for documents with no runs.
    """
    longest = "array_min(transform(runs, r -> struct(-r.length, r.start, r.period, r AS run))).run"
    lines = r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    words = r"trim(regexp_replace(collapsed, r'[\t-\r]\s*+| \s++', ' '))"
    return runs_df.selectExpr("*", f"{longest} AS longest").selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
        f"sha2({words}, 256) AS collapsed_sha256",
        "n_words",
        "dropped_words",
    )


def _find_runs_in_batch(texts: pa.Array, min_length: int) -> Columns:
    data, offsets = as_ragged_bytes(texts)
    starts, ends, word_offsets = find_word_spans(data, offsets)
    words_and_gaps = _make_string_array(
        data, np.append(np.stack([starts, ends], axis=1), len(data))
    )
    words = (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices
    )
    start, length, period = find_maximal_runs(
        words.to_numpy(), word_offsets, min_length
    ).T

    run_offsets = np.searchsorted(start, word_offsets)
    start_in_doc = start - np.repeat(word_offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start_in_doc, length, period], ["start", "length", "period"]
    )

    opened, closed = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    dropped_words = np.flatnonzero(np.cumsum(opened - closed))
    dropped_bytes = concat_ranges(
        ends[dropped_words - 1], ends[dropped_words] - ends[dropped_words - 1]
    )
    return (
        np.diff(word_offsets),
        np.diff(np.searchsorted(dropped_words, word_offsets)),
        make_list_array(runs, run_offsets),
        _make_string_array(
            np.delete(data, dropped_bytes),
            offsets - np.searchsorted(dropped_bytes, offsets),
        ),
    )


def _make_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
