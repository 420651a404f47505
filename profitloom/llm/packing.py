"""Pack tokenized documents into training windows using online sum-of-squares bin packing.

Documents are hash-partitioned into buckets (the `lane` column) and ordered within each lane by the
same hash. A single task tokenizes and packs each lane, so texts are shuffled once and token ids are
never shuffled. The output is deterministic across task retries and input partitionings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    as_ragged_bytes,
    get_value_offsets,
)
from profitloom.llm.frames import select_id_and_text, get_shuffle_partitions
from profitloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    rebatch_by_group,
)
from profitloom.llm.tokens.encoder import ids_to_bytes, append_end_id, worker_encoder

TEXT_BYTES_PER_STEP = 6 << 20

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""
_WINDOW_SCHEMA = "sequence_id long, n_tokens long, doc_ids array<long>, offsets array<long>, ids binary"


class FillHistogram:
    """Histogram of one lane's partially filled windows by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, size: int) -> tuple[int, int]:
        """Place a piece to minimise the sum of squared counts, and return its window and offset.

        Ties go to the fullest window. Moving a window from a fill level with n windows to one with
        m adds 2(m - n) + 2 to the sum. Empty and full windows are not counted.
        """
        level, max_level = 0, self.capacity - size
        if max_level:
            counts = self._counts[: max_level + 1]
            deltas = 2 * self._counts[size:] + 1
            deltas[max_level] = 0
            deltas[1:] += np.where(
                counts[1:] > 0, 1 - 2 * counts[1:], np.iinfo(np.int32).max
            )
            level = max_level - int(deltas[::-1].argmin())
        if level:
            self._counts[level] -= 1
            window = self._windows[level].pop()
        else:
            window, self.opened = self.opened, self.opened + 1
        if level < max_level:
            self._counts[level + size] += 1
            self._windows[level + size].append(window)
        return window, level

    def place_longest_first(self, sizes: np.ndarray) -> np.ndarray:
        """Place pieces longest first and return their windows and offsets in input order."""
        order = np.argsort(-sizes, kind="stable")
        placements = np.empty((len(sizes), 2), np.int64)
        placements[order] = [self.place(size) for size in sizes[order].tolist()]
        return placements.T


@dataclass(frozen=True)
class Packer:
    """Packs documents into windows of `capacity` token ids.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than a
    window are split: into full windows, plus a remainder that is packed like a short document.

    Null or empty text encodes to just `end_id`, and long texts are tokenized in full. Duplicate
    rows and rows with a null id are all packed; rows with the same id and text share a lane. Extra
    columns are ignored regardless of name, and empty input returns no rows.

    Attributes:
        lane_documents: Approximate number of documents per lane. Each lane ends with some partially
            filled windows, so larger lanes reduce padding and smaller ones increase parallelism.
        lookahead: Number of pieces to buffer before placing them longest first, with ties in
            arrival order. With 1, each piece is placed immediately, leaving more windows unfilled.
        seed: Hash seed. Change it to pack different documents together, e.g. for each epoch.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 1024
    lane_documents: int = 8192
    lookahead: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.capacity, self.lane_documents, self.lookahead) < 1:
            raise ValueError("capacity, lane_documents and lookahead must be positive")

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per document piece, with its `ids` as little-endian 32-bit integers.

        `start` and `length` locate the piece among the `doc_tokens` ids of `doc_id`, and `offset`
        is its position in window `sequence_id`. Sequence ids are unique but not consecutive.
        """
        spark, capacity = docs.sparkSession, self.capacity
        tokenizer_broadcast = spark.sparkContext.broadcast(
            Path(self.tokenizer_file).read_text("utf-8")
        )
        n_lanes = 1 + docs.count() // self.lane_documents

        def tokenize_and_split(batches: Batches) -> Batches:
            piece_counts = Counter()
            for batch in slice_batches(batches, "text", TEXT_BYTES_PER_STEP):
                ids = worker_encoder(tokenizer_broadcast.value).encode(batch["text"])
                pieces = _split_into_pieces(
                    batch.drop_columns("text"),
                    append_end_id(ids, self.end_id),
                    capacity,
                )
                buffer_ids = []
                for lane in pieces["lane"].to_pylist():
                    buffer_ids.append(piece_counts[lane] // self.lookahead)
                    piece_counts[lane] += 1
                yield pieces.append_column("buffer", pa.array(buffer_ids))

        def pack_batches(batches: Batches) -> Iterator[Columns]:
            for pieces, buffer_offsets in rebatch_by_group(
                tokenize_and_split(batches), ["lane", "buffer"]
            ):
                for buffer in (pieces[lo:hi] for lo, hi in pairwise(buffer_offsets)):
                    doc_id, lane, start, length, doc_tokens, ids, buffer_id = (
                        buffer.columns
                    )
                    if buffer_id[0].as_py() == 0:
                        histogram = FillHistogram(capacity)
                    window, offset = histogram.place_longest_first(length.to_numpy())
                    sequence_id = window * n_lanes + lane[0].as_py()
                    yield doc_id, start, length, doc_tokens, sequence_id, offset, ids

        hashed_docs = select_id_and_text(docs).withColumn(
            "turn", F.xxhash64(F.lit(self.seed), "doc_id", "text")
        )
        hashed_docs = hashed_docs.withColumn(
            "lane", F.pmod("turn", F.lit(n_lanes)).cast("int")
        )
        partitioned_docs = hashed_docs.repartitionById(
            min(n_lanes, get_shuffle_partitions(spark)), "lane"
        )
        sorted_docs = partitioned_docs.sortWithinPartitions(
            "lane", "turn", "doc_id", "text"
        ).drop("turn")
        return map_batches(sorted_docs, pack_batches, _PIECE_SCHEMA)

    def windows(self, docs: DataFrame, pad_id: int) -> DataFrame:
        """Return one row per window: `ids`, `n_tokens`, and its pieces' `doc_ids` and `offsets`.

        Each window is padded to `capacity` unless its length is a power of two. The offsets mark
        where the attention mask and position ids reset.
        """

        def assemble_windows(batches: Batches) -> Iterator[Columns]:
            sliced_batches = slice_batches(batches, "ids", TEXT_BYTES_PER_STEP)
            for pieces, group_offsets in rebatch_by_group(
                sliced_batches, ["sequence_id"]
            ):
                n_tokens = np.add.reduceat(
                    pieces["length"].to_numpy(), group_offsets[:-1]
                )
                token_offsets = lengths_to_offsets(
                    np.where(n_tokens & (n_tokens - 1), self.capacity, n_tokens)
                )
                ids = np.full(token_offsets[-1], pad_id, np.int32)
                ids[concat_ranges(token_offsets[:-1], n_tokens)] = as_ragged_bytes(
                    pieces["ids"]
                )[0].view("<i4")
                piece_columns = (
                    make_list_array(pieces[name], group_offsets)
                    for name in ("doc_id", "offset")
                )
                padded_ids = ids_to_bytes(make_list_array(ids, token_offsets))
                yield pieces["sequence_id"].take(
                    group_offsets[:-1]
                ), n_tokens, *piece_columns, padded_ids

        sorted_pieces = self.pieces(docs).sortWithinPartitions("sequence_id", "offset")
        return map_batches(sorted_pieces, assemble_windows, _WINDOW_SCHEMA)


def _split_into_pieces(
    batch: pa.RecordBatch, ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    """Explode each row into one row per piece of at most `capacity` token ids."""
    offsets = get_value_offsets(ids)
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    row_indices = np.repeat(np.arange(len(ids)), counts)
    starts = capacity * concat_ranges(np.zeros_like(counts), counts)
    boundaries = np.append(offsets[row_indices] + starts, offsets[-1])
    piece_columns = (
        starts,
        np.diff(boundaries),
        lengths[row_indices],
        ids_to_bytes(make_list_array(ids.values, boundaries)),
    )
    names = [*batch.column_names, "start", "length", "doc_tokens", "ids"]
    return pa.record_batch([*batch.take(row_indices).columns, *piece_columns], names)
