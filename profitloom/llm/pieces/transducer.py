"""Encode by shortest path through input ∘ normaliser ∘ lexicon ∘ merge filter, and decode ids."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profitloom.llm.arrays import (
    dictionary_encode_chunks,
    concat_chunk_lists,
    make_list_array,
    lengths_to_offsets,
    as_ragged_bytes,
)
from profitloom.llm.pieces.machines import Arcs, Lexicon, MergeFilter
from profitloom.llm.pieces.model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from profitloom.llm.pieces.normaliser import Normaliser

# The search is vectorised up to this depth. The few longer lattices continue one arc at a time.
_LOCKSTEP_BYTES = 254
_ARCS_PER_BATCH = 1 << 16
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class Transducer:
    """A compiled model that processes texts in batches, encoding each distinct word only once."""

    def __init__(self, model: PieceModel) -> None:
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._filter = MergeFilter(model)
        self._spans_words = any(
            " " in text.lstrip(" ") for text, _, kind in model.pieces if kind == NORMAL
        )
        self._silent = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._squeezed = np.array(
            [model.squeezes_spaces and p.text == " " for p in model.pieces]
        )
        self._surfaces = pa.array(
            [*_surfaces(model, False), *_surfaces(model, True)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = as_ragged_bytes(self._normaliser.apply(texts))
        is_word_start = np.zeros(len(data), bool)
        if not self._spans_words:
            is_word_start[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        words, word_offsets = dictionary_encode_chunks(data, offsets, is_word_start)
        data, offsets = as_ragged_bytes(words.dictionary)
        ends, pieces = self._shortest_path(
            self._lexicon.compose(data, offsets), len(data)
        )
        ids_per_word = make_list_array(
            pieces, np.searchsorted(ends, offsets, side="right")
        )
        return concat_chunk_lists(ids_per_word, words.indices, word_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode piece ids to text. Each id has one surface form, so no search is needed."""
        ids = id_lists.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._silent):
            raise ValueError(f"piece ids must be from 0 to {len(self._silent) - 1}")
        non_control = np.flatnonzero(~self._silent[ids])
        offsets = np.searchsorted(
            non_control, lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        ids = ids[non_control]
        emitted = lengths_to_offsets(~self._squeezed[ids])
        ids[emitted[:-1] == np.repeat(emitted[offsets[:-1]], np.diff(offsets))] += len(
            self._silent
        )
        texts = pc.binary_join(make_list_array(self._surfaces.take(ids), offsets), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )

    def _shortest_path(self, arcs: Arcs, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and piece of each arc on the best path in the (min, +) semiring.

        With a merge filter exactly one sequence reaches each position, and without one only the
        lowest-cost sequence matters, so one state per position is enough.
        """
        # A position that no arc spans is a cut point on every path, so a search starts at each.
        span_starts = np.bincount(arcs.start + 1, minlength=size + 1)
        is_cut = np.cumsum(span_starts - np.bincount(arcs.end, minlength=size + 1)) == 0
        positions = np.arange(size + 1, dtype=np.int32)
        prev_cut = np.maximum.accumulate(positions * is_cut)
        source = positions * ~is_cut
        depth = np.minimum(arcs.end - prev_cut[arcs.start], _LOCKSTEP_BYTES + 1).astype(
            np.uint8
        )
        order = np.argsort(depth, kind="stable")
        level_offsets = lengths_to_offsets(np.bincount(depth)[: _LOCKSTEP_BYTES + 1])

        distance = np.full(size + 1, np.inf)
        distance[0] = 0
        last_piece = np.full(size + 1, self._filter.start, np.int32)
        predecessor = np.zeros(size + 1, np.int32)
        for lo, hi in pairwise(np.unique(level_offsets)):
            level = order[lo:hi]
            start = source[arcs.start[level]]
            piece = arcs.piece[level]
            allowed = np.flatnonzero(self._filter.allows_each(last_piece[start], piece))
            start = start[allowed]
            end = arcs.end[level[allowed]]
            piece = piece[allowed]
            cost = distance[start] + self._lexicon.weights[piece]
            np.minimum.at(distance, end, cost)
            best = np.flatnonzero(cost == distance[end])
            last_piece[end[best]], predecessor[end[best]] = piece[best], start[best]

        deep_arcs = order[level_offsets[-1] :]
        deep_arcs = deep_arcs[np.argsort(arcs.end[deep_arcs], kind="stable")]
        for lo in range(0, len(deep_arcs), _ARCS_PER_BATCH):
            start, end, piece = (
                column[deep_arcs[lo : lo + _ARCS_PER_BATCH]] for column in arcs
            )
            self._relax_in_turn(
                Arcs(source[start], end, piece), distance, last_piece, predecessor
            )

        ends = _trace_back(np.flatnonzero(is_cut)[1:], predecessor)
        return ends, last_piece[ends]

    def _relax_in_turn(self, arcs: Arcs, *search_state: np.ndarray) -> None:
        distance, last_piece, predecessor = map(memoryview, search_state)
        weights = self._lexicon.weights[arcs.piece]
        for start, end, piece, weight in zip(
            *(column.tolist() for column in (*arcs, weights))
        ):
            cost = distance[start] + weight
            if cost <= distance[end] and self._filter.allows(last_piece[start], piece):
                distance[end], last_piece[end], predecessor[end] = cost, piece, start


@lru_cache(maxsize=1)
def compile_model(content: bytes) -> Transducer:
    """Build a transducer, cached per Python worker so that tasks reuse its compiled arcs."""
    return Transducer(parse_model(content))


def _trace_back(ends: np.ndarray, predecessor: np.ndarray) -> np.ndarray:
    on_path = np.zeros(len(predecessor), bool)
    while len(ends):
        on_path[ends] = True
        ends = predecessor[ends]
        ends = ends[ends > 0]
    return np.flatnonzero(on_path)


def _surfaces(model: PieceModel, at_text_start: bool) -> list[bytes]:
    """Return each id's decoded bytes. At the start of a text, strip the space added by encoding."""
    prefix = (
        " " if at_text_start and (model.adds_prefix or model.squeezes_spaces) else ""
    )
    return [
        (
            bytes([int(text[1:-1], 16)])
            if kind == BYTE
            else (
                model.unknown_surface if kind == UNKNOWN else text.removeprefix(prefix)
            ).encode()
        )
        for text, _, kind in model.pieces
    ]
