"""The two finite-state machines that are composed to convert normalised text to piece ids."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from profitloom.llm.arrays import GOLDEN_GAMMA
from profitloom.llm.pieces.model import BYTE, NORMAL, PieceModel

# Extra cost of an unknown character in a unigram model, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0

_CACHE_BITS = 20


class Arcs(NamedTuple):
    """Lattice arcs between input byte positions, each labelled with its output piece id."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class Lexicon:
    """Maps byte sequences to piece ids, with byte fallback for out-of-vocabulary characters.

    The states form a double-array trie: byte b transitions from state s to `base[s] + b` if that
    state's `parent` is s. An arc's weight is the piece's negative log probability, or 1 in a BPE
    model, whose scores are merge ranks and are handled by `MergeFilter`.
    """

    def __init__(self, model: PieceModel) -> None:
        root: dict = {}
        self._byte_pieces = np.zeros(256, np.int32)
        for piece_id, (text, _, kind) in enumerate(model.pieces):
            if kind == BYTE:
                self._byte_pieces[int(text[1:-1], 16)] = piece_id
            elif kind == NORMAL:
                node = root
                for byte in text.encode():
                    node = node.setdefault(byte, {})
                node[None] = piece_id
        self._lay_out(root)
        self.weights = np.ones(len(model.pieces))
        if not model.by_merges:
            self.weights = -np.array([piece.score for piece in model.pieces])
            is_lead_byte = np.arange(256) & 0xC0 != 0x80
            unknown_weight = self.weights.max() + UNKNOWN_PENALTY
            self.weights[self._byte_pieces] = unknown_weight * is_lead_byte

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Build the lattice of each input, with one arc for every occurrence of a piece."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        char_index = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        is_piece = np.zeros(len(data) + 1, bool)
        arc_groups = []
        end = np.arange(len(data), dtype=np.int32)
        state = np.zeros(len(data), np.int32)
        while len(end):
            length = len(arc_groups) + 1
            target = self._base[state] + data[end]
            matched = np.flatnonzero(self._parent[target] == state)
            end, state = end[matched] + 1, target[matched]
            piece = self._output[state]
            final = np.flatnonzero(piece >= 0)
            arcs = Arcs(end[final] - length, end[final], piece[final])
            arc_groups.append(arcs)
            if length <= 4:
                first_char = char_index[arcs.start]
                is_piece[first_char[first_char == char_index[arcs.end - 1]]] = True
            active = np.flatnonzero(is_interior[end])
            end, state = end[active], state[active]
        fallback = np.flatnonzero(~is_piece[char_index]).astype(np.int32)
        arc_groups.append(
            Arcs(fallback, fallback + 1, self._byte_pieces[data[fallback]])
        )
        return Arcs(*map(np.concatenate, zip(*arc_groups)))

    def _lay_out(self, root: dict) -> None:
        states = []
        stack = [(0, -1, root)]
        next_free = 256
        while stack:
            state, parent, node = stack.pop()
            output = node.pop(None, -1)
            base = next_free - min(node, default=0)
            next_free = base + max(node, default=-1) + 1
            states.append((state, base, parent, output))
            stack += [(base + byte, state, child) for byte, child in node.items()]
        rows = np.array(states).T
        table = np.full((3, next_free + 256), -1, np.int32)
        table[:, rows[0]] = rows[1:]
        self._base, self._parent, self._output = table


class MergeFilter:
    """Accepts the piece sequences a BPE model can produce, or any sequence for a unigram model.

    A sequence is a valid BPE output if and only if every adjacent pair, re-encoded in isolation,
    is unchanged (Berglund and van der Merwe, 2023). The state is therefore the previous piece, and
    arc weights are 0 or infinity. There are around a billion arcs, so they are compiled lazily.
    """

    def __init__(self, model: PieceModel) -> None:
        self.start = len(model.pieces)
        bpe_texts = (
            p.text if p.kind == NORMAL and model.by_merges else "" for p in model.pieces
        )
        self._texts = [*bpe_texts, ""]
        self._scores = {
            text: score for text, score, kind in model.pieces if kind == NORMAL
        }
        self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)
        self.allows = lru_cache(1 << 16)(self._compile_arc)

    def allows_each(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        keys = states.astype(np.int64) * self.start + pieces
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            allowed = np.array(
                [self.allows(*divmod(key, self.start)) for key in new_keys.tolist()]
            )
            self._cache[slots[misses]] = entries[misses] = (new_keys << 1 | allowed)[
                inverse
            ]
        return entries & 1 == 1

    def _compile_arc(self, state: int, piece: int) -> bool:
        left = self._texts[state]
        right = self._texts[piece]
        if not right:
            return True
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])
