"""SentencePiece text normalisation: apply the character map, then the whitespace rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profitloom.llm.arrays import make_list_array, as_ragged_bytes
from profitloom.llm.pieces.model import SPACE_MARK, PieceModel


class Normaliser:
    def __init__(self, model: PieceModel) -> None:
        self._characters = model.character_map and CharacterMap(model.character_map)
        self._rules = [(SPACE_MARK, " ")]
        if model.squeezes_spaces:
            self._rules = [(" +", " "), (r"\A ", ""), *self._rules, (r" +\z", "")]
        if model.adds_prefix:
            self._rules.append((r"(?s)\A(.)", r" \1"))

    def apply(self, texts: pa.Array) -> pa.Array:
        if self._characters:
            texts = self._characters.apply(texts)
        for pattern, replacement in self._rules:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts


class CharacterMap:
    """Applies normalisation rules such as NFKC using leftmost-longest matching.

    The model stores the rules as a double-array trie of 32-bit units, whose leaves point into a
    list of null-terminated replacement strings.
    """

    def __init__(self, blob: bytes) -> None:
        trie_size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._is_final = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = blob[4 + trie_size :]

    def apply(self, texts: pa.Array) -> pa.Array:
        data, offsets = as_ragged_bytes(texts)
        ends, outputs = self._longest_matches(data, offsets)
        content = data.tobytes()
        parts = []
        part_starts = []
        cursor = 0
        for start in np.union1d(np.flatnonzero(ends), offsets).tolist():
            if start > cursor:
                parts.append(content[cursor:start])
                part_starts.append(cursor)
                cursor = start
            if start == cursor and ends[start]:
                output = outputs[start]
                parts.append(
                    self._replacements[output : self._replacements.index(0, output)]
                )
                part_starts.append(start)
                cursor = ends[start]
        part_lists = make_list_array(
            pa.array(parts, pa.string()), np.searchsorted(part_starts, offsets)
        )
        return pc.binary_join(part_lists, "")

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the end (0 if none) and replacement offset of each position's longest match."""
        matches = np.zeros((2, len(data) + 1), np.int32)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        start = end = np.flatnonzero(data & 0xC0 != 0x80)
        state = np.full(len(start), self._children[0])
        while len(start):
            unit = state ^ data[end]
            has_transition = (self._labels[unit] == data[end]) & (data[end] > 0)
            start, end, unit = (
                start[has_transition],
                end[has_transition] + 1,
                unit[has_transition],
            )
            state, is_final = self._children[unit], self._is_final[unit]
            matches[:, start[is_final]] = end[is_final], self._values[state[is_final]]
            start, end, state = (
                column[is_interior[end]] for column in (start, end, state)
            )
        return matches
