"""Parse the fields of a SentencePiece model file that determine how text is encoded."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Enum values for piece types and model types, as defined by the model file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary (indexed by id, with `SPACE_MARK` replaced by spaces) and normalisation rules."""

    pieces: list[Piece]
    by_merges: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a `.model` file. Raise `ValueError` if its encoding cannot be reproduced exactly."""
    fields = list(_fields(content))
    entries = (dict(_fields(value)) for number, value in fields if number == 1)
    pieces = [
        Piece(
            entry[1].decode().replace(SPACE_MARK, " "),
            struct.unpack("<f", entry.get(2, bytes(4)))[0],
            entry.get(3, NORMAL),
        )
        for entry in entries
    ]
    trainer, normaliser = (
        dict(
            _fields(b"".join(value for number, value in fields if number == spec_field))
        )
        for spec_field in (2, 3)
    )
    unsupported = {
        "a type other than unigram or BPE": trainer.get(3, UNIGRAM)
        not in (UNIGRAM, BPE),
        "no byte fallback": not trainer.get(35),
        "spaces as suffixes": trainer.get(24),
        "unescaped spaces": not normaliser.get(5, True),
        "user-defined or unused pieces": any(
            p.kind in (USER_DEFINED, UNUSED) for p in pieces
        ),
    }
    if detected := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot use a SentencePiece model with {', '.join(detected)}")
    return PieceModel(
        pieces,
        by_merges=trainer.get(3) == BPE,
        character_map=normaliser.get(2, b""),
        adds_prefix=bool(normaliser.get(3, True)),
        squeezes_spaces=bool(normaliser.get(4, True)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
