"""The token file format: a sequence of blocks that can be validated and decoded independently.

All numbers are little-endian. Documents never span blocks. The block layout is:

    magic "TOKB", version, body size, CRC-32 of the body      4 bytes, then 3 x uint32
    document count, alphabet size, CRC-32 of the uint32 ids   3 x uint32; the body starts here
    per document: id, null flag for the id, token count       int64, uint8, uint32
    alphabet: the distinct token ids in ascending order       uint32 each
    each token's rank in the alphabet, range-coded            remaining bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from profitloom.llm.arrays import make_list_array, lengths_to_offsets, get_value_offsets
from profitloom.llm.tokens import range_coder

_MAGIC, _VERSION = b"TOKB", 1
_FRAME = struct.Struct("<4sIII")
_COUNTS = struct.Struct("<III")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block fails header or checksum validation."""


def pack_block(doc_ids: pa.Array, token_ids: pa.ListArray) -> bytes:
    ids = token_ids.flatten().to_numpy().view("<u4")
    if ids.max(initial=0) >= range_coder.MAX_ALPHABET:
        raise ValueError(f"token ids must be from 0 to {range_coder.MAX_ALPHABET - 1}")
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    ranks = np.cumsum(is_used, dtype=np.int32) - 1
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["is_null"] = doc_ids.is_null()
    documents["length"] = np.diff(get_value_offsets(token_ids))
    body = b"".join(
        [
            _COUNTS.pack(len(documents), len(alphabet), zlib.crc32(ids)),
            documents.tobytes(),
            alphabet.astype("<u4").tobytes(),
            range_coder.encode(ranks[ids], len(alphabet)),
        ]
    )
    return _FRAME.pack(_MAGIC, _VERSION, len(body), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Decode a block into document ids and token ids, verifying both checksums."""
    body = block[_FRAME.size :]
    if block[: _FRAME.size] != _FRAME.pack(
        _MAGIC, _VERSION, len(body), zlib.crc32(body)
    ):
        raise CorruptBlockError(
            "the block's bytes do not match its header and checksum"
        )
    document_count, alphabet_size, checksum = _COUNTS.unpack_from(body)
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, document_count, _COUNTS.size)
    alphabet = np.frombuffer(
        body, "<i4", alphabet_size, _COUNTS.size + documents.nbytes
    ).copy()
    offsets = lengths_to_offsets(documents["length"])
    encoded_ranks = body[_COUNTS.size + documents.nbytes + alphabet.nbytes :]
    ids = alphabet[range_coder.decode(encoded_ranks, int(offsets[-1]), alphabet_size)]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
    return doc_ids, make_list_array(ids, offsets)
