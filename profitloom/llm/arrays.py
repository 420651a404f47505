"""NumPy helpers for ragged arrays (flat values plus offsets), word splitting and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_split_points(offsets: np.ndarray, size: int) -> list[int]:
    """Return row indices that split a ragged array into chunks of about `size` values."""
    split_points = np.searchsorted(
        offsets, np.arange(offsets[0] + size, offsets[-1], size)
    )
    return sorted({0, *split_points.tolist(), len(offsets) - 1})


def get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def as_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array as a ragged byte array."""
    offsets = get_value_offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dictionary_encode_chunks(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte flagged in `is_chunk_start`.

    Returns the dictionary-encoded chunks and each text's offset into them.
    """
    is_chunk_start = np.append(is_chunk_start, True)
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    buffers = [None, pa.py_buffer(chunk_offsets.astype(np.int32)), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.string(), len(chunk_offsets) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, offsets)


def concat_chunk_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Look up each chunk's list by index and concatenate the lists per text."""
    chunk_lists = lists.take(indices)
    return make_list_array(chunk_lists.values, chunk_lists.offsets.to_numpy()[offsets])


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return word starts, word ends and each text's word offset."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def word_counts(texts: pa.Array) -> np.ndarray:
    return np.diff(find_word_spans(*as_ragged_bytes(texts))[2])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with pseudorandom output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], block_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining = np.repeat(ends, block_counts) - positions
    blocks = (
        windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    ) + remaining.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(blocks), offsets[:-1])
