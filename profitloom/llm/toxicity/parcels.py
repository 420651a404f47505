"""Shuffle many small entries as compressed batches (parcels), one per sender and shard.

Entries are the columns of an int64 matrix with one row per field. Small values in ascending order
compress best, to about two bytes per entry.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.llm.arrays import make_list_array, lengths_to_offsets, mix64
from profitloom.llm.frames import get_shuffle_partitions
from profitloom.llm.tasks import Columns

PARCEL_SCHEMA = "shard int, sender long, plain array<long>, packed binary"

_PACKING_THRESHOLD = 32
_LEADING_BIT = np.array([0, *(1 << bit for bit in range(64))], np.uint64)


def pack_by_shard(
    entries: Sequence[np.ndarray], shards: int, sender: int | None = None
) -> Columns:
    """Hash-partition entries on their first two fields and build one parcel per non-empty shard.

    The second field's remainder is recoverable from the shard id, so only its quotient is sent.
    """
    shard_ids = ((_shard_offsets(entries[0], shards) + entries[1]) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    nonempty_shards, sizes = np.unique(shard_ids, return_counts=True)

    def gather_entries(start: int, end: int) -> np.ndarray:
        chunk = np.stack([row[order[start:end]] for row in entries], dtype=np.int64)
        chunk[1] //= shards
        return chunk

    offsets = lengths_to_offsets(sizes)
    nulls = [None] * len(nonempty_shards)
    metadata = nonempty_shards.astype(np.int32), [sender] * len(nonempty_shards)
    if len(shard_ids) < _PACKING_THRESHOLD * len(nonempty_shards):
        return (
            *metadata,
            make_list_array(
                gather_entries(0, len(shard_ids)).T.ravel(), len(entries) * offsets
            ),
            nulls,
        )
    return (
        *metadata,
        nulls,
        [pack(gather_entries(start, end)) for start, end in pairwise(offsets)],
    )


def partition_by_shard(parcels_df: DataFrame) -> DataFrame:
    partitioned_df = parcels_df.repartitionById(
        get_shuffle_partitions(parcels_df.sparkSession), "shard"
    )
    return partitioned_df.sortWithinPartitions("shard")


def opened(
    batch: pa.RecordBatch, num_fields: int, shards: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Decode each parcel, yielding its metadata and its entries as passed to `pack_by_shard`."""

    def restore_entries(entries: np.ndarray, shard_id: int | np.ndarray) -> np.ndarray:
        entries[1] = (
            entries[1] * shards
            + (shard_id - _shard_offsets(entries[0], shards)) % shards
        )
        return entries

    sizes = batch["plain"].value_lengths().fill_null(0).to_numpy() // num_fields
    plain = batch["plain"].flatten().to_numpy().reshape(-1, num_fields).T.copy()
    plain = restore_entries(plain, np.repeat(batch["shard"].to_numpy(), sizes))
    spans = pairwise(lengths_to_offsets(sizes))
    for metadata, (start, end) in zip(batch.drop_columns("plain").to_pylist(), spans):
        if packed := metadata.pop("packed"):
            yield metadata, restore_entries(
                unpack(packed, num_fields), metadata["shard"]
            )
        else:
            yield metadata, plain[:, start:end]


def _shard_offsets(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(keys.astype(np.uint64)) % shards).view(np.int64)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values)


def pack(entries: np.ndarray) -> bytes:
    """Delta-encode each entry up to and including its first changed field, then bit-pack it.

    Only the bit lengths are compressed, row by row, as the bits below a leading 1 are nearly random.
    """
    encoded = entries.copy(order="C")
    same_prefix = True
    for row, deltas in zip(encoded, np.diff(entries)):
        np.copyto(row[1:], deltas, where=same_prefix)
        same_prefix = same_prefix & (deltas == 0)
    values = encoded.view(np.uint64)
    bit_lengths = np.searchsorted(_LEADING_BIT[1:], values, "right").astype(np.uint8)
    low_bits = (values - _LEADING_BIT[bit_lengths]).ravel()
    word_indices, shifts, num_words = _bit_offsets(bit_lengths.ravel())
    bitstream = np.zeros(num_words, np.uint64)
    np.add.at(bitstream, word_indices, low_bits << shifts)
    np.add.at(bitstream[1:], word_indices, low_bits >> 1 >> 63 - shifts)
    frames = (pa.compress(row, "zstd", asbytes=True) for row in bit_lengths)
    return b"".join(
        [bit_lengths.size.to_bytes(4), num_words.to_bytes(4), bitstream, *frames]
    )


def unpack(packed: bytes, num_fields: int) -> np.ndarray:
    num_values = int.from_bytes(packed[:4])
    num_words = int.from_bytes(packed[4:8])
    bitstream = np.frombuffer(packed, np.uint64, num_words, 8)
    bit_lengths = np.frombuffer(
        pa.decompress(packed[8 + bitstream.nbytes :], num_values, "zstd"), np.uint8
    )
    (word_indices, shifts, _), leading_bits = (
        _bit_offsets(bit_lengths),
        _LEADING_BIT[bit_lengths],
    )
    low_bits = (
        bitstream[word_indices] >> shifts
        | bitstream[1:][word_indices] << 1 << 63 - shifts
    )
    entries = (
        (leading_bits | low_bits & np.maximum(leading_bits, 1) - 1)
        .view(np.int64)
        .reshape(num_fields, -1)
    )
    positions = np.arange(entries.shape[1])
    is_absolute = positions == 0
    for row in entries:
        prefix_sums = np.cumsum(row)
        run_starts = np.maximum.accumulate(positions * is_absolute)
        is_absolute |= row != 0
        row[:] = prefix_sums - (prefix_sums - row)[run_starts]
    return entries


def _bit_offsets(bit_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the 64-bit word index and bit offset of each value's low bits, and the word count."""
    starts = lengths_to_offsets(np.maximum(bit_lengths, 1) - 1)
    return (
        starts[:-1] >> 6,
        (starts[:-1] & 63).view(np.uint64),
        int(starts[-1] >> 6) + 2,
    )


def compress_bytes(content: bytes | memoryview) -> bytes:
    return len(content).to_bytes(8) + pa.compress(content, "zstd", asbytes=True)


def decompressed(content: bytes) -> bytes:
    return pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd", asbytes=True)
