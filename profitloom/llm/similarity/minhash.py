"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profitloom.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    as_ragged_bytes,
    mix64,
    find_word_spans,
)

# A signature is an array of 16-bit values. Each band has four, and each step compares four bands.
BAND_VALUES = 4
BAND_BYTES = 2 * BAND_VALUES
STEP_BANDS = 4
STEP_VALUES = STEP_BANDS * BAND_VALUES

_BITSET_BITS = 1 << 12
_PAIRS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MinHashTest:
    """Uses MinHash signatures to test which pairs may reach a Jaccard similarity of `threshold`."""

    shingle_words: int
    threshold: float
    tolerance: float

    @cached_property
    def bands(self) -> int:
        """Number of bands that keeps the false negative rate at `threshold` within `tolerance`."""
        miss_probability = max(1 - self.threshold**BAND_VALUES, self.tolerance)
        return STEP_BANDS * math.ceil(
            math.log(self.tolerance, miss_probability) / STEP_BANDS
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum match count after each step that keeps the posterior at or above `tolerance`."""
        sample_sizes = range(STEP_VALUES, self.bands * BAND_VALUES + 1, STEP_VALUES)
        return [
            sum(p < self.tolerance for p in compute_posteriors(n, self.threshold))
            for n in sample_sizes
        ]

    def signatures(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        hashes = (hashes >> 32).astype(np.uint32)
        seeds = np.arange(1, self.bands * BAND_VALUES + 1, dtype=np.uint64)
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        ]
        return np.stack(min_hashes, axis=1).astype("<u2")

    def prune(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter row pairs that collided in band `bands[left]` to those to verify in that band.

        A pair is dropped as soon as its running match count makes reaching the threshold too
        unlikely, or if it also collides in an earlier band, which handles it instead.
        """
        matches = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.least_matches):
            values = signatures[:, step * STEP_VALUES : (step + 1) * STEP_VALUES].copy()
            equal = values.take(left, axis=0) == values.take(right, axis=0)
            equal = np.packbits(equal, bitorder="little").view("<u2")
            matches += np.bitwise_count(equal)
            matched_bands = equal & equal >> 1 & equal >> 2 & equal >> 3 & 0x1111
            earlier_mask = (
                1 << BAND_VALUES * np.clip(bands - step * STEP_BANDS, 0, STEP_BANDS)
            ) - 1
            keep = np.flatnonzero(
                (matches >= min_matches) & (matched_bands & earlier_mask[left] == 0)
            )
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
        return left, right


def compute_posteriors(num_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold | m of `num_compared` values match) for each m.

    With a uniform prior, the posterior is Beta(m + 1, num_compared - m + 1), whose upper tail is a
    binomial sum.
    """
    trials = num_compared + 1
    log_p = math.log(threshold)
    log_q = math.log(max(1 - threshold, 1e-9))
    log_pmf = (
        math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
        for m in range(num_compared)
    )
    return list(accumulate(map(math.exp, log_pmf)))


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased word shingles, and each text's offsets into them.

    A text with fewer than `shingle_words` words produces a single shingle.
    """
    data, offsets = as_ragged_bytes(pc.utf8_lower(texts))
    starts, ends, offsets = find_word_spans(data, offsets)
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )
    window_hashes = np.ones(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[i : i + len(window_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    return mix64(
        window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


class ShingleSets:
    """Shingle sets of a small batch of texts, used to compute exact Jaccard similarities."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        hashes, offsets = hash_shingles(texts, shingle_words)
        shingle_ids = (
            pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pair_keys = np.sort(
            shingle_ids * len(texts)
            + np.repeat(np.arange(len(texts)), np.diff(offsets))
        )
        shingle_ids, text_indices = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
        )
        self._sizes = np.bincount(text_indices)
        # Skip shingles that occur in only one text, as they cannot be part of an intersection.
        is_shared = np.bincount(shingle_ids) > 1
        self._owners = text_indices[is_shared[shingle_ids]]
        self._bits = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        for bit_start in range(0, self._bits.max(initial=-1) + 1, _BITSET_BITS):
            chunk = slice(
                *np.searchsorted(self._bits, [bit_start, bit_start + _BITSET_BITS])
            )
            bits = self._bits[chunk] - bit_start
            has_shingle = np.zeros((len(self._sizes), (bits[-1] | 63) + 1), bool)
            has_shingle[self._owners[chunk], bits] = True
            bitsets = np.packbits(has_shingle, axis=1).view(np.uint64)
            for pair_start in range(0, len(left), _PAIRS_PER_BATCH):
                pairs = slice(pair_start, pair_start + _PAIRS_PER_BATCH)
                popcounts = np.bitwise_count(
                    bitsets[left[pairs]] & bitsets[right[pairs]]
                )
                intersection_sizes[pairs] += popcounts.sum(axis=1, dtype=np.int64)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )
