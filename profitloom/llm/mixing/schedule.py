"""Sampling schedule that assigns a source block to each slot of each output shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from profitloom.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from profitloom.llm.tasks import Columns

DRAW_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, block_size long"
)
SHARDS_PER_RUN = 64

_FEISTEL_ROUNDS = 6


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate `budget * sum(sizes)` by weight, redistributing any excess over a source's cap."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    weights = [Fraction(weight) for weight in weights]
    remaining = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            caps[source], remaining * weights[source] / remaining_weight
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return list(map(float, targets))


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    A Feistel network permutes a domain rounded up to the next power of four, and is reapplied until
    the value falls in range (cycle walking). The permutation is never materialized.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        high = values[pending] >> shift
        low = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            high, low = low, high ^ mix64(key ^ low) & mask
        values[pending] = high << shift | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """Samples exactly `wanted` words from sources whose word counts are `sizes`.

    Each source is sampled one epoch at a time: its full blocks in a new permutation, followed by
    its trailing partial block. The final draw is truncated to meet the target word count.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def runs(self) -> int:
        """The number of runs: groups of shards with a proportional share of each source's quota."""
        return -(-self._shards // SHARDS_PER_RUN)

    def draws(self, run: int) -> Iterator[Columns]:
        """Yield the slot assignments for each shard in `run`, independently of other runs."""
        rng = np.random.default_rng([self.seed, run])
        shards = range(
            run * SHARDS_PER_RUN, min((run + 1) * SHARDS_PER_RUN, self._shards)
        )
        offsets, ends = (
            self._quotas * bound // self._shards
            for bound in (shards.start, shards.stop)
        )
        for shard in shards:
            remaining = ends - offsets
            counts = _sample_capped_multinomial(
                rng, remaining.sum() // (shards.stop - shard), remaining
            )
            sources = np.repeat(np.arange(len(counts)), counts)
            slots = rng.permutation(len(sources))
            blocks = self._blocks(sources, concat_ranges(offsets, counts))
            yield np.full(len(sources), shard), slots, sources, *blocks
            offsets = offsets + counts

    @property
    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._in_blocks(self.sizes) + self._in_blocks(remainder)

    @property
    def _shards(self) -> int:
        return -(-int(self._quotas.sum()) // self.shard_blocks)

    def _in_blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _blocks(
        self, sources: np.ndarray, draw_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the epoch, block index and word count for each source and draw index."""
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(draw_indices, self._in_blocks(sizes))
        epoch_words = np.minimum(sizes, self.wanted[sources] - epochs * sizes)
        word_counts = np.minimum(
            epoch_words - blocks * self.block_words, self.block_words
        )
        keys = mix64(
            mix64(sources.view("u8") * GOLDEN_GAMMA + self.seed) + epochs.view("u8")
        )
        is_full = blocks < sizes // self.block_words
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        return epochs, blocks, word_counts


def _sample_capped_multinomial(
    rng: np.random.Generator, n_samples: int, caps: np.ndarray
) -> np.ndarray:
    """Sample source counts in proportion to remaining capacity, resampling draws over a cap."""
    counts = np.zeros_like(caps)
    while n_remaining := n_samples - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, available / available.sum()), available
        )
    return counts
