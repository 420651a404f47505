"""An adaptive context-mixing range coder for one block of symbols.

The block is split into lanes of consecutive symbols. Each lane has its own range coder and all
lanes share one model, so each step codes one symbol per lane with a few vectorized operations.
All arithmetic is integer-only, so encoding and decoding are deterministic across machines.
"""

from __future__ import annotations

import numpy as np

from profitloom.llm.arrays import lengths_to_offsets

LANE_SYMBOLS = 512
MAX_ALPHABET = 1 << 21

_WEIGHT_BITS = 10
_ORDER_2_BITS = 18
_WORD = 1 << 32
# Delta for a prediction's confidence (0 to 3) after a miss (first four) or a hit (last four).
_CONFIDENCE_STEP = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)


class _Predictor:
    """Tracks the recently dominant next symbol for each context, with a confidence counter."""

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.symbols, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        symbol_delta = (self.confidence == 0) * ((symbols - self.symbols) << 2)
        confidence_delta = _CONFIDENCE_STEP.take(self.confidence + (hits << 2))
        self._table[self._contexts] = self._entries + symbol_delta + confidence_delta


class _Mixture:
    """P(x) = w0 * order-0 frequency of x + w1 * [order 1 predicts x] + w2 * [order 2 predicts x].

    The weights adapt to each order's contribution to the probability of earlier symbols in the
    same mixer context, defined by the two confidences and whether the two predictions agree.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._order_0_bits = min(
            max(alphabet_size.bit_length() + 4, 16), 32 - _WEIGHT_BITS
        )
        self.bits = self._order_0_bits + _WEIGHT_BITS
        self._order_1 = _Predictor(alphabet_size)
        self._order_2 = _Predictor(1 << _ORDER_2_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int32)
        self._counts = np.ones(alphabet_size, np.int64)
        self._credit = np.full((3, 32), 1 << _WEIGHT_BITS, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._rescale()

    def predict(self) -> None:
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(
            (self._before_last * 0x2F0B4C47 >> 9 ^ self._last)
            & (1 << _ORDER_2_BITS) - 1
        )
        mixer_context = (
            (order_1.confidence << 3)
            + (order_2.confidence << 1)
            + (order_1.symbols == order_2.symbols)
        )
        self._situation = mixer_context.astype(np.intp)
        self._w0, self._w1, self._w2 = (
            weight.take(self._situation) for weight in self._weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative distribution intervals contain the given points."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._widths
            )
        pred_1 = self._order_1.symbols
        pred_2 = self._order_2.symbols
        # Subtract the predictions' probability mass to get a point in the order-0 distribution.
        offset_1 = (
            points - self._w0 * self._starts.take(pred_1) - self._w2 * (pred_2 < pred_1)
        )
        offset_2 = (
            points
            - self._w0 * self._starts.take(pred_2)
            - self._w1 * (pred_1 <= pred_2)
        )
        points = points - np.minimum(np.maximum(offset_1, 0), self._w1)
        points -= np.minimum(np.maximum(offset_2, 0), self._w2)
        return self._owners.take(points // self._w0)

    def code(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each symbol's interval start and width, then update the model with the symbols."""
        order_1, order_2 = self._order_1, self._order_2
        index = symbols.astype(np.intp)
        hit_1 = (order_1.symbols == symbols).astype(np.int32)
        hit_2 = (order_2.symbols == symbols).astype(np.int32)
        start = self._w0 * self._starts.take(index)
        start += self._w1 * (order_1.symbols < symbols) + self._w2 * (
            order_2.symbols < symbols
        )
        contributions = (
            self._w0 * self._widths.take(index),
            self._w1 * hit_1,
            self._w2 * hit_2,
        )
        width = contributions[0] + contributions[1] + contributions[2]

        order_1.learn(symbols, hit_1)
        order_2.learn(symbols, hit_2)
        self._before_last, self._last = self._last, symbols
        self._uncounted.append(index)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % 32 == 0:
            self._count(contributions, width)
            self._rescale()
        return start.view(np.uint64), width.view(np.uint64)

    def _count(self, contributions: tuple[np.ndarray, ...], width: np.ndarray) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted.clear()
        self._credit -= self._credit >> 1
        for credit, contribution in zip(self._credit, contributions):
            np.add.at(credit, self._situation, (contribution << _WEIGHT_BITS) // width)

    def _rescale(self) -> None:
        remaining_mass = (1 << self._order_0_bits) - len(self._counts)
        self._widths = 1 + self._counts * remaining_mass // self._counts.sum()
        self._starts, self._owners = lengths_to_offsets(self._widths), None
        smoothed_credit = self._credit + (1 << _WEIGHT_BITS - 2)
        self._weights = 1 + smoothed_credit * (
            (1 << _WEIGHT_BITS) - 3
        ) // smoothed_credit.sum(axis=0)
        self._weights[1:] <<= self._order_0_bits


def encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    """Encode symbols in `[0, alphabet_size)` with a newly initialized model.

    The output contains each lane's word count, followed by the 32-bit words.
    """
    if not len(symbols):
        return b""
    num_lanes, num_steps = _compute_lane_shape(len(symbols))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(symbols)] = symbols
    model = _Mixture(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, _WORD**2 - 1, np.uint64)
    shifts = []
    for column in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        model.predict()
        start, width = model.code(column)
        scale = range_size >> model.bits
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        emitted_low = low[renorm_lanes]
        shifts.append((renorm_lanes, emitted_low))
        low[renorm_lanes] = emitted_low << 32
        range_size[renorm_lanes] <<= 32
    all_lanes = np.arange(num_lanes)
    return _propagate_carries(
        [*shifts, (all_lanes, low), (all_lanes, low << 32)], num_lanes
    )


def decode(encoded: bytes, num_symbols: int, alphabet_size: int) -> np.ndarray:
    """Decode the output of `encode` back into the original `num_symbols` symbols."""
    if not num_symbols:
        return np.zeros(0, np.int32)
    num_lanes, num_steps = _compute_lane_shape(num_symbols)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1] + 2
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).copy()
    model = _Mixture(alphabet_size, num_lanes)
    value = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    range_size = np.full(num_lanes, _WORD**2 - 1, np.uint64)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        scale = range_size >> model.bits
        decoded[step] = model.symbols_at((value // scale).view(np.int64))
        start, width = model.code(decoded[step])
        value -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        positions = cursor[renorm_lanes]
        value[renorm_lanes] = value[renorm_lanes] << 32 | words[positions]
        range_size[renorm_lanes] <<= 32
        cursor[renorm_lanes] = positions + 1
    return decoded.T.ravel()[:num_symbols]


def _compute_lane_shape(num_symbols: int) -> tuple[int, int]:
    num_lanes = -(-num_symbols // LANE_SYMBOLS)
    return num_lanes, -(-num_symbols // num_lanes)


def _propagate_carries(
    shifts: list[tuple[np.ndarray, np.ndarray]], num_lanes: int
) -> bytes:
    """Convert the `low` values recorded at each shift into output words, propagating carries."""
    word_counts = np.bincount(
        np.concatenate([lanes for lanes, _ in shifts]), minlength=num_lanes
    )
    cursor = lengths_to_offsets(word_counts)
    lows = np.empty(cursor[-1], np.uint64)
    for lanes, low in shifts:
        positions = cursor[lanes]
        lows[positions], cursor[lanes] = low, positions + 1
    # `low` only increases between two shifts, so a smaller value means it overflowed.
    words = (lows >> 32).astype("<u4")
    carries = np.flatnonzero(lows[1:] < lows[:-1] << 32)
    while len(carries):
        words[carries] += 1
        carries = carries[words[carries] == 0] - 1
    return word_counts.astype("<u2").tobytes() + words.tobytes()
