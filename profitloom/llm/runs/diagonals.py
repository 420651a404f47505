"""Find periodic runs of words in a batch of documents using seed-and-extend.

A run of period q is a match of a document with itself at lag q. Since it has at least
max(min_length, 2q) words, the two copies overlap in at least max(min_length / 2, q) of them.
K-grams of half the minimum length are therefore guaranteed to seed every lag below 2k, and each
doubling of k covers the next doubling of lags. K-grams get exact ids rather than hashes.

A k-gram that overlaps its previous occurrence by half or more lies inside a run with a shorter
period, and is skipped as the second element of a seed pair. This misses no runs: if every k-gram
in a run's second period were skipped, the run would also have the shorter period (Fine and Wilf).
The remaining occurrences are more than k / 2 apart, so a position yields at most five seeds for
each k, regardless of its k-gram's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from profitloom.llm.arrays import concat_ranges

_UNIQUE = -1


def find_maximal_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (start, length, period) rows sorted by start, period. `offsets` delimit documents."""
    doc_index = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    periods: dict[tuple[int, int], int] = {}
    for lags, positions in _find_seed_matches(
        doc_index << 32 | words, (min_length + 1) // 2
    ):
        scanned_until: dict[int, int] = {}
        order = np.lexsort((positions, lags))
        for lag, pos in zip(lags[order].tolist(), positions[order].tolist()):
            if pos < scanned_until.get(lag, 0):
                continue
            lo, hi = offsets[doc_index[pos] : doc_index[pos] + 2].tolist()
            start = pos - _common_prefix(
                words[lo:pos][::-1], words[lo + lag : pos + lag][::-1]
            )
            end = (
                pos + lag + _common_prefix(words[pos : hi - lag], words[pos + lag : hi])
            )
            scanned_until[lag] = end - lag
            if end - start >= max(min_length, 2 * lag):
                # Lags are ascending, so a run's shortest period is recorded before its multiples.
                periods.setdefault((start, end), lag)
    runs = sorted(
        (start, period, end - start) for (start, end), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _find_seed_matches(
    words: np.ndarray, min_k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lags and earlier positions of matching k-gram pairs, in ascending lag ranges."""
    size, k = len(words), 1
    ngram_ids = _assign_duplicate_ids(np.arange(size), words, size)
    while k < min_k:
        step = min(k, min_k - k)
        ngram_ids = _extend_ngrams(ngram_ids, step)
        k = k + step
    while len(repeated := np.flatnonzero(ngram_ids != _UNIQUE)):
        # Sort by k-gram, then position. The stride puts distinct k-grams beyond any lag.
        stride = size + 2 * k
        index = np.sort(ngram_ids[repeated] * stride + repeated)
        gaps = np.diff(index, prepend=-stride)
        if k == min_k:
            yield gaps[gaps < k], (index - gaps)[gaps < k] % stride
        later = index[2 * gaps > k]
        lo = np.searchsorted(later, index + k)
        hi = np.searchsorted(later, index + 2 * k)
        earlier = np.repeat(index, hi - lo)
        yield later[concat_ranges(lo, hi - lo)] - earlier, earlier % stride
        ngram_ids, k = _extend_ngrams(ngram_ids, k), 2 * k


def _extend_ngrams(ngram_ids: np.ndarray, step: int) -> np.ndarray:
    """Compute (k + `step`)-gram ids from k-gram ids. `step` must be at most k."""
    pos = np.flatnonzero((ngram_ids[:-step] != _UNIQUE) & (ngram_ids[step:] != _UNIQUE))
    return _assign_duplicate_ids(
        pos, ngram_ids[pos] << 32 | ngram_ids[pos + step], len(ngram_ids)
    )


def _assign_duplicate_ids(at: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Return a key id for each position with a duplicate key, and `_UNIQUE` elsewhere."""
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    ngram_ids = np.full(size, _UNIQUE)
    ngram_ids[at] = np.where(np.bincount(key_ids)[key_ids] > 1, key_ids, _UNIQUE)
    return ngram_ids


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in O(prefix length) time."""
    offset, step = 0, 64
    while offset < len(left):
        mismatches = left[offset : offset + step] != right[offset : offset + step]
        if mismatches[first := int(mismatches.argmax())]:
            return offset + first
        offset, step = offset + step, 4 * step
    return len(left)
