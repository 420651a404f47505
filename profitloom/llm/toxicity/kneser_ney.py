"""Interpolated Kneser-Ney bigram models of toxic and ordinary text.

    P(w | v, class) = (count(v w) - D) / count(v) + backoff(v) * P(w | class)
    P(w | class)    = (1 - b) * (continuations(w) - D) / their sum + b * P(w) * lift(stem, class)

P(w) is shared and is built from the mass discounted in both classes. A rare or unseen word is
therefore neutral, except to the extent that its stem (prefix) is more frequent in one class.

Rare bigrams are smoothed similarly: a bigram whose count exceeds the discount gets `SHARED_COUNT`
pseudocounts, split between the classes in proportion to their backoff terms. Two occurrences in one
class are thus weak evidence, and many are strong evidence. There is no additional frequency cutoff.
Each context's backoff gets the same number of pseudocounts, split by its frequency in each class,
so that exceptions are not overweighted when a word nearly always has the same successor.

Words and stems are hashed to a fixed number of ids. The bigram table grows with the corpus.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profitloom.llm.arrays import (
    find_split_points,
    hash_spans,
    lengths_to_offsets,
    as_ragged_bytes,
    get_value_offsets,
    find_word_spans,
)
from profitloom.llm.toxicity.parcels import compress_bytes, decompressed, unpack

VOCABULARY, STEMS = 1 << 21, 1 << 18
STEM_BYTES = 5
DISCOUNT = 1
SHARED_COUNT = 4
UNSEEN_COUNT = 0.01

# Sentinel word id that marks both the start and the end of a text.
BOUNDARY_ID = 0
# Reserved context ids for a word's occurrence count, distinct successor count and distinct
# predecessor count, and for a stem's occurrence count.
USES, FOLLOWERS, LEADERS, STEM = range(VOCABULARY, VOCABULARY + 4)

_WORDS_AT_ONCE, _BYTES_AT_ONCE = 1 << 16, 1 << 18
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """The bigram key (`context * VOCABULARY + word`) and stem of each word and end-of-text marker."""

    grams: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray


class Bigrams(NamedTuple):
    """Sorted bigram keys and their counts, with one row of counts per class."""

    grams: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase texts, split them on whitespace and punctuation, and hash the words.

    Hashing uses many times the input size in memory, so texts are processed in chunks.
    """
    if len(texts) < 2:
        return _hash_words(texts)
    chunk_bounds = pairwise(find_split_points(get_value_offsets(texts), _BYTES_AT_ONCE))
    grams, stems, offsets = zip(
        *(_hash_words(texts[start:end]) for start, end in chunk_bounds)
    )
    lengths = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    return Words(
        np.concatenate(grams), np.concatenate(stems), lengths_to_offsets(lengths)
    )


def _hash_words(texts: pa.Array) -> Words:
    data, offsets = as_ragged_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    # Dashes and curly quotes (U+2000 to U+203F) are encoded as E2 80 xx in UTF-8.
    punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    data[punctuation_starts[:, None] + np.arange(3)] = 0x20
    starts, ends, offsets = find_word_spans(data, offsets)

    def hash_to_ids(ends: np.ndarray, num_ids: int) -> np.ndarray:
        hashed = hash_spans(data, starts, ends) % (num_ids - 1) + 1
        return np.insert(hashed.view(np.int64), offsets[1:], BOUNDARY_ID)

    words = hash_to_ids(ends, VOCABULARY)
    stems = hash_to_ids(np.minimum(ends, starts + STEM_BYTES), STEMS)
    return Words(
        np.roll(words, 1) * VOCABULARY + words, stems, offsets + np.arange(len(offsets))
    )


@dataclass(frozen=True)
class ModelPair:
    """The ordinary and toxic models, in that order. Contains only the broadcast bigrams.

    Toxic text consists mostly of ordinary words, so its likelihood is a per-word mixture: the
    toxic model has weight `toxic_share` and the ordinary model has the remainder.
    """

    bigrams: Bigrams
    places: np.ndarray
    """Row index into `contexts` and `words` for each word id. Unseen words map to row 0."""
    contexts: np.ndarray
    """Per word: its context count and backoff mass in each class."""
    words: np.ndarray
    """Per word: the class-specific terms of P(w | class), and the shared term b * P(w)."""
    leanings: np.ndarray
    toxic_share: float

    @classmethod
    def from_counts(
        cls, packed_chunks: Sequence[bytes], toxic_share: float
    ) -> ModelPair:
        """Build smoothed models from packed chunks of three rows: grams, ordinary and toxic counts.

        Chunks are unpacked one at a time and written directly into the preallocated tables.
        """
        word_to_row, bigrams = _allocate_bigram_table(packed_chunks)
        contexts, words = (
            np.zeros((word_to_row.max() + 1, width), np.float32) for width in (4, 3)
        )
        context_counts = contexts[:, :2]
        backoff = contexts[:, 2:]
        stems = np.zeros((STEMS, 3), np.float32)
        for chunk in (unpack(packed, 3) for packed in packed_chunks):
            kinds, ids = np.divmod(chunk[0], VOCABULARY)
            for kind, table in {
                USES: context_counts,
                FOLLOWERS: backoff,
                LEADERS: words,
            }.items():
                table[word_to_row[ids[kinds == kind]], :2] = chunk[1:, kinds == kind].T
            stems[ids[kinds == STEM], :2] = chunk[1:, kinds == STEM].T
            bigram_entries = chunk[:, kinds < VOCABULARY]
            bigrams.counts[:, np.searchsorted(bigrams.grams, bigram_entries[0])] = (
                bigram_entries[1:]
            )

        np.maximum(contexts, 1, out=contexts)
        pseudocount_ratio = SHARED_COUNT / (context_counts[:, 0] + context_counts[:, 1])
        for kind in (0, 1):
            backoff[:, kind] = (
                DISCOUNT * backoff[:, kind]
                + pseudocount_ratio * context_counts[:, kind]
            )
            context_counts[:, kind] *= 1 + pseudocount_ratio
        class_sizes = stems[:, :2].sum(axis=0, dtype=float) + 1
        _smooth(words, VOCABULARY)
        _smooth(stems, STEMS)
        stem_probs = stems[:, :2] + stems[:, 2:]
        stem_lift = stem_probs / np.average(stem_probs, 1, class_sizes, keepdims=True)
        return cls(bigrams, word_to_row, contexts, words, stem_lift, toxic_share)

    def __getstate__(self) -> tuple[bytes, list[bytes]]:
        """Compress the arrays, as every executor keeps broadcasts on disk and most ids are unused."""
        buffers = []
        metadata = pickle.dumps(
            vars(self), pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
        )
        return metadata, [compress_bytes(buffer.raw()) for buffer in buffers]

    def __setstate__(self, state: tuple[bytes, list[bytes]]) -> None:
        vars(self).update(pickle.loads(state[0], buffers=map(decompressed, state[1])))

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic-to-ordinary log-likelihood ratio per word; 0 if it has no words."""
        tokenized = split_words(texts)
        return self.totals(tokenized)[0] / np.diff(tokenized.offsets)

    def totals(self, tokenized: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sum of `terms`, and a mask of the words whose bigram is broadcast."""
        terms = np.empty(len(tokenized.grams))
        is_broadcast = np.empty(len(tokenized.grams), bool)
        for start in range(0, len(terms), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE)
            counts = lookup_counts(self.bigrams, grams := tokenized.grams[chunk])
            terms[chunk] = np.where(
                grams == BOUNDARY_ID,
                0,
                self.terms(grams, tokenized.stems[chunk], counts),
            )
            is_broadcast[chunk] = counts.any(axis=0)
        return np.add.reduceat(terms, tokenized.offsets[:-1]), is_broadcast

    def terms(
        self, grams: np.ndarray, stems: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each word's toxic-to-ordinary log-likelihood ratio, given its bigram counts."""
        context_rows, word_rows = map(self.places.take, np.divmod(grams, VOCABULARY))
        context_counts, backoff = np.split(
            self.contexts.take(context_rows, axis=0).T.astype(float, "C"), 2
        )
        class_probs, shared_probs = np.split(
            self.words.take(word_rows, axis=0).T.astype(float, "C"), [2]
        )
        backoff_terms = backoff * (
            class_probs + shared_probs * self.leanings.take(stems, axis=0).T
        )
        # For a bigram without counts, this factor is the same in both classes and cancels out.
        backoff_terms *= 1 + SHARED_COUNT / (backoff_terms[0] + backoff_terms[1])
        p_ordinary, p_toxic = (
            np.maximum(counts - DISCOUNT, 0) + backoff_terms
        ) / context_counts
        return np.log1p(self.toxic_share * (p_toxic / p_ordinary - 1))


def lookup_counts(table: Bigrams, grams: np.ndarray) -> np.ndarray:
    """Look up the per-class counts of each bigram, returning 0 for missing bigrams."""
    if not table.grams.size:
        return np.zeros((2, len(grams)), np.int64)
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    positions = np.searchsorted(table.grams, unique_grams)
    candidate_counts = table.counts.take(positions, axis=1, mode="clip").astype(
        np.int64
    )
    return (
        candidate_counts * (table.grams.take(positions, mode="clip") == unique_grams)
    ).take(inverse, axis=1)


def _allocate_bigram_table(
    packed_chunks: Sequence[bytes],
) -> tuple[np.ndarray, Bigrams]:
    """Build the word-to-row index (`places`) and a bigram table with zero-initialized counts."""
    seen = np.zeros(VOCABULARY, bool)
    gram_chunks = [np.zeros(0, np.int64)]
    max_count = 0
    for chunk in (unpack(packed, 3) for packed in packed_chunks):
        kinds, ids = np.divmod(chunk[0], VOCABULARY)
        seen[ids[np.isin(kinds, (USES, FOLLOWERS, LEADERS))]] = True
        gram_chunks.append(chunk[0, kinds < VOCABULARY])
        max_count = chunk[1:, kinds < VOCABULARY].max(initial=max_count)
    word_to_row = np.zeros(VOCABULARY, np.int32)
    grams = np.concatenate(gram_chunks)
    word_to_row[seen] = np.arange(1, np.count_nonzero(seen) + 1, dtype=np.int32)
    grams.sort()
    return word_to_row, Bigrams(
        grams, np.zeros((2, len(grams)), np.min_scalar_type(max_count))
    )


def _smooth(table: np.ndarray, num_ids: int) -> None:
    """Convert two count columns to class-specific terms in place, and write b * P(w) to the third.

    P(w) sums to 1 over all `num_ids` ids, including unseen ids that have no row.
    """
    *class_columns, shared_column = table.T
    total = table.sum(dtype=float)
    for class_column in class_columns:
        discounted_mass = np.minimum(class_column, DISCOUNT)
        class_column -= discounted_mass
        shared_column += discounted_mass
    backoff_weight = (shared_column.sum(dtype=float) + 1) / (total + 2)
    shared_column += UNSEEN_COUNT
    unseen_mass = (num_ids - len(table)) * float(np.float32(UNSEEN_COUNT))
    shared_column *= backoff_weight / (shared_column.sum(dtype=float) + unseen_mass)
    for class_column in class_columns:
        class_column *= (1 - backoff_weight) / max(class_column.sum(dtype=float), 1)
