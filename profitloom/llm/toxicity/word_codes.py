"""Encode common words as small integers to reduce shuffle size without affecting counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)
from profitloom.llm.toxicity.kneser_ney import STEM, STEMS, VOCABULARY, split_words

NUM_COMMON_WORDS = 1 << 16
RANKING_BYTES = 16 << 20


class WordCodes:
    """A permutation of word ids that swaps the ids of common words with the smallest other ids."""

    def __init__(self, ranked_words: np.ndarray) -> None:
        """Build the codes from `word * STEMS + stem` values sorted by descending frequency."""
        first_indices = np.sort(np.unique(ranked_words // STEMS, return_index=True)[1])
        self._words, stems = np.array(
            np.divmod(ranked_words[first_indices], STEMS), np.int32
        )
        available_ids = np.setdiff1d(
            np.arange(2 * len(first_indices), dtype=np.int32), self._words
        )
        self._codes = available_ids[: len(first_indices)]
        self._stems = np.zeros(self._codes.max(initial=0) + 2, np.int32)
        self._stems[self._codes] = stems

    def swapper(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a self-inverse function that converts bigrams between word ids and codes."""
        lookup = np.arange(STEM + 1, dtype=np.int32)
        lookup[self._words], lookup[self._codes] = self._codes, self._words
        vocab_size = np.int64(VOCABULARY)
        return (
            lambda bigrams: lookup[bigrams // vocab_size] * vocab_size
            + lookup[bigrams & vocab_size - 1]
        )

    def usual_stems(self, codes: np.ndarray) -> np.ndarray:
        """Return the most frequent stem of each common word, or 0 for other words."""
        return self._stems.take(codes, mode="clip")


IDENTITY_CODES = WordCodes(np.zeros(0, np.int64))


def rank_words(texts: DataFrame, total_bytes: int) -> WordCodes:
    """Build codes from word frequencies in a `text` sample of about `RANKING_BYTES`."""
    if total_bytes < RANKING_BYTES:
        return IDENTITY_CODES

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            bigrams, stems, _ = split_words(batch["text"])
            yield np.unique(bigrams % VOCABULARY * STEMS + stems, return_counts=True)

    sample = texts.select("text").filter(
        f"pmod(hash(text), {total_bytes // RANKING_BYTES}) = 0"
    )
    word_counts = (
        map_batches(sample, count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    ranked_words = (
        word_counts.filter("n > 1").orderBy(F.desc("n"), "word").limit(NUM_COMMON_WORDS)
    )
    return WordCodes(ranked_words.toArrow()["word"].to_numpy())
