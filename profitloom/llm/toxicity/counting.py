"""Distributed bigram counting over labelled texts, covering all folds in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.frames import get_shuffle_partitions
from profitloom.llm.tasks import Batches, Columns, map_batches, slice_batches
from profitloom.llm.toxicity import parcels
from profitloom.llm.toxicity.kneser_ney import (
    DISCOUNT,
    FOLLOWERS,
    LEADERS,
    STEM,
    USES,
    VOCABULARY,
    split_words,
)
from profitloom.llm.toxicity.parcels import PARCEL_SCHEMA
from profitloom.llm.toxicity.word_codes import IDENTITY_CODES, WordCodes
from profitloom.sinks.scratch import materialize

FOLDS = 4

SLICE_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
TEXT_SIZE_EXPR = "octet_length(text) + 3"

# A group id is 2 * fold + class. A bigram seen in several folds of a class adds one to the distinct
# counts whichever fold is held out, so that contribution is recorded under an extra pseudo-fold.
_SEVERAL = FOLDS
_GROUPS = 2 * (FOLDS + 1)
_GROUP_BITS = 4


def count_bigrams(
    texts_df: DataFrame,
    total_bytes: int | None = None,
    codes: WordCodes = IDENTITY_CODES,
) -> DataFrame:
    """Materialize counts for `aggregate_class_counts` from rows of `text`, `fold` and `toxic`.

    The result has every bigram whose count exceeds the discount, and exact word and stem totals.
    Bigrams are pre-aggregated per text slice and hash-partitioned, so frequent words or bigrams
    cause no skew. Pass `total_bytes`, the sum of `TEXT_SIZE_EXPR`, to avoid an extra scan.
    """
    if total_bytes is None:
        total_bytes = texts_df.agg(F.sum(F.expr(TEXT_SIZE_EXPR))).first()[0] or 0
    shards = max(
        get_shuffle_partitions(texts_df.sparkSession), total_bytes // SHARD_BYTES
    )
    labelled_df = texts_df.selectExpr("text", "2L * fold + toxic AS group")
    bigrams_df = map_batches(
        labelled_df, partial(_count_slices, codes, shards), PARCEL_SCHEMA
    )
    totals_df = map_batches(
        parcels.partition_by_shard(bigrams_df),
        partial(_aggregate_word_totals, shards),
        PARCEL_SCHEMA,
    )
    schema = ", ".join(["key long", *(f"n{group} double" for group in range(_GROUPS))])
    counts_df = map_batches(
        parcels.partition_by_shard(totals_df), partial(_rows, codes, shards), schema
    )
    return materialize(counts_df, compression="zstd")


def aggregate_class_counts(
    counts_df: DataFrame, held_out_fold: int | None = None
) -> DataFrame:
    """Sum the `ordinary` and `toxic` counts per `gram` across folds, optionally holding one out."""
    folds = [fold for fold in range(FOLDS + 1) if fold != held_out_fold]
    ordinary_expr, toxic_expr = (
        " + ".join(f"n{2 * fold + label}" for fold in folds) for label in (0, 1)
    )
    class_counts_df = counts_df.selectExpr(
        "key AS gram",
        f"bigint({ordinary_expr}) AS ordinary",
        f"bigint({toxic_expr}) AS toxic",
    )
    return class_counts_df.filter(
        f"greatest(ordinary, toxic) > IF(gram < {VOCABULARY**2}, {DISCOUNT}, 0)"
    )


def _count_slices(codes: WordCodes, shards: int, batches: Batches) -> Iterator[Columns]:
    remap = codes.swapper()

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        grams, stems, offsets = split_words(batch["text"])
        groups = np.repeat(batch["group"].to_numpy().astype(np.int8), np.diff(offsets))
        for keys in (grams, STEM * VOCABULARY + stems):
            yield np.unique(remap(keys) << _GROUP_BITS | groups, return_counts=True)

    return (
        _partition_counts(count_batch(batch), shards)
        for batch in slice_batches(batches, "text", SLICE_BYTES)
    )


def _aggregate_word_totals(shards: int, batches: Batches) -> Iterator[Columns]:
    return (
        _partition_counts(_build_shard_entries(*totals), shards)
        for totals in _aggregate_shard_counts(batches, shards)
    )


def _rows(codes: WordCodes, shards: int, batches: Batches) -> Iterator[Columns]:
    """Pivot the counts to one row per bigram or total, with one column per group."""
    remap = codes.swapper()
    for keys, counts in _aggregate_shard_counts(batches, shards):
        grams, row_indices = np.unique(remap(keys >> _GROUP_BITS), return_inverse=True)
        pivoted = np.zeros((_GROUPS, len(grams)))
        pivoted[keys % (1 << _GROUP_BITS), row_indices] = counts
        yield grams, *pivoted


def _partition_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], shards: int
) -> Columns:
    """Pack (keys, counts) pairs into per-shard parcels of (context, word, group, count) entries."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    contexts = (keys // (VOCABULARY << _GROUP_BITS)).astype(np.int32)
    words = (keys >> _GROUP_BITS & VOCABULARY - 1).astype(np.int32)
    groups = (keys & (1 << _GROUP_BITS) - 1).astype(np.int8)
    return parcels.pack_by_shard(
        [contexts, words, groups, counts.astype(np.int64, copy=False)], shards
    )


def _aggregate_shard_counts(
    batches: Batches, shards: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct keys and their summed counts for each shuffled shard."""
    decoded_parcels = (
        parcel for batch in batches for parcel in parcels.opened(batch, 4, shards)
    )
    for _, shard_parcels in groupby(decoded_parcels, lambda parcel: parcel[0]["shard"]):
        partial_counts = (
            (contexts * VOCABULARY + words << _GROUP_BITS | groups, counts.copy())
            for _, (contexts, words, groups, counts) in shard_parcels
        )
        yield parcels.summed(*map(np.concatenate, zip(*partial_counts)))


def _build_shard_entries(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's retained counts and partial word totals, aggregating each kind separately."""
    grams, groups = np.divmod(
        keys[keys >> _GROUP_BITS < VOCABULARY**2], 1 << _GROUP_BITS
    )
    bigram_counts = counts[: len(grams)]
    yield parcels.summed(
        USES * VOCABULARY + grams // VOCABULARY << _GROUP_BITS | groups, bigram_counts
    )

    _, first_indices, inverse, fold_counts = np.unique_all(2 * grams + groups % 2)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[: len(grams)] = np.bincount(inverse, bigram_counts)[inverse] > DISCOUNT
    yield keys[keep_mask], counts[keep_mask]

    distinct_count_groups = np.where(
        fold_counts > 1, 2 * _SEVERAL + groups[first_indices] % 2, groups[first_indices]
    )
    for kind, words in zip(
        (FOLLOWERS, LEADERS), np.divmod(grams[first_indices], VOCABULARY)
    ):
        yield np.unique(
            kind * VOCABULARY + words << _GROUP_BITS | distinct_count_groups,
            return_counts=True,
        )
