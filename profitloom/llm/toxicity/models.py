"""Distributed scoring with language models of any size.

The per-word tables and the most frequent bigrams are broadcast. Bigrams beyond the broadcast limit
stay in a stored table. Texts are then still scored map-side in one pass, and emit lookup requests
only for bigrams that pass a Bloom filter on that table. The responses are score deltas computed
from the stored counts. Whether a bigram is broadcast or stored affects the query plan but not the
ratios, and bigrams that would be hot keys are never shuffled.

The fraction of words that need a lookup grows with model size, so each request is kept to a few
bytes: words are dictionary-encoded, and a text is identified only by its index within its slice.
Large request volumes are processed in sequential waves, so only one has shuffle files at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.llm.arrays import mix64
from profitloom.llm.frames import (
    broadcast_if_small,
    get_shuffle_partitions,
    sanitize_text,
)
from profitloom.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    map_batches,
    iter_rows,
    slice_batches,
)
from profitloom.llm.toxicity import parcels
from profitloom.llm.toxicity.counting import SLICE_BYTES
from profitloom.llm.toxicity.kneser_ney import (
    VOCABULARY,
    Bigrams,
    ModelPair,
    lookup_counts,
    split_words,
)
from profitloom.llm.toxicity.parcels import PARCEL_SCHEMA
from profitloom.llm.toxicity.word_codes import IDENTITY_CODES, WordCodes
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize, short_lived_shuffles, temporary_tables

BIGRAMS_PER_SHARD = 1 << 19
# Target request bytes per task and per wave. Once `MOST_WAVES` is reached, waves get larger.
LANE_BYTES = 4 << 20
WAVE_BYTES = 64 << 20
MOST_WAVES = 8

_MAX_BUFFERED_BATCHES = 16
_LEVELS_PER_DOUBLING = 32
_FILTER_WORDS, _MOST_KEYS_PER_WORD = 1 << 21, 32
_IS_BIGRAM = f"gram < {VOCABULARY**2}"
_LEVEL_EXPR = f"floor(log2(ordinary + toxic) * {_LEVELS_PER_DOUBLING})"

# Sentinel shard id for the manifest parcel, which lists the texts in a slice.
_LISTING = -1


class Models:
    """A model pair built from `aggregate_class_counts`, with non-broadcast bigrams in `stored`."""

    def __init__(
        self,
        counts_df: DataFrame,
        toxic_share: float,
        broadcast_bigrams: int,
        codes: WordCodes = IDENTITY_CODES,
    ) -> None:
        self.toxic_share = toxic_share
        self._spark = counts_df.sparkSession
        self._codes = codes
        cutoff_level, self._stored_count = _find_broadcast_cutoff(
            counts_df, broadcast_bigrams
        )
        is_stored = f"{_IS_BIGRAM} AND {_LEVEL_EXPR} <= {cutoff_level}"
        self.stored = counts_df.filter(is_stored) if self._stored_count else None
        self._shards = self._stored_count // BIGRAMS_PER_SHARD + 1
        pair = ModelPair.from_counts(
            _collect_packed_counts(counts_df.filter(f"NOT ({is_stored})")), toxic_share
        )
        self.pair: Broadcast[ModelPair] = self._spark.sparkContext.broadcast(pair)

    def rate(
        self, df: DataFrame, *columns: str, keyed: DataFrame | None = None
    ) -> DataFrame:
        """Score each row's text and return its `ratio` with `columns`, which should be narrow.

        Pass `keyed`, a materialized table of those columns and `text_aggregation_key`, to scan
        `df` only once.
        """
        if self.stored is None:
            return df.select(*columns, self._ratio())
        if keyed is None:
            keyed = df.select(*columns, text_aggregation_key())
        return join_dimension(keyed, self._ratios(df), "key").select(*columns, "ratio")

    def without(self, df: DataFrame, reject_condition: Column) -> DataFrame:
        """Filter out rows whose `ratio` meets `reject_condition`, preserving all input columns."""
        doc_struct = F.struct("*").alias("doc")
        if self.stored is None:
            return (
                df.select(doc_struct, self._ratio())
                .filter(~reject_condition)
                .select("doc.*")
            )
        rejected_keys_df = broadcast_if_small(
            self._ratios(df).filter(reject_condition).select("key")
        )
        return join_dimension(
            df.select(doc_struct, text_aggregation_key()),
            rejected_keys_df,
            "key",
            "left_anti",
        ).select("doc.*")

    def _ratio(self) -> Column:
        pair = self.pair
        ratio_udf = make_arrow_udf(
            self._spark, lambda texts: pair.value.log_ratios(texts), "double"
        )
        return ratio_udf(sanitize_text()).alias("ratio")

    def _ratios(self, df: DataFrame) -> DataFrame:
        """Return a materialized table with the `key` and `ratio` of each distinct text."""
        spark = self._spark
        bloom_filter = spark.sparkContext.broadcast(
            build_bloom_filter(self.stored, self._stored_count)
        )
        row_id = F.monotonically_increasing_id().alias("row")
        texts_df = df.select(
            text_aggregation_key(), sanitize_text().alias("text"), row_id
        )
        build_requests = partial(
            _build_lookup_requests, self.pair, bloom_filter, self._codes, self._shards
        )
        with short_lived_shuffles(spark), temporary_tables(spark) as write_temp:
            # Materialize, because a retried task may slice and index its texts differently.
            requests_df = write_temp(
                map_batches(texts_df, build_requests, PARCEL_SCHEMA)
            )
            bloom_filter.destroy()
            request_bytes = (
                requests_df.selectExpr(
                    "sum(nvl(length(packed), 8 * size(plain)))"
                ).first()[0]
                or 0
            )
            num_waves = min(request_bytes // WAVE_BYTES + 1, MOST_WAVES)
            num_replicas = request_bytes // (num_waves * self._shards * LANE_BYTES) + 1
            wave_dfs = (
                requests_df.filter(f"pmod(hash(sender), {num_waves}) = {wave}")
                for wave in range(num_waves)
            )
            scored_df = reduce(
                DataFrame.union,
                [
                    write_temp(self._settled(wave_df, num_replicas))
                    for wave_df in wave_dfs
                ],
            )
            return materialize(
                scored_df.groupBy("key").agg(F.min("ratio").alias("ratio"))
            )

    def _settled(self, requests_df: DataFrame, num_replicas: int) -> DataFrame:
        """Resolve one wave of lookup requests and return the `key` and `ratio` of its texts.

        Requests are salted with a `lane` column, and every shard is replicated once per lane.
        """
        codes = self._codes
        shards = self._shards
        num_partitions = get_shuffle_partitions(self._spark)
        counts_df = map_batches(
            self.stored, partial(_partition_stored_counts, codes, shards), PARCEL_SCHEMA
        )
        counts_df = counts_df.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS lane"
        )
        salt_expr = f"int(pmod(xxhash64(sender), {num_replicas}))"
        by_shard_df = counts_df.union(
            requests_df.filter(f"shard != {_LISTING}").selectExpr("*", salt_expr)
        )
        by_shard_df = by_shard_df.repartitionById(
            min(num_partitions, num_replicas * shards),
            F.expr(f"lane * {shards} + shard"),
        )
        by_shard_df = by_shard_df.sortWithinPartitions(
            "lane", "shard", F.asc_nulls_first("sender")
        )
        schema = "sender long, shard int, packed binary"
        responses_df = map_batches(
            by_shard_df,
            partial(_resolve_lookup_requests, self.pair, codes, shards),
            schema,
        )
        by_sender_df = responses_df.union(
            requests_df.filter(f"shard = {_LISTING}").select(responses_df.columns)
        )
        by_sender_df = by_sender_df.repartition("sender").sortWithinPartitions(
            "sender", "shard"
        )
        return map_batches(by_sender_df, _compute_text_ratios, "key long, ratio double")


def build_bloom_filter(bigrams_df: DataFrame, num_bigrams: int) -> np.ndarray:
    """Build a Bloom filter of at most 16 MiB that sets three bits per bigram.

    If there are too many bigrams for it to be selective, return a filter that matches everything.
    """
    num_words = min(num_bigrams // 4 + 1, _FILTER_WORDS)
    if num_bigrams > _MOST_KEYS_PER_WORD * num_words:
        return np.array([-1])

    def build_partial_filter(batches: Batches) -> Iterator[Columns]:
        bitset = np.zeros(num_words, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                bitset, *_bloom_word_and_mask(batch["gram"].to_numpy(), num_words)
            )
        yield [[bitset.tobytes()]]

    partial_filters = map_batches(
        bigrams_df.select("gram").coalesce(2), build_partial_filter, "words binary"
    ).collect()
    return np.bitwise_or.reduce(
        [np.frombuffer(bitset, np.int64) for bitset, in partial_filters]
    )


def might_contain(bloom_filter: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Test bigrams against the Bloom filter. False positives are possible; false negatives are not."""
    word_indices, masks = _bloom_word_and_mask(grams, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def _bloom_word_and_mask(
    grams: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(grams.view(np.uint64)).view(np.int64)
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> 18) % num_words, masks


def text_aggregation_key() -> Column:
    """Return the hash `key` used to aggregate and join a text's scores."""
    return F.shiftright(F.xxhash64(sanitize_text()), 1).alias("key")


def _find_broadcast_cutoff(counts_df: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the highest non-broadcast frequency level and the number of bigrams at or below it."""
    histogram = sorted(
        counts_df.filter(_IS_BIGRAM).groupBy(F.expr(_LEVEL_EXPR)).count().collect()
    )
    while histogram and histogram[-1][1] <= capacity:
        capacity -= histogram.pop()[1]
    return histogram[-1][0] if histogram else -1, sum(
        num_bigrams for _, num_bigrams in histogram
    )


def _collect_packed_counts(counts_df: DataFrame) -> list[bytes]:
    def pack_batches(batches: Batches) -> Iterator[Columns]:
        return ([[parcels.pack(np.stack(batch.columns))]] for batch in batches)

    return [
        chunk for chunk, in map_batches(counts_df, pack_batches, "p binary").collect()
    ]


def _partition_stored_counts(
    codes: WordCodes, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Pack the stored bigrams and their counts into per-shard parcels with a null sender."""
    remap = codes.swapper()
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        entries = np.hstack([np.stack(batch.columns) for batch in buffered_batches])
        entries[0] = remap(entries[0])
        grams, *counts = entries[:, np.argsort(entries[0])]
        yield parcels.pack_by_shard([*np.divmod(grams, VOCABULARY), *counts], shards)


def _build_lookup_requests(
    pair: Broadcast[ModelPair],
    stored_filter: Broadcast[np.ndarray],
    codes: WordCodes,
    shards: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield each slice's manifest and its lookup requests for bigrams that may be stored.

    The manifest holds the key, partial score and length of each distinct text.
    """
    remap = codes.swapper()

    def build_slice_requests(texts: pa.RecordBatch, sender: int) -> Iterator[Columns]:
        text_keys, first_indices = np.unique(texts["key"].to_numpy(), return_index=True)
        tokenized = split_words(texts["text"].take(first_indices))
        totals, is_broadcast = pair.value.totals(tokenized)
        manifest = np.stack(
            [text_keys, totals.view(np.int64), np.diff(tokenized.offsets)]
        )
        yield [_LISTING], [sender], [None], [parcels.pack(manifest)]

        lookup_indices = np.flatnonzero(~is_broadcast & (tokenized.grams > 0))
        lookup_indices = lookup_indices[
            might_contain(stored_filter.value, tokenized.grams[lookup_indices])
        ]
        grams = remap(tokenized.grams[lookup_indices])
        order = np.argsort(grams, kind="stable")
        lookup_indices, (contexts, words) = lookup_indices[order], np.divmod(
            grams[order], VOCABULARY
        )
        stem_residuals = tokenized.stems[lookup_indices] ^ codes.usual_stems(words)
        text_indices = np.searchsorted(tokenized.offsets[1:], lookup_indices, "right")
        yield parcels.pack_by_shard(
            [contexts, words, text_indices, stem_residuals], shards, sender
        )

    for batch in slice_batches(batches, "text", SLICE_BYTES):
        yield from build_slice_requests(batch, batch["row"][0].as_py())


def _resolve_lookup_requests(
    pair: Broadcast[ModelPair], codes: WordCodes, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Look up the stored counts for each request parcel and yield per-text score deltas."""
    remap = codes.swapper()
    compute_terms = pair.value.terms
    decoded_parcels = (
        parcel for batch in batches for parcel in parcels.opened(batch, 4, shards)
    )
    for _, shard_parcels in groupby(
        decoded_parcels, lambda parcel: (parcel[0]["lane"], parcel[0]["shard"])
    ):
        table = _table([])
        for is_stored, parcel_group in groupby(
            shard_parcels, lambda parcel: parcel[0]["sender"] is None
        ):
            if is_stored:
                table = _table([entries for _, entries in parcel_group])
                continue
            for metadata, (
                contexts,
                words,
                text_indices,
                stem_residuals,
            ) in parcel_group:
                encoded_grams = contexts * VOCABULARY + words
                counts = lookup_counts(table, encoded_grams)
                grams = remap(encoded_grams)
                stems = stem_residuals ^ codes.usual_stems(words)
                deltas = compute_terms(grams, stems, counts) - compute_terms(
                    grams, stems, 0 * counts
                )
                text_indices, deltas = parcels.summed(
                    text_indices[deltas != 0], deltas[deltas != 0]
                )
                if len(text_indices):
                    packed = parcels.pack(
                        np.stack([text_indices, deltas.view(np.int64)])
                    )
                    yield [metadata["sender"]], [metadata["shard"]], [packed]


def _table(count_chunks: list[np.ndarray]) -> Bigrams:
    entries = np.hstack([np.zeros((4, 0), np.int64), *count_chunks])
    encoded_grams = entries[0] * VOCABULARY + entries[1]
    order = np.argsort(encoded_grams)
    return Bigrams(encoded_grams[order], entries[2:].take(order, axis=1))


def _compute_text_ratios(batches: Batches) -> Iterator[Columns]:
    """Compute final ratios by adding each slice's deltas to its manifest, which must sort first."""
    for _, rows in groupby(iter_rows(batches), lambda row: row[0]):
        text_keys, totals, lengths = parcels.unpack(next(rows)[-1], 3)
        totals = totals.view(float)
        for *_, packed in rows:
            text_indices, deltas = parcels.unpack(packed, 2)
            totals[text_indices] += deltas.view(float)
        yield text_keys, totals / lengths
