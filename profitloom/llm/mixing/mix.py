"""Pack each source's words into blocks and join the blocks to their scheduled shard slots."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    as_ragged_bytes,
    find_word_spans,
)
from profitloom.llm.frames import (
    hash_bucket,
    short_digest,
    sanitize_text,
    with_offsets,
    word_count,
)
from profitloom.llm.mixing.schedule import DRAW_SCHEMA, Schedule, compute_capped_targets
from profitloom.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    map_batches,
    iter_rows,
)
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.sinks.scratch import materialize

MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_PLAN_SCHEMA = pa.schema(
    {"source": "string", "source_no": "i8", "source_size": "i8", "target": "f8"}
)


@dataclass(frozen=True)
class Mix:
    """A data mixture represented as word spans. Text is joined in only on demand.

    `spans` has one row per document span in a sampled block: its output location (`shard`, `slot`,
    `position`), its `epoch`, and its origin (`doc_id`, `source`, `first_word`, `n_words`).
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are `doc_id`, `size`, `source_size`, the source's `target`, and `taken`, the number
        of words sampled from the row.
        """
        sampled_words = self.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_words, "row", "left").selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return `shard`, `slot`, `source`, `n_words` and document `texts` per sampled block."""
        span_texts = self._with_texts(docs).selectExpr(
            "doc.source", "inline(arrays_zip(spans, texts))"
        )
        return span_texts.groupBy("spans.shard", "spans.slot", "source").agg(
            F.sum("spans.n_words").alias("n_words"),
            F.expr(
                "sort_array(collect_list(struct(spans.position, texts))).texts AS texts"
            ),
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per epoch in which any of its words are sampled.

        For a partially sampled document, `text` holds the sampled passages joined by newlines.
        """
        text = F.when(F.col("whole"), F.col("doc.text")).otherwise(
            F.array_join("texts", "\n")
        )
        sampled_docs = self._with_texts(docs).select(
            F.col("doc").withField("text", text).alias("doc")
        )
        return sampled_docs.select("doc.*")

    def _with_texts(self, docs: DataFrame) -> DataFrame:
        """Return the input row as a `doc` struct, its `spans` and `texts`, per row and epoch."""
        span = F.struct("first_word", "n_words", "shard", "slot", "position")
        grouped_spans = self.spans.groupBy("key", "row", "epoch").agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            (F.sum("n_words") == F.max("size")).alias("whole"),
        )
        deduplicated_docs = first_per_key(
            docs.select(_row_key(), F.struct("*").alias("doc")), ["key"], "key"
        )
        extract_spans_udf = make_arrow_udf(
            docs.sparkSession, _extract_spans, "array<string>"
        )
        return grouped_spans.join(deduplicated_docs, "key").withColumn(
            "texts",
            extract_spans_udf(
                sanitize_text("doc.text"), "spans.first_word", "spans.n_words"
            ),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Mix rows of `doc_id`, `source` and `text` so that each source meets its target word count.

    `weights` is either a mapping from source to weight or a function that computes weights from
    the list of all sources, sorted by code point with null last. A total of `budget` times the
    corpus size is allocated by weight, and no source is read more than `max_epochs` times. Targets
    are met exactly, regardless of partitioning. Only one aggregate row per source is collected to
    the driver, for at most `MAX_SOURCES` sources.

    Null is treated as a source of its own. Null and blank texts have no words and are never
    sampled; long texts span multiple blocks. Rows with null or duplicate ids count separately, and
    empty input returns an empty mix. Rows are ordered by a hash of id, source and text, with ties
    broken by input order. Extra columns may have any name.
    """
    spark = docs.sparkSession
    size = word_count(spark).alias("size")
    doc_sizes = docs.select("doc_id", F.col("source").cast("string"), _row_key(), size)
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    totals.sort(key=lambda total: (total.source is None, total.source))
    sources, sizes, row_counts = (
        [total[field] for total in totals] for field in range(3)
    )
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    targets = compute_capped_targets(sizes, source_weights, budget, max_epochs)

    plan = spark.createDataFrame(
        pa.table([sources, range(len(sources)), sizes, targets], schema=_PLAN_SCHEMA)
    )
    documents = join_dimension(
        doc_sizes, F.broadcast(plan), "source", "inner", match_nulls=True
    )
    target_words = np.rint(targets).astype(np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    packed = _pack_blocks(documents, max(row_counts, default=0), block_words, seed)
    spans = packed.join(
        _sample_blocks(spark, schedule), ["source_no", "block"]
    ).selectExpr(
        "shard",
        "slot",
        "greatest(start, 0) AS position",
        "epoch",
        *doc_sizes.columns,
        "greatest(-start, 0) AS first_word",
        "least(start + size, block_size) - greatest(start, 0) AS n_words",
    )
    return Mix(documents, spans.filter("n_words > 0"))


def _row_key() -> Column:
    """Return a non-null join key hashed from a row's id, source and text."""
    return short_digest(
        F.concat(F.to_json(F.struct("doc_id", "source")), sanitize_text())
    ).alias("key")


def _pack_blocks(
    documents: DataFrame, max_source_rows: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents in hash order and split them into blocks.

    Returns one row for each `block` that a document overlaps.
    """
    hashed = documents.filter("size > 0").withColumn(
        "order", F.xxhash64(F.lit(seed), "key")
    )
    bucket = hash_bucket("order", max_source_rows)
    doc_offsets = with_offsets(
        hashed, ["source_no"], bucket, ["order", "key", "row"], F.col("size")
    )
    block_expr = f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words}))"
    blocks = doc_offsets.withColumn("block", F.expr(block_expr))
    return blocks.withColumn("start", F.expr(f"offset - block * {block_words}"))


def _sample_blocks(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_draws(batches: Batches) -> Iterator[Columns]:
        for (run,) in iter_rows(batches):
            yield from schedule.draws(run)

    runs = spark.range(schedule.runs, numPartitions=max(schedule.runs, 1))
    # Materialize the draws, or Spark would estimate their size from `runs` and broadcast them.
    return materialize(map_batches(runs, generate_draws, DRAW_SCHEMA))


def _extract_spans(
    texts: pa.Array, firsts: pa.ListArray, counts: pa.ListArray
) -> pa.ListArray:
    data, offsets = as_ragged_bytes(texts)
    starts, ends, word_offsets = find_word_spans(data, offsets)
    spans_per_row = firsts.value_lengths().to_numpy()
    first_words = (
        np.repeat(word_offsets[:-1], spans_per_row) + firsts.flatten().to_numpy()
    )
    bounds = zip(
        starts[first_words], ends[first_words + counts.flatten().to_numpy() - 1]
    )
    span_texts = pa.array(
        [data[start:end].tobytes() for start, end in bounds], pa.string()
    )
    return make_list_array(span_texts, lengths_to_offsets(spans_per_row))
