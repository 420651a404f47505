"""Encode a corpus to SentencePiece ids and decode it back to text, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from profitloom.llm.frames import select_id_and_text
from profitloom.llm.pieces.model import parse_model
from profitloom.llm.pieces.transducer import compile_model
from profitloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)

SLICE_IDS = 1 << 20


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row, returning `doc_id`, SentencePiece `ids`, `n_tokens` and `round_trip`.

    The model's normaliser, pieces and byte fallback are compiled into a weighted transducer, which
    is composed with each text; the shortest path gives the ids. `round_trip` is true if the ids
    decode to exactly the input text. It is false for text containing a literal "▁".

    Null or empty text produces no ids, and long texts are encoded in full. Ties between paths of
    equal weight are broken deterministically. Null ids and duplicate rows pass through, extra
    columns are ignored regardless of name, and empty input returns no rows.
    """
    model = _broadcast_model(docs, model_file)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            transducer = compile_model(model.value)
            ids = transducer.encode(batch["text"])
            round_trip = pc.equal(transducer.decode(ids), batch["text"])
            yield batch["doc_id"], ids, ids.value_lengths(), round_trip

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids`, returning `doc_id` and `text`.

    Null arrays, null ids and control pieces decode to the empty string. Invalid UTF-8 bytes are
    replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(encoded, model_file)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids", SLICE_IDS):
            yield batch["doc_id"], compile_model(model.value).decode(batch["ids"])

    input_df = encoded.selectExpr(
        "CAST(doc_id AS bigint)",
        "coalesce(array_compact(CAST(ids AS array<int>)), array()) AS ids",
    )
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast[bytes]:
    """Validate and broadcast the model file, so an invalid model fails before any task starts."""
    content = Path(model_file).read_bytes()
    parse_model(content)
    return df.sparkSession.sparkContext.broadcast(content)
