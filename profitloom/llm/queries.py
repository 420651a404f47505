"""Queries that apply the corpus operators to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.html.extraction import extract_main_text
from profitloom.llm.packing import Packer
from profitloom.llm.pieces.coding import encode_pieces
from profitloom.llm.recipe import (
    SHARDS,
    is_held_out,
    train_toxicity_scorer,
    build_training_mix,
)
from profitloom.llm.sharding import assign_shards
from profitloom.llm.similarity.jaccard import JaccardJoin
from profitloom.llm.similarity.range_join import find_near_duplicate_vectors
from profitloom.llm.tables import BYTE_BPE, PIECE_MODEL, read_table, tokenizer_file
from profitloom.llm.tokens.store import read_token_files, write_token_files
from profitloom.sinks.scratch import scratch_path


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_table(spark, data_dir, "documents"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, component and keep flag at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. `law` names the metric guaranteed to be balanced."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_scorer(docs, read_table(spark, data_dir, "labels")).scores(
        docs
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "ratio"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset and checksum."""
    token_dir = out_dir or scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, token_dir, tokenizer_file(BYTE_BPE, tokenizer_dir), end_id=0
    )
    stored = read_token_files(spark, token_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    packer = Packer(tokenizer_file(BYTE_BPE, tokenizer_dir), end_id=0)
    return packer.pieces(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
