"""Write and read a corpus as range-coded token files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.filesystem import Folder
from profitloom.llm.arrays import get_value_offsets
from profitloom.llm.files import create_file, resolve_empty_output_folder, open_file
from profitloom.llm.frames import (
    select_id_and_text,
    get_shuffle_partitions,
    with_offsets,
)
from profitloom.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
    slice_batches,
)
from profitloom.llm.tokens.blocks import pack_block, unpack_block
from profitloom.llm.tokens.encoder import ids_to_bytes, append_end_id, worker_encoder
from profitloom.sinks.scratch import materialize

_BLOCK_INDEX_SCHEMA = "part int, first_byte long, n_bytes long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_bytes: int = 6 << 20,
) -> None:
    """Tokenize each text, append `end_id` and write the token ids in ascending `doc_id` order.

    Documents are range-partitioned and each task writes one `part-N.tok`, in which a block covers
    about `block_bytes` of text. The Parquet table `index` lists the blocks. It is written last, so
    it also serves as a completion marker. `folder` must be new or empty.

    A null or empty text is stored as `end_id` alone, and a very long text produces a larger block.
    Rows are not deduplicated: null `doc_id` values sort first, and ties are ordered by text. Extra
    columns are ignored regardless of their names. Empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    folder = resolve_empty_output_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = worker_encoder(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        index_rows = []
        with create_file(_part_file_path(folder, partition_id)) as file:
            for batch in slice_batches(
                chain([first_batch], batches), "text", block_bytes
            ):
                token_ids = append_end_id(encoder.encode(batch["text"]), end_id)
                block = pack_block(batch["doc_id"], token_ids)
                index_rows.append(
                    (partition_id, file.tell(), len(block), len(token_ids.values))
                )
                file.write(block)
        yield from rows_to_columns(index_rows)

    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks_df = materialize(
        map_batches(sorted_df, write_partition, _BLOCK_INDEX_SCHEMA)
    )
    index_df = with_offsets(
        blocks_df, [], F.col("part"), ["first_byte"], F.col("n_tokens")
    )
    index_df.withColumnRenamed("offset", "start").write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or binary little-endian 32-bit integers if `packed` is set. Blocks are
    distributed across tasks regardless of their source file. A corrupt block fails the read.
    """
    folder = Folder(spark, folder).resolved()

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        for partition_id, first_byte, n_bytes, _, start in iter_rows(batches):
            with open_file(_part_file_path(folder, partition_id)) as file:
                doc_ids, token_ids = unpack_block(file.read_at(n_bytes, first_byte))
            offsets = get_value_offsets(token_ids)
            yield doc_ids, start + offsets[:-1], np.diff(offsets), (
                ids_to_bytes(token_ids) if packed else token_ids
            )

    index_df = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        index_df.repartition(get_shuffle_partitions(spark)), read_blocks, schema
    )


def _part_file_path(folder: str, partition_id: int) -> str:
    return f"{folder}/part-{partition_id:07d}.tok"
