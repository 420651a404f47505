"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profitloom.filesystem import Folder
from profitloom.llm.arrays import find_split_points, get_value_offsets
from profitloom.sinks.scratch import application_scratch_dir

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(c, dtype)
                for c, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of its inputs. The first must be text."""
    ship_library(spark)
    _limit_arrow_batch_size(spark)

    def run(*columns: pa.Array) -> pa.Array:
        bounds = pairwise(find_split_points(get_value_offsets(columns[0]), SLICE_BYTES))
        results = (
            func(*(column[start:end] for column in columns)) for start, end in bounds
        )
        return pa.concat_arrays([pa.array(result) for result in results])

    return F.arrow_udf(run, return_type)


def slice_batches(batches: Batches, column: str, target_size: int) -> Batches:
    """Split batches by row into slices of about `target_size` bytes or items of `column`."""
    for batch in batches:
        for start, end in pairwise(
            find_split_points(get_value_offsets(batch[column]), target_size)
        ):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches, chunk_size: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, converting only `chunk_size` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def rows_to_columns(rows: Iterable[tuple], chunk_size: int = 1024) -> Iterator[Columns]:
    """Transpose chunks of row tuples into the lists of columns that `map_batches` expects."""
    return (list(zip(*chunk)) for chunk in batched(rows, chunk_size))


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the non-null numeric columns `keys` so that no group is split.

    Yields each batch with its group offsets. The caller must bound the size of each group.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        pending = batch.slice(group_starts[-1])
        if len(group_starts) > 1:
            yield batch.slice(0, group_starts[-1]), group_starts
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured.

    Each batch is copied several times off-heap and again in Python, and neither process releases
    all of that memory. By default, a batch of texts is an entire input split or 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which `--py-files` already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, application_scratch_dir(spark))
    name = f"code-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{name}")
