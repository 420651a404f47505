"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from profitloom.filesystem import Folder
from profitloom.functions.columns import alias_expressions

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured unless running locally."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="profitloom-"))
    return sc.getCheckpointDir()


@cache
def _session_scratch_dir(spark: SparkSession, shared: str) -> str:
    path = f"{shared.rstrip('/')}/profitloom-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def application_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted on exit."""
    return _session_scratch_dir(spark, get_shared_dir(spark))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the application or `short_lived_scratch` block exits."""
    return f"{_scoped_scratch_dir.get() or application_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so repeated work does not accumulate them."""
    path = scratch_path(spark)
    token = _scoped_scratch_dir.set(path)
    try:
        with Folder(spark, path).created_for_now():
            yield
    finally:
        _scoped_scratch_dir.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise shuffle files accumulate across steps until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant whose tables are deleted on exit. Other tables are kept."""
    temp_dir = scratch_path(spark)
    with Folder(spark, temp_dir).created_for_now():
        yield lambda rows: _materialize_at(
            f"{temp_dir}/{uuid.uuid4().hex}", rows, spark
        )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, in the `spark` session if given.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream steps
    benefit from column pruning, and Spark plans joins using the table's actual size.
    `options` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    return _materialize_at(scratch_path(spark), rows, spark, **options)


def _materialize_at(
    path: str, rows: DataFrame, spark: SparkSession, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and also return the SQL aggregates observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *alias_expressions(**aggregates))
    )
    return materialized_df, Row(**observation.get)
