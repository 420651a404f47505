"""Helpers for running file streams with a `foreachBatch` handler."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.python_rows import create_local_dataframe
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize, short_lived_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size for a file stream.

    Attributes:
        every: Processing-time interval, such as "5 minutes", for a long-running stream. If unset,
            the job processes the available files and returns.
        files_per_batch: Maximum number of new files per micro-batch from each input.
    """

    every: str | None = None
    files_per_batch: int | None = None


class StagedSource(Protocol):
    """A source whose new files must be staged before a stream can read them."""

    def sweep(self) -> None: ...


AVAILABLE_NOW = TriggerConfig()
STAGING_INTERVAL_SECONDS = 60


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    out: Output,
    name: str,
    trigger_config: TriggerConfig,
    *,
    landings: Sequence[StagedSource] = (),
) -> None:
    """Call `on_batch` with each micro-batch and its ID. Aggregations emit only changed rows.

    An incomplete batch is retried on the next start with the same ID and rows. New files in the
    `landings` sources are staged at startup and then every minute.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(out.spark):
            on_batch(batch, batch_id)

    def stage_new_files() -> None:
        for source in landings:
            source.sweep()

    stage_new_files()
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", out.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        while not query.awaitTermination(STAGING_INTERVAL_SECONDS):
            stage_new_files()
    finally:
        query.stop()


def rebuild_if_stale(
    out: Output, name: str, fingerprint: object, rebuild: Callable[[], object]
) -> None:
    """Call `rebuild` unless stream `name` last started with the same `fingerprint`.

    The fingerprint covers settings and inputs. A stream reprocesses only what new rows affect, so
    it would otherwise miss changes to them. The fingerprint is stored with the checkpoint, so
    resetting the stream also triggers a rebuild. It is cleared before rebuilding, so a partial
    rebuild is never mistaken for the previous state.
    """
    fingerprint_table = out.table(f"checkpoints/{name}/basis")

    def save_fingerprint(text: str) -> None:
        fingerprint_table.replace(
            create_local_dataframe(out.spark, [[text]], "basis string")
        )

    if fingerprint_table.exists():
        if fingerprint_table.read().first().basis == repr(fingerprint):
            return
        save_fingerprint("")
    with short_lived_scratch(out.spark):
        rebuild()
    save_fingerprint(repr(fingerprint))


def multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Combine streams into one so that they share a checkpoint and never write concurrently."""
    wrapped = (
        stream.selectExpr(f"struct(*) AS from_{n}") for n, stream in enumerate(streams)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def demultiplex_batch(batch: DataFrame, spark: SparkSession) -> list[DataFrame]:
    """Split a multiplexed batch into one DataFrame per source stream."""
    rows = materialize(batch, spark)
    return [
        rows.filter(f"{name} IS NOT NULL").select(f"{name}.*") for name in rows.columns
    ]
