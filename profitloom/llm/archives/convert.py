"""Convert a folder of ARC files to WARC, and read WARC files into a DataFrame.

Each archive is streamed by one task. Payloads are never shuffled: a first pass indexes the records
with their digests, Spark identifies duplicates, and a second pass writes the output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.archives import warc
from profitloom.llm.archives.arc import CorruptSegment, read_arc
from profitloom.llm.archives.streams import digest, open_archive, split_http_response
from profitloom.llm.files import create_file, list_files, resolve_empty_output_folder
from profitloom.llm.frames import get_shuffle_partitions
from profitloom.llm.tasks import Batches, rows_to_columns, map_batches, iter_rows
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.sinks.scratch import materialize

_RECORD_SCHEMA = """archive string, number long, record_id string, record_type string, url string,
    captured_at string, http_head string, payload_bytes long, payload_digest string"""


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    *,
    revisit_from_bytes: int | None = 0,
    precedence: str = "captured_at",
) -> DataFrame:
    """Write `<name>.warc.gz` for each `.arc` or `.arc.gz` file and return any parse errors.

    Responses with payloads of at least `revisit_from_bytes` are deduplicated by payload across all
    archives; `None` disables deduplication. The first by the SQL ordering `precedence` remains a
    response and its duplicates become revisit records. The ordering can use the columns of
    `read_warc_records`, with ties broken by archive and record number. `warc_folder` must be new
    or empty.

    Empty payloads are treated like any other, and large ones are converted in full. Truncated
    records are converted and flagged. Unparseable bytes are skipped and reported as rows of
    `archive`, `number` and `problem`. If there are no archives, no files are written.
    """
    warc_folder = resolve_empty_output_folder(spark, warc_folder)
    archives = materialize(_list_archives(spark, arc_folder, "arc"))
    index = materialize(
        _flat_map_archives(archives, _index_arc, f"{_RECORD_SCHEMA}, problem string")
    )

    responses = index.filter("record_type = 'response' AND problem IS NULL")
    responses = responses.filter(F.col("payload_bytes") >= F.lit(revisit_from_bytes))
    deduplicated = first_per_key(
        responses, ["payload_digest"], f"{precedence}, archive, number"
    )
    originals = deduplicated.select(
        "payload_digest", F.array(*warc.RevisitTarget._fields).alias("original")
    )
    revisits = join_dimension(responses, originals, "payload_digest").filter(
        "record_id != original[0]"
    )

    plan = archives.unionByName(revisits.select("archive", "number", "original"), True)
    plan = plan.repartition(get_shuffle_partitions(spark), "archive")
    write = partial(_write_warcs, warc_folder)
    map_batches(
        plan.sortWithinPartitions("archive", "number"), write, "archive string"
    ).count()
    return index.filter("problem IS NOT NULL").select("archive", "number", "problem")


def read_warc_records(
    spark: SparkSession, folder: str, *, payloads: bool = False
) -> DataFrame:
    """Read `.warc` and `.warc.gz` files as one row per record, failing on corrupt input.

    `payload_bytes` is the size of the payload stored in the record; `payload` is populated only if
    `payloads` is set. Revisit records store no payload: their `payload_digest` comes from the
    header, and `refers_to` holds the original's `record_id`.
    """

    def read_records(archive: str, address: str) -> Iterator[tuple]:
        with open_archive(address) as stream:
            for record_number, (fields, block) in enumerate(warc.read_warc(stream)):
                http_headers, payload = split_http_response(block)
                declared_digest = fields.get("warc-payload-digest", "").removeprefix(
                    "sha1:"
                )
                yield (
                    archive,
                    record_number,
                    *(
                        fields.get(f"warc-{n}")
                        for n in ("record-id", "type", "target-uri", "date")
                    ),
                    http_headers.decode("latin-1"),
                    len(payload),
                    (
                        declared_digest
                        if fields.get("warc-type") == "revisit"
                        else digest(payload)
                    ),
                    fields.get("warc-refers-to"),
                    payload if payloads else None,
                )

    schema = f"{_RECORD_SCHEMA}, refers_to string, payload binary"
    return _flat_map_archives(
        _list_archives(spark, folder, "warc"), read_records, schema
    )


def _list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    files = list_files(spark, folder).filter(
        F.col("path").rlike(rf"\.{extension}(\.gz)?\z")
    )
    return files.selectExpr("path AS archive", "address")


def _flat_map_archives(
    archives: DataFrame, read: Callable[[str, str], Iterator[tuple]], schema: str
) -> DataFrame:
    repartitioned = archives.repartition(get_shuffle_partitions(archives.sparkSession))
    return map_batches(
        repartitioned,
        lambda batches: rows_to_columns(
            (row for file in iter_rows(batches) for row in read(*file)), 256
        ),
        schema,
    )


def _index_arc(archive: str, address: str) -> Iterator[tuple]:
    with open_archive(address) as stream:
        for record_number, record in enumerate(read_arc(stream)):
            if isinstance(record, CorruptSegment):
                yield archive, record_number, *[None] * 7, record.problem
                continue
            http_headers, payload = split_http_response(record.content)
            yield (
                archive,
                record_number,
                warc.record_id(
                    archive, record_number, record, payload_digest := digest(payload)
                ),
                warc.record_type(record),
                record.url,
                record.captured_at,
                http_headers.decode("latin-1"),
                len(payload),
                payload_digest,
                "shorter than its declared length" if record.truncated else None,
            )


def _write_warcs(folder: str, batches: Batches) -> Iterator[list]:
    """Write one WARC file per archive, replacing duplicates with revisit records.

    Expects each archive's row first, followed by its revisit rows sorted by record number.
    """
    for archive, rows in groupby(iter_rows(batches), itemgetter(0)):
        address = next(rows)[1]
        revisits = (
            (number, warc.RevisitTarget(*original)) for _, _, number, original in rows
        )
        next_revisit_number, original = next(revisits, (None, None))
        with open_archive(address) as stream, create_file(
            f"{folder}/{archive}.warc.gz"
        ) as file:
            for record_number, record in enumerate(read_arc(stream)):
                if record_number == next_revisit_number:
                    file.write(warc.to_warc(archive, record_number, record, original))
                    next_revisit_number, original = next(revisits, (None, None))
                elif not isinstance(record, CorruptSegment):
                    file.write(warc.to_warc(archive, record_number, record, None))
        yield [[archive]]
