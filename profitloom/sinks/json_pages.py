"""Paginated JSON output for dashboards, so a browser can fetch and parse one page at a time.

    index.json                        root index: `pages`, `rows`, `levels` and `entries`
    level-1/shelf=0/box=0/part-...    index node (if `levels` >= 1): `entries` for the level below
    level-0/shelf=0/box=0/part-...    data page: `page`, `first_position`, `columns` and `rows`

`entries` lists the next level's files in read order, relative to the root directory. Each list and
directory holds at most `fan_out` files, so a client reaches any page by reading one file per level.
The root index is written last and marks the dataset as complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from profitloom.filesystem import Folder
from profitloom.functions.columns import alias_expressions
from profitloom.functions.python_rows import create_local_dataframe
from profitloom.functions.text import literal
from profitloom.operators.prefix_sums import prefix_sums
from profitloom.sinks.scratch import materialize, materialize_observing

ROWS_PER_PAGE = 20_000
FAN_OUT = 1000

# Group pages into directories because Spark runs a listing task per directory once there are many.
PAGES_PER_GROUP = 100
ROOT_INDEX_FILE = "index.json"

_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -4) AS file"


class PagedDataset(NamedTuple):
    """Root index path and page count of a written dataset."""

    index: str
    pages: int


def write_json_pages(
    df: DataFrame, path: str, rows_per_page: int = ROWS_PER_PAGE, fan_out: int = FAN_OUT
) -> PagedDataset:
    """Write `df` as JSON pages, preserving row order.

    Page numbers and row positions are 1-based, and empty input produces one empty page. Pages are
    built within each partition and numbered with a prefix sum across partitions, so the rows stay
    distributed. Only the root index entries are collected to the driver.
    """
    if rows_per_page < 1 or fan_out < 2:
        raise ValueError("a page needs room for one row, and an index for two entries")
    spark = df.sparkSession
    pages_df, page_count, row_count = _build_numbered_pages(df, rows_per_page, fan_out)
    columns_expr = f"array({', '.join(map(literal, df.columns))}) AS columns"
    documents_df = pages_df.selectExpr("page", columns_expr, "* EXCEPT (page)")
    file_count = page_count
    level = 0
    while True:
        files_df = _write_level(documents_df, f"{path}/level-{level}", fan_out)
        if file_count <= fan_out:
            break
        documents_df = files_df.groupBy(*alias_expressions(page="shelf + 1")).agg(
            *alias_expressions(
                entries="sort_array(collect_list(struct(page, file))).file"
            )
        )
        file_count = -(-file_count // fan_out)
        level = level + 1
    entries = [file for _, file in sorted(files_df.select("page", "file").collect())]
    root_index = {
        "pages": page_count,
        "rows": row_count,
        "levels": level,
        "fan_out": fan_out,
    }
    Folder(spark, path).write_text(
        ROOT_INDEX_FILE, json.dumps(root_index | {"entries": entries})
    )
    return PagedDataset(f"{path}/{ROOT_INDEX_FILE}", page_count)


def read_json_pages(
    spark: SparkSession, index_path: str, schema: StructType
) -> DataFrame:
    """Read the rows reachable from a root index, adding their `page` and `position`."""
    path = index_path.removesuffix(f"/{ROOT_INDEX_FILE}")
    root_index = json.loads(Folder(spark, path).read_text(ROOT_INDEX_FILE))

    def read_indexed_files(
        files_df: DataFrame, level: int, document_schema: StructType | str
    ) -> DataFrame:
        reader = spark.read.schema(document_schema).option("recursiveFileLookup", True)
        documents_df = reader.json(f"{path}/level-{level}", mode="FAILFAST").selectExpr(
            "*", _FILE_PATH_EXPR
        )
        return documents_df.join(F.broadcast(files_df), "file", "left_semi")

    files_df = create_local_dataframe(spark, zip(root_index["entries"]), "file string")
    for level in range(root_index["levels"], 0, -1):
        files_df = read_indexed_files(
            files_df, level, "entries array<string>"
        ).selectExpr("explode(entries) file")
    page_schema = StructType.fromDDL("page bigint, first_position bigint").add(
        "rows", ArrayType(schema)
    )
    exploded_df = read_indexed_files(files_df, 0, page_schema).selectExpr(
        "*", "posexplode(rows) AS (pos, row)"
    )
    return exploded_df.selectExpr("first_position + pos AS position", "page", "row.*")


def _write_level(documents_df: DataFrame, path: str, fan_out: int) -> DataFrame:
    """Write one file per page and return the file listing with each file's `shelf` partition.

    `page` must be the first column.
    """
    partitioned_df = documents_df.selectExpr(
        "*",
        f"(page - 1) DIV {int(fan_out)} AS shelf",
        f"(page - 1) DIV {PAGES_PER_GROUP} AS box",
    )
    writer = partitioned_df.write.partitionBy("shelf", "box").option(
        "maxRecordsPerFile", 1
    )
    writer.json(path, ignoreNullFields=False)
    page_expr = (
        r"bigint(regexp_extract(substring_index(value, ',', 1), r'\d+', 0)) AS page"
    )
    return documents_df.sparkSession.read.text(path).selectExpr(
        "shelf", page_expr, _FILE_PATH_EXPR
    )


def _build_numbered_pages(
    df: DataFrame, rows_per_page: int, fan_out: int
) -> tuple[DataFrame, int, int]:
    """Return the pages (`page`, `first_position`, `rows`) with the total page and row counts."""
    pages_df, metrics = materialize_observing(
        _paginate_partitions(df, rows_per_page),
        pages="count(*)",
        rows="sum(size)",
        last="max(part)",
    )
    if not metrics.pages:
        return (
            df.sparkSession.sql("SELECT 1L page, 1L first_position, array() rows"),
            1,
            0,
        )
    if metrics.last:
        partition_counts_df = pages_df.groupBy("part").agg(
            *alias_expressions(pages_before="count(*)", rows_before="sum(size)")
        )
        offsets_df = prefix_sums(
            partition_counts_df, ["pages_before", "rows_before"], metrics.last, fan_out
        )
        pages_df = pages_df.join(materialize(offsets_df), "part")
    else:
        pages_df = pages_df.selectExpr("*", "0 AS pages_before", "0 AS rows_before")
    numbered_df = pages_df.selectExpr(
        "pages_before + place + 1 AS page",
        f"rows_before + place * {int(rows_per_page)} + 1 AS first_position",
        "rows",
    )
    return numbered_df, metrics.pages, metrics.rows


def _paginate_partitions(df: DataFrame, rows_per_page: int) -> DataFrame:
    """Split each partition into pages with Arrow, avoiding the shuffle `collect_list` requires."""

    def iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        remainder = []
        for batch in batches:
            buffer = pa.concat_arrays([*remainder, batch["row"]])
            split_at = len(buffer) - len(buffer) % rows_per_page
            yield from (
                buffer.slice(offset, rows_per_page)
                for offset in range(0, split_at, rows_per_page)
            )
            remainder = [buffer[split_at:]]
        yield from filter(len, remainder)

    def build_page_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page_index, page in enumerate(iter_pages(batches)):
            metadata_columns = (
                [TaskContext.get().partitionId()],
                [page_index],
                [len(page)],
            )
            rows_column = pa.ListArray.from_arrays([0, len(page)], page)
            yield pa.record_batch([*metadata_columns, rows_column], names=schema.names)

    schema = StructType.fromDDL("part bigint, place bigint, size bigint")
    schema.add("rows", ArrayType(df.schema))
    return df.selectExpr("struct(*) AS row").mapInArrow(build_page_batches, schema)
