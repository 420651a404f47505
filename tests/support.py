"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profitloom.plans.sql_checks import check_sql
from profitloom.sources.schemas import INPUT_SCHEMAS

DEFAULT_TIMESTAMP = dt.datetime(2026, 6, 1, tzinfo=dt.UTC)


def parse_iso_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))


class DataFolder:
    """A directory of Parquet input tables. Each `add` call writes a new part file."""

    def __init__(self, root: Path) -> None:
        self.root = root
        self.path = str(root)
        self._rows = dict.fromkeys(INPUT_SCHEMAS, 0)
        for name in INPUT_SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)
            self.add(name)

    def add(self, name: str, *rows: dict) -> DataFolder:
        """Append rows to a table.

        `seq` and `row_no` default to insertion order, ingestion metadata to fixed values,
        and all other columns to null.
        """
        defaults = {
            "fetched_at": DEFAULT_TIMESTAMP,
            "modified_at": DEFAULT_TIMESTAMP,
            "file_name": "export",
        }
        numbered_rows = [
            {**defaults, "seq": n, "row_no": n, **row}
            for n, row in enumerate(rows, self._rows[name] + 1)
        ]
        self._rows[name] += len(rows)
        table_dir = self.root / f"{name}.parquet"
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, arrow_schema(name)), part_file
        )
        return self


def stored_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0, value) for value in row if not isinstance(value, float | None)
        ]
        return [(type(value).__name__, value) for _, value in exact_values], repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def is_close(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, int | float):
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-7)
        return a == b

    actual = sort_rows(actual)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = sort_rows(
        tuple(
            float(v) if i in float_indices and v is not None else v
            for i, v in enumerate(row)
        )
        for row in expected
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return db.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: Path | str, name: str) -> list[dict]:
    return run_sql(data_dir, check_sql(name)).to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, name: str) -> None:
    """Assert that `df` has the same columns, types and rows as the named DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, check_sql(name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Inject a crash while writing `table`, leaving partial output, and assert the run fails."""

    def inject_crash(write: Callable) -> Callable:
        def failing_write(writer: DataFrameWriter, *args: str, **options: str) -> None:
            output_dir = Path(options.get("path", args[0]).removeprefix("file:"))
            if output_dir.parent.name != table:
                return write(writer, *args, **options)
            output_dir.mkdir(parents=True)
            # Simulate a partially written Parquet file.
            (output_dir / "part-00000.parquet").write_bytes(b"PAR1")
            raise SimulatedCrash(f"stopped in {table}")

        return failing_write

    patches = {
        name: inject_crash(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped in {table}"
        ):
            yield


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def json_pages(index_path: str) -> list[dict]:
    """Load and validate a dataset's pages, traversing the index breadth-first as a dashboard would."""

    def read_json(file: str) -> dict:
        return json.loads((Path(index_path).parent / file).read_bytes())

    documents = [root := read_json(Path(index_path).name)]
    for _ in range(root["levels"] + 1):
        assert all(
            len(document["entries"]) <= root["fan_out"] for document in documents
        )
        documents = [
            read_json(file) for document in documents for file in document["entries"]
        ]
    assert [page["page"] for page in documents] == list(range(1, root["pages"] + 1))
    assert sum(len(page["rows"]) for page in documents) == root["rows"]
    return documents


def read_json_rows(index_path: str) -> list[dict]:
    return [row for page in json_pages(index_path) for row in page["rows"]]
