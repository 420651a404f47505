"""Locate inputs in the data directory and read them as batch or streaming DataFrames.

Every input can be a Parquet file or directory named `<name>.parquet`. Four can instead be
supplied in their raw format:

    ad_report_files/...                 marketplace ad reports
    workbook_files/{costs,expenses}/    spreadsheet exports
    api_pages/<endpoint>/<seq>.json     API responses
    cost_overrides.csv                  manual cost overrides, with headers sku and gia_von

The cost overrides are optional.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StructType

from profitloom.filesystem import Folder
from profitloom.sources import raw_folders
from profitloom.sources.raw_folders import to_glob_pattern, unglobbed
from profitloom.sources.schemas import INPUT_SCHEMAS

RAW_FOLDERS = ("api_pages", "workbook_files", "ad_report_files")


class InputSchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    if name == "cost_overrides" and not has_input(spark, data_dir, name):
        return create_empty_input(spark, name)
    path = resolve_input_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(unglobbed(path))
    if path.endswith(".csv"):
        return _read_cost_list(spark, path)
    return _to_input_schema(raw_folders.read_files(spark, path), name)


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, resolve_input_path(spark, data_dir, name)).exists()


def get_input_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a Parquet input's files in bytes."""
    return Folder(spark, data_dir).bytes_in(f"{name}.parquet")


def get_input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash an input's file metadata to detect changes without opening the files."""
    digest = hashlib.sha256()
    for file in sorted(
        Folder(spark, resolve_input_path(spark, data_dir, name)).files()
    ):
        digest.update(repr(file).encode())
    return digest.hexdigest()


def create_empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the input's declared schema."""
    return spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input as a stream. Only files added under a new name are picked up."""
    reader = _create_stream_reader(spark, files_per_batch).schema(INPUT_SCHEMAS[name])
    return reader.parquet(to_glob_pattern(f"{data_dir}/{name}.parquet"))


class LandingStream:
    """A streaming source for an input that can arrive as raw files. The input need not exist yet.

    Spark's file source skips hidden and empty files. `sweep` copies any new ones into the
    `staging` directory, which the stream also reads.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, staging: str
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.staging = staging
        self._is_raw = not Folder(spark, f"{data_dir}/{name}.parquet").exists()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        def create_reader() -> DataStreamReader:
            return _create_stream_reader(self.spark, files_per_batch).option(
                "ignoreMissingFiles", True
            )

        staged_df = _to_input_schema(
            raw_folders.stream_staged_files(create_reader(), self.staging), self.name
        )
        if self._is_raw:
            visible_df = raw_folders.stream_visible_files(
                self.spark, create_reader(), self._folder()
            )
            return _to_input_schema(visible_df, self.name).union(staged_df)
        parquet_df = stream_input(self.spark, self.data_dir, self.name, files_per_batch)
        return parquet_df.unionByName(staged_df, allowMissingColumns=True)

    def sweep(self) -> None:
        if self._is_raw:
            raw_folders.stage_skipped_files(self.spark, self._folder(), self.staging)

    def _folder(self) -> str:
        return f"{self.data_dir}/{self.name}"


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input, preferring Parquet over the raw format if both exist."""
    parquet_path = f"{data_dir}/{name}.parquet"
    if (
        name not in (*RAW_FOLDERS, "cost_overrides")
        or Folder(spark, parquet_path).exists()
    ):
        return parquet_path
    raw_path = f"{data_dir}/{name}" if name in RAW_FOLDERS else f"{data_dir}/{name}.csv"
    return raw_path if Folder(spark, raw_path).exists() else parquet_path


def check_input(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate that a stored input has every declared column, with the declared type.

    Spark reads a missing column as nulls, which would silently turn into zero revenue or cost.
    """
    path = resolve_input_path(spark, data_dir, name)
    if path.endswith(RAW_FOLDERS):
        return
    expected_schema = read_input(spark, data_dir, name).schema
    if path.endswith(".parquet") and has_input(spark, data_dir, name):
        if mismatches := _find_schema_mismatches(
            name, expected_schema, spark.read.parquet(unglobbed(path)).schema
        ):
            raise InputSchemaError("; ".join(mismatches))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to spread out expensive rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _find_schema_mismatches(
    field_path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{field_path} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                f"{field_path}.{field.name}",
                field.dataType,
                actual_types.get(field.name),
            )
        ]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(
            field_path, expected.elementType, actual.elementType
        )
    if expected != actual:
        return [
            f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"
        ]
    return []


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files a week older than the newest, which would drop copied backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_input_schema(files_df: DataFrame, name: str) -> DataFrame:
    """Map raw files to the input's schema.

    API pages keep their `path`, and `seq` is null if the file name is not a sequence number.
    """
    if name != "api_pages":
        return files_df
    return files_df.selectExpr(
        r"try_cast(regexp_extract(path, r'^[^/]+/(\d+)\.json\z') AS bigint) AS seq",
        "modified_at AS fetched_at",
        "regexp_extract(path, '^([^/]+)/') AS endpoint",
        "make_valid_utf8(string(content)) AS body",
        "path",
    )


def _read_cost_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the cost overrides CSV, adding a `row_no` that preserves line order across splits."""
    costs_df = spark.read.csv(unglobbed(path), header=True, escape='"').selectExpr(
        "sku",
        "gia_von AS unit_cost",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
    )
    row_number_in_split = (
        "row_number() OVER (PARTITION BY split_start ORDER BY read_order)"
    )
    return costs_df.selectExpr(
        f"split_start + {row_number_in_split} AS row_no", "sku", "unit_cost"
    )
