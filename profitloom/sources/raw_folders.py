"""Read every file in a folder, on any file system that Spark supports.

Spark's file sources skip empty files and names that start with "_" or ".". However, users do save
reports under paths like `_may/a.csv`, and empty downloads must appear in audits, so the folder is
also listed through Hadoop. Batch reads expose hidden files under visible names through a dedicated
ViewFS mount table, and executors read them in place. A stream cannot change its mount table, so its
hidden files are staged: copied under a visible name, with a header line holding the original path
and modification time. Empty or unreadable files are staged with the header line only.

All readers return `path` (relative to the folder), `modified_at` and `content`.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from profitloom.filesystem import File, Folder
from profitloom.session import run_concurrently
from profitloom.sinks.scratch import scratch_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# These patterns behave identically in the Python and Spark regex engines.
_HIDDEN_PATH_PATTERN = r"(?<![^/])(?:[_.][^/]*|[^/]*\._COPYING_)(?![^/])"
_HIDDEN_FILE_PATTERN = rf"{_HIDDEN_PATH_PATTERN}(?!/)"
_CHECKSUM_FILE_PATTERN = r"(?:.*/)?\.[^/]*\.crc"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files recursively. Hidden files that cannot be opened have null content.

    File content is never copied or sent through the driver. Hidden folders are passed to Spark as
    explicit input paths, and hidden files are read through mount table links.
    """
    source = Folder(spark, folder)
    root_paths = {folder}
    files_to_mount = []
    files_to_stage = []
    for file in _list_skipped_files(spark, folder):
        if file.length and not re.search(_HIDDEN_FILE_PATTERN, file.path):
            root_paths.add(
                f"{folder}/{re.match(f'(?s).*{_HIDDEN_PATH_PATTERN}', file.path)[0]}"
            )
        else:
            (
                files_to_mount
                if file.length and source.can_open(file.path)
                else files_to_stage
            ).append(file)
    paths = sorted(map(unglobbed, root_paths))
    files_df = _filter_visible_files(
        spark,
        _configure_binary_reader(spark.read).load(paths),
        folder,
        _HIDDEN_FILE_PATTERN,
    )
    if files_to_mount:
        files_df = files_df.union(
            _read_via_mount_table(spark, source.uri(), files_to_mount)
        )
    if files_to_stage:
        _stage_files(spark, folder, files_to_stage, staging_dir := scratch_path(spark))
        files_df = files_df.union(
            _decode_staged_files(_configure_binary_reader(spark.read).load(staging_dir))
        )
    return files_df


def stream_visible_files(
    spark: SparkSession, reader: DataStreamReader, folder: str
) -> DataFrame:
    """Stream the files that Spark discovers natively. The folder need not exist yet."""
    return _filter_visible_files(
        spark,
        _configure_binary_reader(reader).load(to_glob_pattern(folder)),
        folder,
        _HIDDEN_PATH_PATTERN,
    )


def stream_staged_files(reader: DataStreamReader, staging_dir: str) -> DataFrame:
    """Stream the files staged by `stage_skipped_files`."""
    return _decode_staged_files(
        _configure_binary_reader(reader).load(to_glob_pattern(staging_dir))
    )


def stage_skipped_files(spark: SparkSession, folder: str, staging_dir: str) -> None:
    """Copy the files that a file stream skips into `staging_dir`, unless already staged."""
    _stage_files(spark, folder, _list_skipped_files(spark, folder), staging_dir)


def unglobbed(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def to_glob_pattern(path: str) -> str:
    """Convert `path` to a glob, as streams reject a plain path that is a file or does not exist."""
    parent, _, name = unglobbed(path).rpartition("/")
    return f"{parent}/{{{name}}}"


def _list_skipped_files(spark: SparkSession, folder: str) -> Iterator[File]:
    for file in Folder(spark, folder).files():
        is_skipped = not file.length or re.search(_HIDDEN_PATH_PATTERN, file.path)
        if is_skipped and not re.fullmatch(_CHECKSUM_FILE_PATTERN, file.path):
            yield file


def _read_via_mount_table(
    spark: SparkSession, folder_uri: str, files: list[File]
) -> DataFrame:
    """Read files by their hex-encoded paths through a ViewFS mount table set in the reader options.

    Hadoop caches mount tables by name, so the name is a hash of the links.
    """
    targets = {
        file.path.encode().hex(): f"{folder_uri}/{quote(file.path)}" for file in files
    }
    mount_table = (
        "t"
        + hashlib.sha256(json.dumps(targets, sort_keys=True).encode()).hexdigest()[:32]
    )
    link_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in targets.items()
    }
    files_df = _configure_binary_reader(spark.read).load(
        [f"viewfs://{mount_table}/{name}" for name in targets], **link_options
    )
    return files_df.selectExpr(
        "string(unhex(substring_index(path, '/', -1))) AS path",
        "modificationTime AS modified_at",
        "content",
    )


def _stage_files(
    spark: SparkSession, folder: str, files: Iterable[File], staging_dir: str
) -> None:
    source = Folder(spark, folder)
    target = Folder(spark, staging_dir)
    staged_names = {file.path for file in target.files()}
    copy_tasks = []
    for file in files:
        header = json.dumps(file._asdict()).encode("ascii")
        if (name := hashlib.sha256(header).hexdigest()) not in staged_names:
            copy_tasks.append(partial(target.copy_in, name, header, source, file.path))
    run_concurrently(spark, *copy_tasks)


def _configure_binary_reader[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader,
) -> Reader:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )


def _filter_visible_files(
    spark: SparkSession, files_df: DataFrame, folder: str, exclude_pattern: str
) -> DataFrame:
    prefix = f"{Folder(spark, folder).qualified()}/"
    non_empty_df = files_df.filter("length > 0").selectExpr(
        f"substr(path, {len(prefix) + 1}) AS path",
        "modificationTime AS modified_at",
        "content",
    )
    return non_empty_df.filter(f"path NOT RLIKE r'{exclude_pattern}'")


def _decode_staged_files(staged_df: DataFrame) -> DataFrame:
    header_sql = r"substring_index(string(content), '\n', 1)"
    parsed_df = staged_df.selectExpr(
        f"from_json({header_sql}, 'path string, modified_millis bigint') AS file",
        f"octet_length({header_sql}) AS head_length",
        "content",
    )
    return parsed_df.selectExpr(
        "file.path",
        "timestamp_millis(file.modified_millis) AS modified_at",
        "IF(length(content) > head_length, substr(content, head_length + 2), NULL) AS content",
    )
