"""List, read and write files directly from tasks, on storage shared by all executors.

Python tasks have no Hadoop client and use Arrow's file systems. A folder on a mount table such as
`viewfs://` is therefore first resolved to its underlying file system.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.filesystem import Folder
from profitloom.functions.python_rows import expand_rows
from profitloom.llm.tasks import ship_library

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_empty_output_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output folder, raising if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.resolved()


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `address` once it is complete.

    A retried task overwrites the output of its previous attempt. A failed attempt leaves at most
    a hidden `.partial` file.
    """
    fs, path = resolve_filesystem(address)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(address)
    return fs.open_input_file(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning each file's relative `path` and full URI (`address`).

    Subfolders are listed in parallel by tasks. A missing folder returns no rows.
    """
    ship_library(spark)
    root_df = spark.range(0, 1, 1, 1).select(
        F.lit(Folder(spark, folder).resolved()).alias("top")
    )
    subfolders = expand_rows(
        root_df, [], ["top"], _list_subfolders, "top string, branch string"
    )
    subfolders = subfolders.repartition(spark.sparkContext.defaultParallelism)
    return expand_rows(
        subfolders, [], ["top", "branch"], _files, "path string, address string"
    )


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI."""
    scheme, _, path = address.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{path.lstrip('/')}"
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


def _list_subfolders(top: str) -> Iterator[tuple[str, str]]:
    """Yield `(top, subfolder)` pairs, including "" for the files directly under `top`."""
    fs, root = resolve_filesystem(top)
    yield top, ""
    for entry in fs.get_file_info(FileSelector(root, allow_not_found=True)):
        if entry.type == FileType.Directory:
            yield top, f"/{entry.base_name}"


def _files(top: str, branch: str) -> Iterator[tuple[str, str]]:
    fs, root = resolve_filesystem(top)
    selector = FileSelector(root + branch, allow_not_found=True, recursive=bool(branch))
    for entry in fs.get_file_info(selector):
        if entry.type == FileType.File:
            path = entry.path[len(root) + 1 :]
            yield path, f"{top}/{path}"
