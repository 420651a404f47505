"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CANNOT_OPEN = (
    "FileNotFoundException",
    "AccessControlException",
    "AccessDeniedException",
)


class File(NamedTuple):
    """File metadata, with `path` relative to the listed folder."""

    path: str
    length: int
    modified_millis: int


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._as_path(self._path, name))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(
            self._as_path(self._path, name)
        ).getLength()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file inside the folder."""
        with closing(self._files.create(self._as_path(self._path, name))) as file:
            file.write(content)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._as_path(self._path, name))) as file:
            return file.readAllBytes().decode()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def files(self) -> Iterator[File]:
        """Recursively yield all files, including hidden and empty ones, if the folder exists."""
        pending_dirs = [""] if self.exists() else []
        while pending_dirs:
            prefix = pending_dirs.pop()
            statuses = self._files.listStatus(self._as_path(self._path, f"./{prefix}"))
            getters = "getPath", "isDirectory", "getLen", "getModificationTime"
            for path, is_dir, length, modified in zip(
                *_fields(self._jvm, statuses, getters)
            ):
                path = prefix + path.rpartition("/")[2]
                if is_dir == "true":
                    pending_dirs.append(f"{path}/")
                else:
                    yield File(path, int(length), int(modified))

    def copy_in(self, name: str, header: bytes, source: Folder, path: str) -> None:
        """Write `header`, a newline and the source file to a temporary file, then rename it.

        If the source file is missing or access is denied, only `header` is written.
        """
        temp_path = self._as_path(self._path, f".{name}")
        with closing(self._files.create(temp_path)) as output_stream:
            output_stream.write(header)
            if input_stream := source._open_if_possible(path):
                with closing(input_stream):
                    output_stream.write(b"\n")
                    input_stream.transferTo(output_stream)
        if not self._files.rename(temp_path, self._as_path(self._path, name)):
            raise OSError(f"cannot create {name} in {self.qualified()}")

    def can_open(self, path: str) -> bool:
        """Return whether a file in the folder exists and is readable."""
        if file := self._open_if_possible(path):
            file.close()
        return file is not None

    def resolved(self) -> str:
        """Return the path on the underlying file system, resolving any mount table."""
        ancestor = self._files.makeQualified(self._path)
        suffix = ""
        while not self._files.exists(ancestor):
            ancestor, suffix = ancestor.getParent(), f"/{ancestor.getName()}{suffix}"
        return self._files.resolvePath(ancestor).toString().rstrip("/") + suffix

    def qualified(self) -> str:
        """Return the path with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a URI, with special characters escaped."""
        return self._files.makeQualified(self._path).toUri().toString()

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and delete it on application exit."""
        self._create()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator[None]:
        """Create the folder, which must not exist, and delete it on context exit."""
        self._create()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def _create(self) -> None:
        if self.exists():
            raise FileExistsError(self.qualified())
        self._files.mkdirs(self._path)

    def _open_if_possible(self, path: str) -> JavaObject | None:
        try:
            return self._files.open(self._as_path(self._path, f"./{path}"))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _CANNOT_OPEN:
                return None
            raise


def _fields(
    jvm: JVMView, statuses: JavaObject, getters: tuple[str, ...]
) -> Iterator[list[str]]:
    """Yield each field of all file statuses as strings, avoiding slow per-file Py4J calls."""
    scala_seq = getattr(jvm, "scala.Predef").genericWrapArray(statuses)
    collection = getattr(
        jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJavaCollection(scala_seq)
    join = getattr(jvm, "org.apache.hadoop.util.StringUtils").join
    for getter in getters if len(statuses) else ():
        values = getattr(jvm, "java.util.ArrayList")(collection)
        values.replaceAll(_create_method_reference(jvm, getter))
        yield join("\0", values).split("\0")


@cache
def _create_method_reference(jvm: JVMView, getter: str) -> JavaObject:
    """Build the equivalent of the Java method reference `FileStatus::getter`."""
    invoke = jvm.java.lang.invoke
    load_class = jvm.java.lang.Class.forName
    method = load_class("org.apache.hadoop.fs.FileStatus").getMethod(getter, None)
    handle = invoke.MethodHandles.publicLookup().unreflect(method)
    operator_class = load_class("java.util.function.UnaryOperator")
    return invoke.MethodHandleProxies.asInterfaceInstance(operator_class, handle)
