"""Path utilities for any file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    path: str
    modified_millis: int
    size_bytes: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark scans skip this entry because of its name."""
        return self.name.startswith(("_", "."))


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this directory."""
        return self._relative_paths(self._matches(pattern), pattern)

    def sizes(self, pattern: str) -> dict[str, int]:
        """Like :meth:`glob`, but map each path to its size in bytes."""
        statuses = self._matches(pattern)
        sizes = map(int, self._from_each(statuses, "getLen"))
        return dict(zip(self._relative_paths(statuses, pattern), sizes, strict=True))

    def _matches(self, pattern: str) -> JavaArray | None:
        return self._system.globStatus(
            self._path_type(f"{literal_pattern(self.path)}/{pattern}")
        )

    def _relative_paths(self, statuses: JavaArray | None, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in self._from_each(statuses, "getPath")
        ]

    def children(self) -> list[FileEntry]:
        """List this directory's immediate children, or return an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else None
        getters = ("getPath", "getModificationTime", "getLen", "isDirectory")
        entries = zip(
            *(self._from_each(statuses, getter) for getter in getters), strict=True
        )
        return [
            FileEntry(path, int(millis), int(size), is_dir.lower() == "true")
            for path, millis, size, is_dir in entries
        ]

    def _from_each(self, statuses: JavaArray | None, getter: str) -> list[str]:
        """Return one field of every status, fetched as a single string to avoid a slow Py4J call per entry."""
        if not statuses:
            return []
        iterator_utils, transformer_utils, string_utils = (
            getattr(self.spark._jvm, f"org.apache.commons.{name}")
            for name in (
                "collections4.IteratorUtils",
                "collections4.TransformerUtils",
                "lang3.StringUtils",
            )
        )
        transformer = transformer_utils.invokerTransformer(getter)
        values = iterator_utils.transformedIterator(
            iterator_utils.arrayIterator(statuses), transformer
        )
        try:
            return string_utils.join(values, "\0").split("\0")
        except Py4JJavaError:
            # Some file systems, such as mount tables, return statuses of a non-public class.
            return [str(getattr(status, getter)()) for status in statuses]

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in this run."""
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Return this file's JSON value, initializing it from ``default_factory()`` if the file is missing."""
        if not self.exists():
            temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
            temp_file.write(json.dumps(default_factory()).encode())
            temp_file.move_to(self)
        return json.loads(self.read())

    def read(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()
