"""Small-file operations on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def format_partition_folder(column: str, value: str) -> str:
    """Return ``column=value``, percent-encoding the value so the result is a single path component."""
    return f"{column}={quote(value, safe='')}"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI. Unlike ``Location``, this works on executors."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Location:
    """A Hadoop path, with its file system resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def modified_at(self) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._path).getModificationTime() / 1000, UTC
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def folders(self) -> list[str]:
        """Return the names of immediate subfolders, or an empty list if the path does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def folders_holding(self, name: str) -> list[str]:
        """Return the names of immediate subfolders that contain an entry called ``name``."""
        return [
            entry.getPath().getParent().getName()
            for entry in self._files.globStatus((self / f"*/{name}")._path)
        ]

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the names of direct children matching the regex ``pattern``, avoiding a JVM call per entry."""
        if not self.exists():
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        return re.findall(
            f"/({pattern})[,}}]", apache.commons.lang3.ArrayUtils.toString(paths)
        )

    def count(self, pattern: str) -> int:
        """Count the direct children whose names match the glob ``pattern``."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._files.listStatus(self._path, glob_filter))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        with self._creating() as stream:
            stream.write(text.encode())

    def concatenate(self, parts: Iterable["Location"]) -> None:
        """Stream ``parts`` into this file through a small buffer, with the same guarantees as :meth:`write_text`."""
        with self._creating() as stream:
            for part in parts:
                with closing(part._files.open(part._path)) as source:
                    source.transferTo(stream)

    @contextmanager
    def _creating(self) -> Iterator[JavaObject]:
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            yield stream
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)
