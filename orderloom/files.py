"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
import time
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is valid from any working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def modified_at(self, folder: str) -> dict[str, float]:
        """Map each entry name in a folder to its modification time in seconds since the epoch."""
        statuses = self._fs.listStatus(self._path(folder))
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def touch(self, path: str) -> None:
        self._fs.setTimes(self._path(path), time.time_ns() // 10**6, -1)

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file; fail if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))


def uri_to_path(uri: str) -> str:
    """Convert a URL-encoded file URI, as Spark reports it in ``_metadata`` and ``inputFiles``, to a path."""
    return unquote(uri).replace(":///", ":/", 1)


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to a URI that Arrow file systems accept."""
    return quote(path, safe=":/@").replace("s3a://", "s3://", 1)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
