"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute path or fully qualified URI."""
    if path.startswith("/") or urlsplit(path).scheme:
        return path.rstrip("/")
    return Folder(spark, path).qualified()


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(temp_path, self._child(name)):
            return True
        self._fs.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"Could not create {name} in {self._path}")
        return False

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A directory with a unique random name. The library can delete only these directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the Spark application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
