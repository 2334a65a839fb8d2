"""Lightweight metadata operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system inferred from ``location``. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _resolve(self, name: str):
        return self._new_path(self.path(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on ``discard`` or at application exit.

    These are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/anaquel-tmp-{uuid.uuid4().hex}")
        self._root = self._new_path(self.location)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
