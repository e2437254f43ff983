"""File utilities for any filesystem accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._storage = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._storage.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> OwnedFile:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._storage.exists(target) or not self._storage.rename(temp_path, target):
            raise FileExistsError(self / name)
        return OwnedFile(self._storage, target)

    def create_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        return OwnedFolder(self, f"{prefix}-{uuid4().hex}")

    def _matches(self, pattern: str):
        return self._storage.globStatus(self._hadoop_path(self / pattern)) or []


class OwnedFile:
    """A file created by the current run, and therefore safe for it to delete."""

    def __init__(self, fs, path):
        self._storage, self._path = fs, path

    def remove(self) -> None:
        self._storage.delete(self._path, False)


class OwnedFolder:
    """A folder created by the current run. The library never deletes any other folder."""

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self.path = parent / name
        self._storage = parent._storage
        self._root = parent._hadoop_path(self.path)
        if self._storage.exists(self._root):
            raise FileExistsError(self.path)
        self._storage.mkdirs(self._root)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def remove(self) -> None:
        self._storage.cancelDeleteOnExit(self._root)
        self._storage.delete(self._root, True)

    def remove_part(self, name: str) -> None:
        """Delete a subfolder written by the current run."""
        self._storage.delete(self._root.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._root)
