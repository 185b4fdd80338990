"""Directory operations on any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. Paths are plain strings, not URL-encoded."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def count(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def measure(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under a directory."""
        if not self.exists(path):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        if not self.exists(path) and not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def try_move(self, source: str, target: str) -> bool:
        """Rename `source` to `target`. Return False if `source` is missing, `target` exists or the rename fails."""
        if not self.exists(source) or self.exists(target):
            return False
        self.make_folder(target.rpartition("/")[0])
        return self._fs.rename(self._path(source), self._path(target))

    def move(self, source: str, target: str) -> None:
        if not self.try_move(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Write to a hidden staging directory and rename it to `<root>/<name>`. Skip and return False if that exists."""
        if self.exists(f"{self.root}/{name}"):
            return False
        staging_dir = f"{self.root}/_open-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        self.move(staging_dir, f"{self.root}/{name}")
        return True
