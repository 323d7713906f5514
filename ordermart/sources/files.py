"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark is configured for. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._at("").getFileSystem(self._settings)
        self._own: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `*/*.parquet`."""
        escaped_root = re.sub(r"([*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._system.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file, raising `FileExistsError` if the target already exists."""
        target = self._at(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def copy(self, name: str, dest: Folder) -> None:
        """Copy a small subdirectory to the same relative path under `dest`."""
        self._hadoop.FileUtil.copy(
            self._system,
            self._at(name),
            dest._system,
            dest._at(name),
            False,
            self._settings,
        )

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subdirectory name and track it for cleanup by `remove_own`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own(self, keep: Iterable[str] = ()) -> None:
        """Delete the subdirectories this instance allocated with `new_subfolder`, except those in `keep`."""
        for name in self._own.difference(keep):
            self._system.delete(self._at(name), True)
            self._own.remove(name)
