"""Directories and small control files on any file system that Spark is configured for.

This module never overwrites files and only deletes directories it created in the current run.
Writes are published atomically: data is staged under a temporary name and then renamed, so readers
never see partial output.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. ``str()`` returns it in the form Spark's readers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self._text)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path.getFileSystem(hadoop_conf)
        # Paths generated by ``new_child``, shared by all locations derived from this one.
        self._own: set[str] = set()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._text = f"{self._text}/{name.strip('/')}"
        child._path = self._path_class(child._text)
        return child

    def new_child(self, prefix: str = "") -> Location:
        """Return a unique path in this directory."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        self._own.add(str(child))
        return child

    def delete_if_own(self) -> bool:
        """Delete this directory if it came from ``new_child`` in this run; return True if deleted."""
        return str(self) in self._own and self._system.delete(self._path, True)

    def absolute(self) -> str:
        """Return the fully qualified path, with its scheme, independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(f"{target} was written by someone else")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        if str(self) in self._own:
            self._own.add(str(target))


class Journal:
    """An append-only log of JSON records versioned from 1. The latest holds the current state."""

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Exponential search avoids a directory listing."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return low

    def read(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def write(self, version: int, record: dict) -> None:
        staging_file = self.folder.new_child("_draft-")
        staging_file.write_text(json.dumps(record))
        staging_file.publish_as(self._file(version))

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
