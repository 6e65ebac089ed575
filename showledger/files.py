"""Utilities for paths and small state files on any file system configured in Spark."""

from __future__ import annotations

import json
import os
import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def without_globs(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """List sorted child names, skipping hidden ones as Spark does. Return [] if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._hadoop_path) or ())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def publish_as(self, target: Location) -> None:
        """Rename a fully written file or directory to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another run writing there?"
            )

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on `discard()` or when the Spark application ends.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)


class Journal:
    """An append-only log stored as numbered JSON files. Entries are written atomically and are immutable."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._length = folder.count("[0-9]*.json")

    def __len__(self) -> int:
        return self._length

    def latest(self) -> dict | None:
        return (
            json.loads(self._entry(self._length).read_text()) if self._length else None
        )

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [
            json.loads(self._entry(seq_num).read_text())
            for seq_num in range(1, self._length + 1)
        ]

    def append(self, entry: dict) -> None:
        """Append an entry. Fails if another writer has appended one since this journal was opened."""
        temp_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(entry))
        temp_file.publish_as(self._entry(self._length + 1))
        self._length += 1

    def _entry(self, seq_num: int) -> Location:
        return self._folder / f"{seq_num:08d}.json"
