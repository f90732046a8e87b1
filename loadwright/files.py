"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

from loadwright.errors import LoadError

VERSION_PREFIX = "version="


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this directory that match `pattern`, sorted by path."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            Location(self.spark, path)
            for path in sorted(m.getPath().toString() for m in matches)
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if `target` already exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise LoadError(
                f"could not publish {target}: is another run writing to the same place?"
            )

    def latest_version(self) -> Location | None:
        """Return the highest-numbered `version=N` subdirectory, if any."""
        versions = self.glob(f"{VERSION_PREFIX}*")
        return versions[-1] if versions else None

    def next_version(self) -> Location:
        latest = self.latest_version()
        version_number = (
            int(latest.name.removeprefix(VERSION_PREFIX)) + 1 if latest else 1
        )
        return self / f"{VERSION_PREFIX}{version_number:08d}"

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging directory and commit it to this path with a single rename if the block succeeds.

        Its name starts with an underscore, so Spark readers ignore partial output from a killed run.
        """
        staging_dir = ManagedDirectory(
            Location(self.spark, self.path.rpartition("/")[0] or "."), "_draft"
        )
        try:
            yield staging_dir
            staging_dir.move_to(self)
        except BaseException:
            staging_dir.discard()
            raise


class ManagedDirectory(Location):
    """A uniquely named directory owned by the current run. No other paths are ever deleted."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
