"""Hadoop FileSystem directory operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._folder).toString()

    def make_temporary(self) -> None:
        """Create the directory and mark it for deletion on process exit. Do nothing if it already exists."""
        if not self._files.exists(self._folder):
            self._files.mkdirs(self._folder)
            self._files.deleteOnExit(self._folder)

    @contextmanager
    def passing_subfolder(self) -> Iterator[str]:
        """Yield a randomly named temporary subdirectory and delete it when the context exits."""
        temp_dir = self._path(self._folder, f"passing-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory, failing if the file already exists."""
        self._files.create(self._path(self._folder, name), False).close()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob relative to this directory, whose path may also contain wildcards."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path(self._folder, pattern)) or []
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )
