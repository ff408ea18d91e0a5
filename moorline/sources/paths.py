"""Paths on any file system that Spark can access, for path operations and small metadata files only."""

from __future__ import annotations

import json
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike | SharedPath):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self.spark, f"{self._text.rstrip('/')}/{name}")
        child._fs = self._fs
        return child

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes, or 0 for a directory."""
        return 0 if self.is_folder() else self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_note(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, metadata: dict) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_path = SharedPath(self.spark, f"{self}.{uuid4().hex}.draft")
        temp_path._fs = self._fs
        temp_path.jot(metadata)
        temp_path.move_to(self)

    def jot(self, metadata: dict) -> None:
        """Write a small JSON file in place. This is not atomic, so readers may see a partial write."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def move_to(self, destination: SharedPath) -> None:
        """Rename this file or directory. The destination must not exist, but its parent directory must."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")


class ScratchPath(SharedPath):
    """A temporary directory. Its name is randomly generated, making it the only path type safe to delete."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self._fs = parent._fs

    def remove(self) -> None:
        self._fs.delete(self._path, True)
