"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory at ``path`` if it does not exist."""
        self._system.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, including any subdirectories."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List the names of the entries in ``directory``."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the last path in ``directory``, by name, that matches the glob ``pattern``, or None."""
        matches = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def count_numbered(self, path_fn: Callable[[int], str]) -> int:
        """Count files numbered consecutively from 1, using binary search instead of a directory listing."""
        upper_bound = 1
        while self.is_file(path_fn(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda number: not self.is_file(path_fn(number)),
        )

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` instead of overwriting."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was written by another job")


class ScratchFolders(FileSystem):
    """Manages temporary directories under ``parent``. An instance can delete only the directories it created."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self._parent = parent
        self._made: dict[str, str] = {}

    def make(self, prefix: str) -> str:
        """Create an empty, uniquely named directory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = f"{self._parent}/{name}"
        self.make_folder(self._made[name])
        return name

    def discard(self, name: str) -> None:
        """Delete the directory ``name`` if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._system.delete(self._path(self._made.pop(name)), True)
