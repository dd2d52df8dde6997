"""Folder and small-file operations on whatever file system Spark is configured for."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import SparkSession

# Matches the file names that Spark reads; marker and checksum files start with "_" or ".".
VISIBLE_GLOB = "[^_.]*"

MAX_PARALLEL_CALLS = 16


def for_each_parallel[T](func: Callable[[T], object], items: Iterable[T]) -> None:
    """Call ``func`` on each item concurrently, since each file system call may be a round trip."""
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        for chunk in batched(items, 100 * MAX_PARALLEL_CALLS):
            list(pool.map(func, chunk))


class Storage:
    """The Hadoop file system that holds ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether the path exists. Storage errors propagate instead of returning False."""
        return self._files.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, for non-Hadoop libraries."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def uri_path(self, path: str) -> str:
        """Return the absolute path without scheme or host, encoded as in Spark's ``_metadata``."""
        return self._files.makeQualified(self._path(path)).toUri().getRawPath()

    def children(self, folder: str) -> list[str]:
        """List the names in a folder, excluding the marker and checksum files that Spark skips."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_match(self, pattern: str) -> str | None:
        """Return the name of the first path that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[0].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the names of all paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern))
        return [match.getPath().getName() for match in matches or []]

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a file, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set and verify a file's modification time, as object stores silently ignore the call."""
        self._files.setTimes(self._path(path), epoch_millis, -1)
        actual_millis = self._files.getFileStatus(
            self._path(path)
        ).getModificationTime()
        if abs(actual_millis - epoch_millis) >= 1000:
            raise OSError(f"The file system of {path} cannot set modification times")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def work_folder(self, parent: str, prefix: str = "_work") -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it if the block succeeds.

        On error, the folder is kept for recovery or inspection. This is the only place where the
        library deletes a path.
        """
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        self._files.delete(self._path(folder), True)
