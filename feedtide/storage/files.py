"""Path wrappers for the cluster's shared file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration.

    Supports reading and creating files. Moving or deleting requires an ``OwnedPath``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self._text!r})"

    def __truediv__(self, name: str):
        return type(self)(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file`` or ``hdfs``."""
        return self._system.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def fresh(self, prefix: str) -> OwnedPath:
        """Return a unique child path with the given prefix."""
        return OwnedPath(self.spark, f"{self._text}/{prefix}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        if not self.is_file():
            raise FileNotFoundError(f"there is no file at {self}")
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Never overwrites an existing file."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


class OwnedPath(SharedPath):
    """A path created by this run via ``SharedPath.fresh``, or a descendant of one."""

    def move_to(self, target: SharedPath) -> OwnedPath:
        """Atomically rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")
        return OwnedPath(self.spark, str(target))

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark this path for recursive deletion when the application exits."""
        self._system.deleteOnExit(self._path)
