"""Filesystem operations missing from the DataFrame API, for any storage that Spark supports."""

from __future__ import annotations

from copy import copy
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path, for Python code running in a task."""
    return FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


class Size(NamedTuple):
    files: int
    bytes: int


class Location:
    """A file or directory identified by a path or URI, such as ``hdfs:///data/store`` or ``/mnt/store``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._text, self._path = path.rstrip("/"), self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, relative_path: str) -> Location:
        child = copy(self)
        child._text = f"{self}/{relative_path}"
        child._path = self._new_path(child._text)
        return child

    @property
    def absolute(self) -> str:
        """The absolute path with its scheme, in the form Spark's readers expect."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves the same way on every cluster node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(path.getName() for path in paths)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(f"cannot move {self} to {target}")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def create(self, content: bytes) -> None:
        """Write a new small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def size(self) -> Size:
        """Return the number of files under this directory and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return Size(summary.getFileCount(), summary.getLength())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


class ManagedFolder:
    """A directory that this object creates and can therefore safely delete.

    Existing paths are rejected, so it can never delete pre-existing data.
    """

    def __init__(self, folder: Location):
        self.path, self._folder = str(folder), folder
        if folder.exists():
            raise FileExistsError(self.path)
        folder.make_folder()

    def remove(self) -> None:
        self._folder._fs.delete(self._folder._path, True)


class TemporaryFolder(ManagedFolder):
    """A managed directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(Location(spark, path))
        self._folder._fs.deleteOnExit(self._folder._path)

    def remove(self) -> None:
        super().remove()
        self._folder._fs.cancelDeleteOnExit(self._folder._path)
