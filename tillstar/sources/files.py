"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Used only for metadata operations and small control files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at()).toString()

    def names(self, subfolder: str = "", last: int | None = None) -> list[str]:
        """List sorted entry names, optionally only the ``last`` N. Return an empty list if the folder is missing."""
        entries = self._fs.globStatus(self._at(f"{subfolder}/*"))
        return [
            entries[index].getPath().getName()
            for index in range(len(entries))[-(last or 0) :]
        ]

    def matching(self, pattern: str) -> Sequence:
        """Return Hadoop ``FileStatus`` objects for a glob under the folder. They stay in the JVM until accessed."""
        return self._fs.globStatus(self._at(pattern)) or ()

    def create(self, subfolder: str = "") -> None:
        self._fs.mkdirs(self._at(subfolder))

    def rename(self, source: str, target: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self._fs.exists(self._at(target)) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"cannot rename {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a file atomically via a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


def hidden_paths(spark: SparkSession, path: str, extension: str) -> list[str]:
    """List paths with ``extension`` at or below a path or glob that Spark skips due to a ``_`` or ``.`` name prefix."""
    parent, _, pattern = Folder(spark, path).qualified_path.rpartition("/")
    folder = Folder(spark, parent)
    hidden_glob = f"[_.]*.{extension}"
    siblings = () if pattern[:1].isalnum() else folder.matching(hidden_glob)
    matches = [
        entry
        for entry in siblings
        if fnmatch.fnmatchcase(entry.getPath().getName(), pattern)
    ]
    while folder.matching(pattern):
        matches += folder.matching(f"{pattern}/{hidden_glob}")
        pattern += "/*"
    return sorted(entry.getPath().toString() for entry in matches)


class OwnedFolder(Folder):
    """A uniquely named folder owned by this process, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._at())
        self._fs.delete(self._at(), True)

    def remove_on_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._at())
