"""Small-file access on any file system Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | HadoopPath) -> None:
        self._spark = spark
        unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def overlaps(self, other: HadoopPath) -> bool:
        """Return whether the paths are equal or one is nested under the other."""
        self_prefix, other_prefix = (
            str(path).rstrip("/") + "/" for path in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def last_match(self, pattern: str) -> HadoopPath | None:
        """Return the last directory entry, in sorted order, matching a glob pattern, if any."""
        matches = self._system.globStatus((self / pattern)._path)
        if not matches:
            return None
        return HadoopPath(self._spark, matches[len(matches) - 1].getPath().toString())

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes when the file or the directory's files are replaced."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write. It must not exist."""
        temp_file = HadoopPath(self._spark, f"{self}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another run")

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named temporary subdirectory."""
        return TemporaryFolder(self._spark, self, prefix)


class TemporaryFolder(HadoopPath):
    """A temporary directory owned by this application, and therefore the only kind it deletes.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: HadoopPath, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
