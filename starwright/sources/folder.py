"""Directory access on any Spark-supported file system, using the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. For listings and small files only."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def absolute(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._files.makeQualified(self._as_path(self.location)).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._child(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    def _child(self, name: str):
        return self._as_path(self.path(name))
