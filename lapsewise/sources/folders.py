"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small file."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"could not create {target_path.toString()}")
        return False
