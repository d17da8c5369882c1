"""Read and write small files on any file system Spark can access. Files are never deleted or overwritten."""

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM to fetch the listing in one Py4J call instead of two per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write a new JSON file, serializing dates and times as ISO 8601 strings."""
        self.create(
            path, json.dumps(value, indent=2, default=lambda dt: dt.isoformat())
        )

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
