"""Small-file I/O through the Hadoop FileSystem API, so paths and credentials resolve the same way as in Spark."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def safe_child_path(parent: str, name: str) -> str:
    """Build a child path from a data-derived name, escaping unsafe characters as hex code points."""
    return f"{parent}/" + (
        re.sub(r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name) or "-"
    )


class Folder:
    """A directory on any file system accessible to the Spark session. It may not exist yet.

    `path` is fully qualified (absolute, with a scheme) because Spark's catalog resolves unqualified paths differently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(path)
        self._file_system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(self._folder).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names in the directory, excluding hidden entries."""
        if not self._file_system.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, fetching only that name from the JVM."""
        matches = self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft_name: str) -> bool:
        """Publish a file atomically by writing a temporary file and renaming it. Return False if `name` exists."""
        self.write_bytes(draft_name, text.encode())
        return not self.has(name) and self._file_system.rename(
            self._child(draft_name), self._child(name)
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._folder)

    def discard(self) -> None:
        """Delete the directory recursively. Use only on a uniquely named directory that the caller just created."""
        self._file_system.delete(self._folder, True)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
