"""Folder and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Provides no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._to_path(self / name))

    def has(self, name: str) -> bool:
        return self._system.exists(self._to_path(self / name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._to_path(self / subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subfolder."""
        return self._system.getContentSummary(self._to_path(self / name)).getLength()

    def rename(self, old: str, new: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.has(new) or not self._system.rename(
            self._to_path(self / old), self._to_path(self / new)
        ):
            raise FileExistsError(
                f"Cannot create {self / new}; is another run writing there?"
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_{uuid.uuid4().hex}"
        self._write(self._to_path(self / temp_name), text)
        self.rename(temp_name, name)

    def fill_empty_files(self, pattern: str, text: str) -> None:
        """Write ``text`` to every empty file that matches the glob ``pattern``."""
        for entry in self._system.globStatus(self._to_path(self / pattern)):
            if entry.getLen() == 0:
                self._write(entry.getPath(), text)

    def _write(self, hadoop_path, text: str) -> None:
        stream = self._system.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
