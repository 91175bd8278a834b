"""File utilities built on the Hadoop FileSystem API. None of them delete files."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark's placeholder for a null or empty value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A folder on the local disk, HDFS or an object store; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, suitable for storing or comparing."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others from the JVM."""
        sorted_entries = self._system.globStatus(self._at(pattern))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def first_data_file(self, name: str) -> str | None:
        """Return `name` if it is a file, otherwise the first non-empty, non-hidden file inside it, if any."""
        if not self.exists(name):
            raise FileNotFoundError(f"no {name} in {self.path}")
        if self._system.getFileStatus(self._at(name)).isFile():
            return name
        entries = self._system.listStatusIterator(self._at(name))
        while entries.hasNext():
            entry = entries.next()
            child_name = entry.getPath().getName()
            if not child_name.startswith(("_", ".")) and entry.getLen() > 0:
                return f"{name}/{child_name}"
        return None

    def read(self, name: str = "", max_bytes: int | None = None) -> bytes:
        stream = self._system.open(self._at(name))
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._system.rename(self._at(old_name), self._at(new_name)):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.path}")
