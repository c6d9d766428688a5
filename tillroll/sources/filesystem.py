"""Lightweight metadata operations on any file system Spark supports (HDFS, S3, local, ...)."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder, accessed through the Hadoop FileSystem API with the session's config."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so that equivalent paths can be compared."""
        return self._fs.makeQualified(self._path).toString()

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, as Spark readers treat paths as globs."""
        return re.sub(r"[\\*?,\[\]{}]", r"\\\g<0>", self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def require_only(self, prefix: str) -> None:
        """Raise if a non-hidden entry lacks `prefix`, to avoid overwriting unrelated data."""
        for name in self.names():
            if not name.startswith((prefix, "_", ".")):
                raise FileExistsError(
                    f"{self} holds {name!r}, which is not earlier output"
                )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def any_data_file(self) -> "StoragePath | None":
        """Recursively find any non-hidden, non-empty file, without doing a full listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            status = entries.next()
            if status.getPath().getName().startswith(("_", ".")):
                continue
            entry = StoragePath(self._spark, status.getPath().toString())
            if status.isFile() and status.getLen() > 0:
                return entry
            if status.isDirectory() and (data_file := entry.any_data_file()):
                return data_file
        return None

    def rename(self, target: "StoragePath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def touch(self) -> None:
        """Create a marker file. It is empty, so a partial write is not possible."""
        self._fs.create(self._path, True).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths named and created by the current job."""
        self._fs.delete(self._path, True)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, as overwriting the target would destroy input."""
    source_uri, target_uri = (
        StoragePath(spark, path).qualified() + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"output {target} overlaps input {source}")


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualified` path to a PyArrow file system and path, for tasks that write files."""
    if uri.startswith("file:") or ":/" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
