"""Read and write small metadata files on any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return (
            self._file_system.makeQualified(self._path_of(self.path))
            .toUri()
            .toASCIIString()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path_of(self.path))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete only that subdirectory on exit."""
        name = f"temporary-{uuid4().hex}"
        self._file_system.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._at(name), True)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._file_system.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in the directory, or in ``subdir`` if given."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at(subdir))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``year=*/month=*``."""
        return sorted(self.sizes(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each relative path matching a glob pattern to its size in bytes."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._at(pattern)) or []
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in statuses
        }

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See ``publish_bytes``."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_path = self._at(f"_drafts/{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
