"""Path utilities for marker files and folders on any file system that Spark supports."""

import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class StoragePath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI of an existing path, resolving Hadoop mounts."""
        return self._files.resolvePath(self._path).toUri().toASCIIString()

    def scanned_uri(self) -> str:
        """Return the URI prefix of `_metadata.file_path` for files under this folder."""
        qualified_path = self._files.makeQualified(self._path).toString()
        return (
            self._spark._jvm.org.apache.hadoop.fs.Path(qualified_path)
            .toUri()
            .toString()
        )

    def parent(self) -> "StoragePath":
        parent_path = self._files.makeQualified(self._path).getParent()
        return StoragePath(self._spark, parent_path.toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> set[str]:
        """Return the names of this folder's direct children, or an empty set if it is missing."""
        if not self.exists():
            return set()
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the given absolute file URIs is under this folder."""
        folder_uri = urlsplit(self._files.makeQualified(self._path).toUri().toString())
        return any(
            file_uri[:2] == folder_uri[:2]
            and file_uri.path.startswith(f"{folder_uri.path}/")
            for file_uri in map(urlsplit, uris)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.create(self._path, True).close()


class WorkFolder(StoragePath):
    """A newly created, uniquely named folder. This is the only path type that supports deletion."""

    def __init__(self, parent: StoragePath, prefix: str = ""):
        super().__init__(parent._spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self, marker: str) -> None:
        """Delete the success `marker`, then the folder, so partial data never looks complete."""
        self._files.delete((self / marker)._path, False)
        self._files.delete(self._path, True)
