"""Utilities for any file system that Spark can write to (HDFS, object stores, local disk)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI. Catalogs need it because they resolve relative paths against their own directory."""
        return self._system.makeQualified(self._path).toString()

    @property
    def parent(self) -> str:
        return self._system.makeQualified(self._path).getParent().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename to ``target``, which must not exist."""
        target.require_absent()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write ``text`` atomically, so that readers never see a partial file. Fails if the file exists."""
        self.require_absent()
        temp_file = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnFolder(SharedPath):
    """A new, uniquely named directory. The library can delete only directories created through this class."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)


@contextmanager
def published_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``location`` on success. ``location`` must not exist."""
    target = SharedPath(spark, location)
    target.require_absent()
    staging_dir = OwnFolder(spark, target.parent, "_draft")
    try:
        yield str(staging_dir)
        staging_dir.move_to(target)
    finally:
        staging_dir.remove()
