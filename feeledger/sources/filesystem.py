"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory. The root is its own parent."""
        parent = self._open()[1].getParent()
        return self if parent is None else Location(self.spark, parent.toString())

    def _open(self):
        # The fully qualified name needs one Py4J lookup; chained attribute access adds a failed lookup per package.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> Location:
        """Return the fully qualified location, including its scheme and independent of the working directory."""
        fs, path = self._open()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.isFile(path)

    def children(self) -> list[Location]:
        """List directory entries sorted by name, excluding those that Spark treats as hidden."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the size in bytes of a file, or of all non-hidden files under a directory."""
        fs, path = self._open()
        status = fs.getFileStatus(path)
        return (
            status.getLen()
            if status.isFile()
            else sum(child.size() for child in self.children())
        )

    def set_modified(self, epoch_millis: int) -> None:
        """Set the file's modification time. This is a no-op on object stores."""
        fs, path = self._open()
        fs.setTimes(path, epoch_millis, -1)

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            fs, path = temp_dir._open()
            fs.delete(path, True)

    def move_to(self, target: Location) -> None:
        """Move to `target` with a single rename, failing if it already exists."""
        fs, path = self._open()
        _, target_path = target._open()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            error_type = FileExistsError if fs.exists(target_path) else OSError
            raise error_type(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
