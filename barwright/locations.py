"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the Hadoop FileSystem API to support both HDFS and object stores."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[Location]:
        """Return the folder's entries sorted by name, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.isDirectory(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names]

    def descendants(self) -> list[Location]:
        """Recursively list all files and subfolders in post-order (each folder after its contents)."""
        fs, path = self._resolve()
        entries = []
        for status in fs.listStatus(path):
            child = self / status.getPath().getName()
            entries += (
                [*child.descendants(), child] if status.isDirectory() else [child]
            )
        return entries

    def remove(self) -> int | None:
        """Delete a file and return its size. For a folder, delete it only if empty and return None."""
        fs, path = self._resolve()
        size = self.size() if fs.isFile(path) else None
        if not self.children():
            fs.delete(path, False)
        return size

    def size(self) -> int:
        """Return the total size in bytes of the file or folder tree."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def temporary_child(
        self, prefix: str, exit_stack: ExitStack | None = None
    ) -> Location:
        """Create a uniquely named subfolder that is deleted when ``exit_stack`` closes or the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        if exit_stack:
            exit_stack.callback(fs.cancelDeleteOnExit, path)
            exit_stack.callback(fs.delete, path, True)
        return child

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
