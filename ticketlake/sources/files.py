"""Folder and small-file operations via the Hadoop FileSystem API, for any file system that Spark supports."""

from __future__ import annotations

import copy
import uuid
from typing import Any

from pyspark.sql import SparkSession

from ticketlake.errors import MissingTableError, StorageError


class FileSystems:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes under a path, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def names(self, folder: str) -> list[str]:
        """List a folder's sorted entry names, except those Spark treats as hidden. Return [] if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            filter(
                _is_visible,
                (status.getPath().getName() for status in fs.listStatus(hadoop_path)),
            )
        )

    def numbered(self, folder: str, prefix: str) -> list[int]:
        """Return the numeric suffixes of a folder's `<prefix><n>` entries in ascending order."""
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names(folder)
            if name.startswith(prefix)
        )

    def next_numbered(self, folder: str, prefix: str) -> str:
        """Return the path of the next entry in the :meth:`numbered` sequence."""
        return f"{folder}/{prefix}{max(self.numbered(folder, prefix), default=-1) + 1}"

    def require_data(self, path: str, table_name: str) -> None:
        """Raise `MissingTableError` for the table unless the path, which may be a glob, contains a data file."""
        fs, hadoop_path = self._locate(path)
        statuses = fs.globStatus(hadoop_path)
        if statuses is None:
            raise MissingTableError(
                f"{table_name} is missing: nothing exists at {path}"
            )
        if not any(self._holds_data(fs, status) for status in statuses):
            raise MissingTableError(f"{table_name} has no data files in {path}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file using :meth:`create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def create_folder(self, path: str) -> None:
        """Create a folder and its parents unless they exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            raise StorageError(
                f"could not create {target}; is another job writing there?"
            )

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path

    def _holds_data(self, fs: Any, status: Any) -> bool:
        if status.isFile():
            return status.getLen() > 0
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if _is_visible(child.getPath().getName()) and self._holds_data(fs, child):
                return True
        return False


class ManagedFolder:
    """A folder with a unique random name. It is the only thing that this package ever deletes."""

    def __init__(self, files: FileSystems, parent: str, prefix: str) -> None:
        self._files = files
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def publish_as(self, path: str) -> None:
        """Publish the completed folder by renaming it to its final path, which must not already exist."""
        self._files.rename(self.path, path)
        self.path = path

    def publish_file(self, name: str, path: str) -> ManagedFolder:
        """Move a completed file out of the folder and return a handle to it. This run still owns the file."""
        managed_file = copy.copy(self)
        managed_file.path = f"{self.path}/{name}"
        managed_file.publish_as(path)
        return managed_file

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = self._files._locate(self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
