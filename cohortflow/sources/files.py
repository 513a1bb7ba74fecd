"""Small-file operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class ConcurrentModificationError(RuntimeError):
    """Another writer committed after this one started. No data was lost, and it is safe to retry."""


def is_hidden(name: str) -> bool:
    """Return whether a file or folder is a marker, a checksum or an incomplete upload."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class Folder:
    """A folder on any Hadoop file system. No method overwrites or deletes a file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._new_path = hadoop_fs.Path
        self._new_filter = hadoop_fs.GlobFilter
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._new_path(self.path)).toString()

    def subfolder(self, name: str) -> Folder:
        return Folder(self._spark, self / name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self / name))

    def has_file(self, name: str) -> bool:
        return self._system.isFile(self._new_path(self / name))

    def names(self, subfolder: str = "", pattern: str = "*") -> list[str]:
        """Return the sorted names in a subfolder that match a glob, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._system.listStatus(
            self._new_path(self / subfolder), self._new_filter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self, name: str) -> list[str]:
        """Recursively list the visible files under ``name``. If it is a file, list only that file."""
        if self.has_file(name):
            return [name]
        return [
            file
            for entry in self.names(name)
            if not is_hidden(entry)
            for file in self.files(f"{name}/{entry}")
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._new_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. Raise ``FileExistsError`` if the target already exists."""
        target = self._new_path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(
            self._new_path(self / name), target
        ):
            raise FileExistsError(self / new_name)


class VersionedDocument:
    """A small JSON document with one atomically written file per version. The highest version is current."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.version = self._latest_version()
        self.latest = self.read(self.version) if self.version else {}

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(_version_file(version)))

    def publish(self, document: dict) -> None:
        try:
            self._folder.publish_text(
                _version_file(self.version + 1), json.dumps(document, sort_keys=True)
            )
        except FileExistsError as exc:
            raise ConcurrentModificationError(self._folder.path) from exc
        self.version, self.latest = self.version + 1, document

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _version_file(version: int) -> str:
    return f"versions/{version:010}.json"
