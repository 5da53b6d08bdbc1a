"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def names(self, name: str = "", hidden: tuple[str, ...] = (".", "_")) -> list[str]:
        """Return a subfolder's sorted entries, skipping ``hidden`` prefixes, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(hidden))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._resolve(name)
        temp_path = self._path_class(target_path.getParent(), f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")


class FolderAllocator(Folder):
    """A folder that allocates uniquely named subfolders. Only those allocated by this run can be deleted."""

    _made: ClassVar[set[str]] = set()

    def new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(f"{self.uri}/{name}")
        return name

    def owns(self, name: str) -> bool:
        segments = name.split("/")
        return f"{self.uri}/{segments[0]}" in self._made and ".." not in segments

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder allocated by this run, or a path inside one."""
        if not self.owns(name):
            raise PermissionError(f"{self.uri}/{name} was not made by this run")
        self._fs.delete(self._resolve(name), True)
        self._made.discard(f"{self.uri}/{name}")
