"""Lightweight metadata operations using the cluster's configured Hadoop file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def last(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches `pattern`, or None."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically; fail if it already exists."""
        with self._draft(name) as temp_path, closing(
            self._fs.create(temp_path, False)
        ) as stream:
            stream.write(content)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fail if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")

    @contextmanager
    def _draft(self, name: str) -> Iterator[JavaObject]:
        target = self._child(name)
        temp_path = self._new_path(target.getParent(), f".draft-{uuid4().hex}")
        yield temp_path
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def new_child(self, prefix: str, temporary: bool = False) -> str:
        """Create a uniquely named subdirectory, deleted on application exit if `temporary`."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        if temporary:
            self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory and delete it when the context exits."""
        path = self.new_child(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)
