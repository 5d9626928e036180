"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


class StoragePath:
    """A minimal ``pathlib``-style wrapper around the Hadoop FileSystem API, for listings and small control files."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._text = os.fspath(path).rstrip("/")
        if re.fullmatch(r"([\w+.-]+://[^/]*)?", self._text) and os.fspath(path):
            # Only the root of a file system or bucket needs its trailing slash.
            self._text += "/"

    def __fspath__(self) -> str:
        return self._text

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system.makeQualified(self._path).toString().rstrip("/")

    @property
    def url(self) -> str:
        """The URL-encoded qualified path, matching how Spark reports input files."""
        return (
            StoragePath(self.spark, self.qualified)._path.toUri().toString().rstrip("/")
        )

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers do not treat them as wildcards."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """The sorted names directly inside this folder; none if it does not exist."""
        return (
            sorted(self._names_of(self._file_system.listStatus(self._path)))
            if self.exists()
            else []
        )

    def files(self, should_skip: Callable[[str], bool]) -> Iterator[tuple[str, int]]:
        """Recursively list each file's relative path and size. For a single file, list its name and size.

        Unlike Spark's file listing, this excludes only files and directories whose name matches ``should_skip``.
        """
        status = self._file_system.getFileStatus(self._path)
        return (
            iter([(self._path.getName(), status.getLen())])
            if status.isFile()
            else self._files_below("", should_skip)
        )

    def _files_below(
        self, prefix: str, should_skip: Callable[[str], bool]
    ) -> Iterator[tuple[str, int]]:
        statuses = self._file_system.listStatus(self._path)
        for name, status in zip(self._names_of(statuses), statuses):
            if should_skip(name):
                continue
            if status.isDirectory():
                yield from (self / name)._files_below(f"{prefix}{name}/", should_skip)
            else:
                yield prefix + name, status.getLen()

    def _names_of(self, statuses) -> list[str]:
        # Join the paths in the JVM to avoid several Py4J round trips per name.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            ","
            + self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[1:-1]
        )
        return joined_paths.split(f",{self.qualified}/")[1:]

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> bool:
        """Create an empty file if it does not exist, and return whether it was created."""
        return self._file_system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_child(self, name: str) -> OwnedPath:
        """Claim a name that does not exist yet. Only paths claimed this way can be removed."""
        child = OwnedPath(self.spark, self / name)
        if child.exists():
            raise FileExistsError(str(child))
        return child


class OwnedPath(StoragePath):
    """A file or directory created by the current run, and therefore safe for it to delete."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
