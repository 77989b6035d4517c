"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache, partial
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def validate_literal_path(path: str) -> str:
    """Return ``path``, or raise ``ValueError`` if Spark's readers would treat it as a glob."""
    if not set(path).isdisjoint("*?[]{}\\"):
        raise ValueError(
            f"{path!r} holds a character that Spark reads as a glob pattern"
        )
    return path


class Folder:
    """A folder on local disk, HDFS or an object store. Deletes only its own temporary files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Cache the last path, since a lease holder checks the same name before every drop.
        self._asked_path = lru_cache(maxsize=1)(partial(self._hadoop_path, path))

    def overlaps(self, other: "Folder") -> bool:
        """Return whether either folder equals or contains the other, comparing qualified paths."""
        outer, inner = sorted((self._qualified(), other._qualified()), key=len)
        return inner.startswith(outer)

    def _qualified(self) -> str:
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
            + "/"
        )

    def exists(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the folder."""
        return self._files.exists(self._asked_path(name))

    def touch(self, name: str) -> None:
        """Create an empty file at the relative path ``name`` if it does not exist."""
        self._files.createNewFile(self._hadoop_path(self.path, name))

    def size(self, name: str) -> int:
        """Return the total bytes stored at or below the relative path ``name``."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path, name)
        ).getLength()

    def names_descending(self) -> Iterator[str]:
        """Yield direct child names in descending order, or nothing if the folder does not exist."""
        entries = (
            self._files.globStatus(
                self._hadoop_path(validate_literal_path(self.path), "*")
            )
            or []
        )
        for entry in reversed(entries):
            yield entry.getPath().getName()

    def read_text(self, name: str) -> str:
        """Read the file ``name`` into a string. Intended for small files."""
        with closing(self._files.open(self._hadoop_path(self.path, name))) as stream:
            return stream.readAllBytes().decode()

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create ``name`` with ``text`` if absent, and return whether it was created.

        Exactly one concurrent call for a name succeeds on a local or mounted disk, and wherever
        rename is atomic and fails on an existing target, as on HDFS. S3 has no such rename.
        """
        with self._draft(text) as temp_path:
            uri = self._files.resolvePath(temp_path).toUri()
            if uri.getScheme() != "file":
                return self._files.rename(temp_path, self._hadoop_path(self.path, name))
            # Use a hard link, since a local rename would overwrite the target.
            try:
                os.link(uri.getPath(), Path(uri.getPath()).with_name(name))
            except FileExistsError:
                return False
            return True

    def modified_ms(self, name: str) -> int:
        """Return the modification time of ``name`` in milliseconds, by the file system clock."""
        return self._files.getFileStatus(
            self._hadoop_path(self.path, name)
        ).getModificationTime()

    def now_ms(self) -> int:
        """Return the current time in milliseconds, by the file system clock."""
        with self._draft("") as temp_path:
            return self.modified_ms(temp_path.getName())

    @contextmanager
    def _draft(self, text: str) -> Iterator[JavaObject]:
        """Yield a temporary file that Spark's readers ignore, and delete it on exit."""
        temp_path = self._hadoop_path(self.path, f".draft-{uuid.uuid4().hex}")
        try:
            with closing(self._files.create(temp_path, False)) as stream:
                stream.write(text.encode())
            yield temp_path
        finally:
            self._files.delete(temp_path, False)
