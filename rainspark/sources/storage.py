"""File system access through the Hadoop FileSystem API, using the session's configuration."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class StoragePath:
    """A file or folder path, intended for metadata checks and small marker files, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme and host, unescaped."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute path as an escaped URI."""
        return self._path.toUri().toASCIIString()

    @property
    def path_on_host(self) -> str:
        """The absolute path without scheme and host, unescaped."""
        return self._path.toUri().getPath()

    def exists(self, name: str = ".") -> bool:
        """Return whether this path, or its child `name`, exists."""
        return self._files.exists(self._path_of(self._path, name))

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the direct children of this folder or `subfolder`; empty if it does not exist."""
        folder = self._path_of(self._path, subfolder)
        statuses = self._files.listStatus(folder) if self._files.exists(folder) else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        staging_path = self._path_of(self._path, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(staging_path, self._path_of(self._path, name)):
            raise OSError(f"could not publish {name} in {self.qualified}")

    def require_only(self, allowed_patterns: Sequence[str]) -> None:
        """Guard an overwrite by raising `FileExistsError` if an entry matches no allowed pattern."""
        for name in self.names():
            if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns):
                raise FileExistsError(
                    f"will not replace {self.qualified}: it holds {name!r}"
                )

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this path if the block succeeds.

        The old contents stay readable until then, and are moved to a sibling `_replaced` folder.
        """
        parent = self._path.getParent()
        staging_path = self._path_of(parent, f"{self.name}.draft-{uuid.uuid4().hex}")
        try:
            yield staging_path.toString()
            if self.exists():
                timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
                self._move(
                    self._path,
                    self._path_of(parent, f"_replaced/{self.name}-{timestamp}"),
                )
        except BaseException:
            self._files.delete(staging_path, True)
            raise
        self._move(staging_path, self._path)

    def _move(self, source: object, target: object) -> None:
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(source, target)
        ):
            raise OSError(f"could not move {source} to {target}")


class CommitLog:
    """An append-only log of small versioned records, where the latest holds the current state.

    Records are immutable and written atomically. The latest is found by binary search instead of a
    directory listing, so opening the log stays fast as it grows. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)
        self._known = 0

    @staticmethod
    def name_of(version: int) -> str:
        """Return the file name of a record. Versions are consecutive and start at 1."""
        return f"{version:010d}.json"

    def _count(self) -> int:
        stride = 1
        while self._folder.exists(self.name_of(self._known + stride)):
            self._known, stride = self._known + stride, stride * 2
        while stride := stride // 2:
            self._known += stride * self._folder.exists(
                self.name_of(self._known + stride)
            )
        return self._known

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        count = self._count()
        return (
            json.loads(self._folder.read_text(self.name_of(count))) if count else None
        )

    def publish(self, record: dict) -> None:
        """Append a record to the log."""
        self._folder.publish_text(self.name_of(self._count() + 1), json.dumps(record))


def require_folder(spark: SparkSession, path: str) -> StoragePath:
    """Return the folder, raising if it is missing so a typo is not mistaken for an empty day."""
    folder = StoragePath(spark, path)
    if not folder.is_folder():
        raise FileNotFoundError(f"there is no folder {path}")
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete only that folder on exit."""
    temp_folder = StoragePath(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    temp_folder._files.mkdirs(temp_folder._path)
    try:
        yield temp_folder.qualified
    finally:
        temp_folder._files.delete(temp_folder._path, True)
