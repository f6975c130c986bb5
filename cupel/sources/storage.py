"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

STORAGE_THREADS = 16

# Directories created by this run. Nothing outside them is ever deleted.
_OWN_FOLDERS: set[str] = set()


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scanned_uri(uri: str) -> str:
    """Convert a URI from Spark's file listing to the form reported in ``_metadata.file_path``."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def uri_to_path(uri: str) -> str:
    """Convert a file URI to the decoded path used by Spark's readers and ``StoragePath``."""
    return unquote(scanned_uri(uri))


@dataclass(frozen=True)
class StoragePath:
    """A fully qualified path on a Hadoop file system."""

    text: str
    _jvm: Any = field(repr=False, compare=False)
    _fs: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str | StoragePath) -> StoragePath:
        if isinstance(path, StoragePath):
            return path
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(fs.makeQualified(hadoop_path).toString(), spark._jvm, fs)

    def __str__(self) -> str:
        return self.text

    def __truediv__(self, child: str) -> StoragePath:
        return replace(self, text=f"{self.text.rstrip('/')}/{child.strip('/')}")

    def at(self, path: str) -> StoragePath:
        """Return a ``StoragePath`` for another fully qualified path on the same file system."""
        return replace(self, text=path)

    @property
    def name(self) -> str:
        return self.text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return replace(self, text=self.text.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The URI as reported in ``_metadata.file_path``."""
        return self.java_uri.toString()

    @property
    def java_uri(self) -> Any:
        return self._handle.toUri()

    @property
    def _handle(self) -> Any:
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.text)

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def has_matches(self) -> bool:
        """Return whether this path exists or, for a glob such as ``cards_*.txt``, has any matches."""
        return bool(self._fs.globStatus(self._handle))

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the sorted paths under this directory that match the pattern."""
        return [
            replace(self, text=match.getPath().toString())
            for match in self._matches(pattern)
        ]

    def last_match(self, pattern: str) -> StoragePath | None:
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return (
            replace(self, text=matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._fs.globStatus((self / pattern)._handle) or []

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first non-empty line as Spark's text reader would, without reading the rest of the file."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        codec = codec_factory.getCodec(self._handle)
        stream = self._fs.open(self._handle)
        try:
            decompressed = codec.createInputStream(stream) if codec else stream
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(decompressed, "UTF-8")
            )
            line = (reader.readLine() or "").removeprefix("\ufeff")
            return line or next(filter(None, iter(reader.readLine, None)), None)
        finally:
            stream.close()

    def make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.text)
        self._fs.mkdirs(self._handle)
        _OWN_FOLDERS.add(self.text)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fails if it already exists."""
        self.make_new_folder()
        self._fs.deleteOnExit(self._handle)

    def inherit_ownership(self, old_path: StoragePath) -> None:
        """Record that a directory created by this run was renamed from ``old_path`` to this path."""
        _OWN_FOLDERS.remove(old_path.text)
        _OWN_FOLDERS.add(self.text)

    def remove_if_own(self) -> bool:
        """Delete this path if it or its parent is a directory created by this run. Return whether it was deleted."""
        return not _OWN_FOLDERS.isdisjoint(
            (self.text, self.parent.text)
        ) and self._fs.delete(self._handle, True)

    def move_to(self, destination: StoragePath) -> None:
        """Rename this path. If the destination is an existing directory, the path is moved into it."""
        self._fs.mkdirs(destination.parent._handle)
        if not self._fs.rename(self._handle, destination._handle):
            raise OSError(f"cannot move {self} to {destination}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._handle).getLength()

    def modified(self) -> datetime:
        epoch_millis = self._fs.getFileStatus(self._handle).getModificationTime()
        return datetime.fromtimestamp(epoch_millis / 1000, UTC).replace(tzinfo=None)

    def set_modified(self, utc_time: datetime) -> None:
        self._fs.setTimes(
            self._handle, round(utc_time.replace(tzinfo=UTC).timestamp() * 1000), -1
        )
