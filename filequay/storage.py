"""Utilities for small files and folders on any file system that Spark supports.

Used to persist job state, measure folder sizes and read headers, never to process row data.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class Storage:
    """A minimal wrapper around the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not _is_hidden(name))

    def glob_pattern(self, glob: str) -> str:
        """Convert a glob, as interpreted by Spark's readers, to a regular expression."""
        glob_pattern_cls = getattr(self._jvm, "org.apache.hadoop.fs.GlobPattern")
        return f"(?s){glob_pattern_cls.compile(glob).pattern()}"

    def data_files(self, path: str) -> Iterator[str]:
        """Lazily yield the non-empty files at or under ``path`` that Spark would read."""
        fs, hadoop_path = self._locate(path)
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            status = listing.next()
            child = status.getPath().toString()
            if _is_hidden(child.rpartition("/")[2]):
                continue
            if status.isDirectory():
                yield from self.data_files(child)
            elif status.getLen():
                yield child

    def head(self, path: str, size: int) -> bytes:
        """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
        fs, hadoop_path = self._locate(path)
        codec_factory_cls = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(self._conf).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file by renaming a hidden temp file, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Another writer has already created {path}")

    @contextmanager
    def staging_folder(
        self, parent: str, keep_on_failure: bool = False
    ) -> Iterator[str]:
        """Yield a new staging path in ``parent``, hidden from readers, and delete it on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        should_keep = keep_on_failure
        try:
            yield folder
            should_keep = False
        finally:
            if not should_keep:
                fs.delete(hadoop_path, True)


class Journal:
    """A persistent log of small JSON entries, one numbered file each. Assumes a single writer."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder

    def __len__(self) -> int:
        return len(self._storage.names(self._folder))

    def newest_first(self) -> Iterator[dict]:
        for name in reversed(self._storage.names(self._folder)):
            yield json.loads(self._storage.read_text(f"{self._folder}/{name}"))

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def append(self, entry: dict) -> None:
        self._storage.create_text(
            f"{self._folder}/{len(self) + 1:09d}.json", json.dumps(entry)
        )
