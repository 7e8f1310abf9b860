"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from copy import copy
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

# Directory of a committed swap that is not yet fully applied, and the manifest of its moves.
_PENDING, _MOVES = "_swap", "_moves.json"
_SWAP_LOCK = RLock()


class StoragePath:
    """A file or directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    @property
    def _path(self):
        return self._hadoop_path(self.uri)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory is missing."""
        return sorted(self.iter_names())

    def iter_names(self) -> Iterator[str]:
        """Yield the names of non-hidden entries, unordered, fetching each lazily from the JVM."""
        for entry in self._files.listStatus(self._path) if self.exists() else ():
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                yield name

    def move_to(self, target: StoragePath) -> None:
        """Rename to a target that must not exist. This is atomic on HDFS and POSIX file systems."""
        destination = target._path
        if self._files.exists(destination):
            raise FileExistsError(target.uri)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path, destination):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def retire(self, name: str) -> None:
        """Soft-delete an entry by moving it under ``_retired``, which readers ignore."""
        entry = self / name
        if entry.exists():
            entry.move_to(self / "_retired" / f"{name}.{uuid4().hex}".replace("=", "-"))

    def swap_in(
        self,
        staging_dir: StoragePath,
        new: Collection[str],
        dropped: Collection[str] = (),
    ) -> None:
        """Replace subdirectories with the staged ``new`` ones and soft-delete ``dropped`` ones.

        A single rename commits the swap. A failure before the commit changes nothing; after it,
        the next caller to open this directory completes the swap.
        """
        with _SWAP_LOCK:
            self.finish_swap()
            old = [name for name in {*new, *dropped} if (self / name).exists()]
            if old or new:
                staging_dir.publish_text(
                    _MOVES, json.dumps({"old": old, "new": list(new)})
                )
                staging_dir.move_to(self / _PENDING)
                self.finish_swap()

    def finish_swap(self) -> None:
        """Apply the remaining moves of a committed swap, if any. Each step is idempotent."""
        with _SWAP_LOCK:
            pending_dir = self / _PENDING
            if not pending_dir.exists():
                return
            manifest = json.loads((pending_dir / _MOVES).read_text())
            old = set(manifest["old"])
            new = set(manifest["new"])
            for name in sorted(old | new):
                if name in old and not (pending_dir / "_old" / name).exists():
                    (self / name).move_to(pending_dir / "_old" / name)
                if name in new and (pending_dir / name).exists():
                    (pending_dir / name).move_to(self / name)
            self.retire(_PENDING)

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a unique hidden staging path under this directory and delete it on exit."""
        staging_dir = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_path = self / f"_draft-{uuid4().hex}"
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self / name)
