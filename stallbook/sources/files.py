"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_CONCURRENT_MOVES = 16


def new_id() -> str:
    """Generate a unique, time-sortable ID for a file or directory name."""
    return f"{time.time_ns() // 1_000_000:011x}{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """A wrapper around the Hadoop FileSystem for ``root``. Existing paths are never overwritten."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, or 0 if it doesn't exist."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def find(self, pattern: str, selection: slice = slice(None)) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name and sliced by ``selection``."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [
            matches[index].getPath().toString()
            for index in range(len(matches))[selection]
        ]

    def walk(self, root: str) -> list[str]:
        """Recursively list the relative paths of all files under ``root``, including hidden ones."""
        paths = []
        for status in (
            self._system.listStatus(self._path(root)) if self.exists(root) else []
        ):
            name = status.getPath().getName()
            if status.isDirectory():
                paths += [
                    f"{name}/{subpath}" for subpath in self.walk(f"{root}/{name}")
                ]
            else:
                paths.append(name)
        return sorted(paths)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/temporary-{new_id()}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        fs = self._system
        has_colon = any(":" in path.rpartition("/")[2] for path in (source, target))
        if has_colon and fs.getScheme() == "file":
            # Bypass checksums: Hadoop can't build the checksum file path for a name with a colon.
            fs = fs.getRawFileSystem()
        if not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_each(self, targets: Mapping[str, str]) -> None:
        """Move each source path to its target concurrently."""
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, targets, targets.values()))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{new_id()}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
