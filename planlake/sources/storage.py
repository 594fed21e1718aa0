"""File utilities for any file system that Spark can read. No row data is processed here."""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from posixpath import dirname

from pyspark.sql import SparkSession

MOVE_THREADS = 8


class Folder:
    """A folder given as a Hadoop URI. Its methods take and return paths relative to it.

    An instance deletes only paths created through it, so neither a bad argument nor a corrupt
    table can cause a job to delete anything that existed before the job started.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(location)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here: set[str] = set()
        self.uri: str = self._system.makeQualified(root).toString().rstrip("/")

    def path(self, rel_path: str) -> str:
        """Return the full URI of a relative path."""
        return f"{self.uri}/{rel_path}"

    def pattern(self, glob: str) -> str:
        """Return a full glob URI for a Spark reader, escaping wildcards in the root path."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        return f"{escaped_uri}/{glob}"

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._hadoop_path(rel_path))

    def find(self, glob: str) -> list[str]:
        """Return the sorted paths that match a glob."""
        return [self._name_of(status) for status in self._matches(glob)]

    def find_last(self, glob: str) -> str | None:
        """Return the last path in sort order that matches a glob, or None."""
        matches = self._matches(glob)
        return self._name_of(matches[-1]) if matches else None

    def read_text(self, rel_path: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._hadoop_path(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, rel_path: str, text: str) -> None:
        """Write UTF-8 text using :meth:`write_bytes`."""
        self.write_bytes(rel_path, text.encode())

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        """Create a small file atomically. The path must not already exist."""
        temp_path = f"{dirname(rel_path)}/_{uuid.uuid4().hex}"
        with closing(
            self._system.create(self._hadoop_path(temp_path), False)
        ) as stream:
            stream.write(content)
        self._rename(temp_path, rel_path)
        self._made_here.add(rel_path)

    def make_folder(self, rel_path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._hadoop_path(rel_path))

    def move(self, targets: Mapping[str, str]) -> None:
        """Move files or folders in parallel. The target paths must not already exist."""
        with ThreadPoolExecutor(MOVE_THREADS) as pool:
            list(
                pool.map(
                    self.make_folder, {dirname(target) for target in targets.values()}
                )
            )
            list(pool.map(self._rename, targets.keys(), targets.values()))

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique path for a folder that this run is about to write."""
        rel_path = f"{prefix}-{uuid.uuid4().hex}"
        self._made_here.add(rel_path)
        return rel_path

    def made_here(self, prefix: str) -> set[str]:
        """Return the tracked paths starting with ``prefix``, which :meth:`discard` can delete."""
        return {
            rel_path
            for rel_path in tuple(self._made_here)
            if rel_path.startswith(prefix)
        }

    def discard(self, rel_path: str) -> None:
        """Delete a path created by :meth:`new_name` or :meth:`write_text`. Ignore other paths."""
        if rel_path in self._made_here:
            self._system.delete(self._hadoop_path(rel_path), True)
            self._made_here.remove(rel_path)

    def _matches(self, glob: str):
        return self._system.globStatus(self._new_path(self.pattern(glob))) or []

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")

    def _rename(self, source: str, target: str) -> None:
        destination = self._hadoop_path(target)
        if self._system.exists(destination):
            raise FileExistsError(self.path(target))
        if not self._system.rename(self._hadoop_path(source), destination):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def _hadoop_path(self, rel_path: str):
        return self._new_path(self.path(rel_path))
