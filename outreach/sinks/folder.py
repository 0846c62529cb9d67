"""Stage and publish outputs on any file system that Spark can write to."""

from __future__ import annotations

import csv
import io
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


class Folder:
    """An output directory, accessed with the session's Hadoop configuration and credentials.

    Outputs are staged under a hidden name and then renamed, so readers never see partial writes.
    Replaced outputs are archived under `_superseded` as an audit trail of earlier releases.
    Jobs must not write to the same output concurrently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every machine."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._to_path(self.path))

    def names(self, depth: int = 1) -> list[str]:
        """List non-hidden entries `depth` levels down, sorted. A missing directory has none."""
        paths = [""] if self.has("") else []
        for _ in range(depth):
            paths = [
                posixpath.join(parent, name)
                for parent in paths
                for name in self._list(parent)
            ]
        return sorted(paths)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory, yield its path and delete it on exit."""
        path = self / f"_staging-{uuid.uuid4().hex}"
        self._make(path)
        try:
            yield path
        finally:
            self._files.delete(self._to_path(path), True)

    def put(self, source: str, name: str) -> None:
        """Move a staged file or directory to its final name, archiving any existing output."""
        self.supersede([name])
        self._move(source, self / name)

    def supersede(self, names: Sequence[str]) -> None:
        """Archive the named outputs in the given order, skipping any that do not exist."""
        archive_dir = (
            self
            / f"{SUPERSEDED}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        for name in filter(self.has, names):
            self._move(self / name, f"{archive_dir}/{name}")

    def write_csv(self, name: str, rows: Sequence[Mapping[str, object]]) -> None:
        """Write a small, human-readable CSV report, such as a region's final counts."""
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, fieldnames=list(rows[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(temp_path), False)
        try:
            stream.write(buffer.getvalue().encode())
        finally:
            stream.close()
        self.put(temp_path, name)

    def _list(self, name: str) -> list[str]:
        statuses = self._files.listStatus(self._to_path(self / name))
        entries = (status.getPath().getName() for status in statuses)
        return [entry for entry in entries if not entry.startswith(("_", "."))]

    def _make(self, path: str) -> None:
        if not self._files.mkdirs(self._to_path(path)):
            raise OSError(f"could not create {path}")

    def _move(self, source: str, target: str) -> None:
        self._make(target.rpartition("/")[0])
        if not self._files.rename(self._to_path(source), self._to_path(target)):
            raise OSError(f"could not move {source} to {target}")


class TemporaryFolder(Folder):
    """A temporary subdirectory of `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._make(self.path)
        self._files.deleteOnExit(self._to_path(self.path))

    def remove(self) -> None:
        self._files.delete(self._to_path(self.path), True)
        self._files.cancelDeleteOnExit(self._to_path(self.path))
