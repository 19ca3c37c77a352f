"""Path utilities for any file system Spark can access, and atomic folder commits.

Existing data is never overwritten. Output is written to a hidden path and renamed into place. This
requires atomic rename, as Spark's streaming checkpoints do, and a single writer per folder.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_SUCCESS"


class SharedPath:
    """A ``pathlib``-like Hadoop path wrapper for listing, renaming and small metadata file I/O."""

    def __init__(self, spark: SparkSession, uri: object) -> None:
        self.spark = spark
        self._uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._uri}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, as required by ``resolve_arrow_file_system``."""
        return self._files.makeQualified(self._path).toString()

    def hidden_sibling(self, prefix: str) -> SharedPath:
        """Return a unique hidden path in the same parent folder, which Spark readers ignore."""
        parent = self._files.makeQualified(self._path).getParent().toString()
        return SharedPath(self.spark, parent) / f".{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder contains a ``_SUCCESS`` marker."""
        return (self / _COMPLETE_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def partitions(self, column: str) -> dict[int, SharedPath]:
        """Return the ``column=N`` partition folders, keyed by N in ascending order."""
        prefix = f"{column}="
        values = sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )
        return {value: self / f"{prefix}{value}" for value in values}

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def n_parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, hadoop_conf)
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename_to(self, target: SharedPath) -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(self._files.makeQualified(target._path).getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        temp_path = self.hidden_sibling("draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename_to(self)


class TemporaryFolder:
    """Context manager that creates a uniquely named folder under ``parent`` and deletes it on exit."""

    def __init__(self, parent: SharedPath) -> None:
        self._folder = parent / f"temporary-{uuid.uuid4().hex}"

    def __enter__(self) -> SharedPath:
        self._folder.make_folder()
        return self._folder

    def __exit__(self, *exc_info: object) -> None:
        self._folder._files.delete(self._folder._path, True)


class RollingFolderPublisher:
    """Publishes folders and retains the latest ``keep``. Only folders written by this instance are deleted."""

    def __init__(self, keep: int) -> None:
        self._keep = keep
        self._written: deque[SharedPath] = deque()

    def publish(
        self, target: SharedPath, write: Callable[[SharedPath], object]
    ) -> None:
        if not target.is_complete():
            publish(target, write)
            self._written.append(target)
        while len(self._written) > self._keep:
            oldest = self._written.popleft()
            oldest._files.delete(oldest._path, True)


def resolve_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def publish(target: SharedPath, write: Callable[[SharedPath], object]) -> None:
    """Call ``write`` on a staging folder and commit it to ``target``, unless ``target`` is already complete."""
    if not target.is_complete():
        staging = target.hidden_sibling("staging")
        write(staging)
        commit_folder(staging, target)


def commit_folder(staging: SharedPath, target: SharedPath) -> None:
    """Mark a fully written staging folder as complete and rename it to ``target``."""
    if not staging.is_complete():
        (staging / _COMPLETE_MARKER).write_text("")
    staging.rename_to(target)


def archive_folder(folder: SharedPath) -> None:
    """Move ``folder``, if it exists, to a hidden path that readers ignore, so that it can be replaced."""
    if folder.exists():
        folder.rename_to(
            folder.hidden_sibling(f"former-{folder._path.getName().replace('=', '-')}")
        )


def claim_folder(folder: SharedPath, **settings: object) -> SharedPath:
    """Record the job settings in the folder's manifest, or raise ``ValueError`` if an existing manifest differs."""
    manifest = folder / "_job.json"
    expected = json.dumps(settings, default=repr, indent=2, sort_keys=True)
    if not manifest.exists():
        manifest.write_text(expected)
    elif (existing := manifest.read_text()) != expected:
        raise ValueError(
            f"{folder} holds a run with other input or settings; use a new folder:\n{existing}"
        )
    return folder
