"""I/O for small files, such as models and commit records, on any file system Spark supports.

Not every store can overwrite a file atomically, so files are immutable. Updates are stored as
numbered versions in a directory, each committed by an atomic rename.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from panelcast.session import collect_bounded

MAX_FILES = 1_000_000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {what}: nothing at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the non-empty files under ``path``, oldest first, keyed by a fingerprint that changes on rewrite.

    The fingerprint consists of the relative path, size and modification time. File contents are not read.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    rows = collect_bounded(
        listing.selectExpr("path", "length", "unix_millis(modificationTime)"),
        MAX_FILES,
        "files",
    )
    rows.sort(key=lambda row: (row[2], row.path))
    return {
        f"{file.removeprefix(root)} {length} {mtime}": file
        for file, length, mtime in rows
    }


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it to ``path``, so readers never see a partial write."""
    tmp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _get_fs_and_path(spark, tmp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, tmp_path, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the fully written file ``draft`` to ``path``, which must not already exist."""
    fs, source = _get_fs_and_path(spark, draft)
    _, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {draft} to {path}")


class WriterOwnedFiles:
    """Tracks the files and directories a writer created in this run. Only tracked paths can be deleted."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: set[str] = set()

    def add(self, *paths: str) -> None:
        self._paths.update(paths)

    def remove_all_but(self, retained_paths: set[str]) -> None:
        for path in self._paths - retained_paths:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
        self._paths &= retained_paths

    def supersede(self, path: str) -> None:
        """Track ``path`` and delete all other tracked paths."""
        self.add(path)
        self.remove_all_but({path})


def write_arrays(
    spark: SparkSession, folder: str, description: Any, arrays: Mapping[str, np.ndarray]
) -> str:
    """Write named arrays and a JSON description as the next ``.npz`` version in ``folder`` and return its path."""
    archive = io.BytesIO()
    np.savez(archive, description=json.dumps(description), **arrays)
    path = f"{folder}/{get_latest_version(spark, folder) + 1:08d}.npz"
    write_bytes(spark, path, archive.getvalue())
    return path


def read_arrays(
    spark: SparkSession, folder: str
) -> tuple[Any, dict[str, np.ndarray]] | None:
    """Return the description and arrays of the latest version in ``folder``, or ``None`` if there is none."""
    version = get_latest_version(spark, folder)
    if not version:
        return None
    arrays = dict(np.load(io.BytesIO(read_bytes(spark, f"{folder}/{version:08d}.npz"))))
    return json.loads(arrays.pop("description").item()), arrays


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest version number among the file names in ``folder``, or 0 if there is none."""
    stems = (name.partition(".")[0] for name in list_names(spark, folder))
    return max((int(stem) for stem in stems if stem.isdecimal()), default=0)
