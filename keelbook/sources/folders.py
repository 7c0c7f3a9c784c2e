"""Filesystem helpers and atomic publishing for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from keelbook.session import scratch_folder

_PUBLISH_MARKER = "_PUBLISHED"
_RELEASE_PREFIX = "release-"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def parquet_columns(spark: SparkSession, path: str) -> set[str]:
    """Return the lowercase column names in a Parquet table's first file.

    Only that file's footer is read, so no Spark job runs. A table with no files gives an empty set.
    """
    fs, hadoop_path = _locate(spark, path)
    if fs.isDirectory(hadoop_path):
        part_files = fs.globStatus(hadoop_path.suffix("/[^._]*"))
        if not part_files or not part_files[0].isFile():
            return set()
        hadoop_path = part_files[0].getPath()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    schema_lines = footer.getFileMetaData().getSchema().toString().lower().splitlines()
    return {
        tokens[2].rstrip(";")
        for tokens in map(str.split, schema_lines[1:])
        if len(tokens) > 2
    }


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class Release(NamedTuple):
    number: int
    folder: str


class Releases:
    """Versioned releases of one output. Readers see the highest published version.

    A job writes to its own draft folder and publishes it atomically by creating a marker file, so
    an interrupted job has no visible effect. Replacing an output requires neither a rename, which
    object stores do not support, nor deleting files that readers may still be using. Concurrent
    writers to the same output are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def published(self) -> dict[int, str]:
        """Return the folder of each published release, keyed by version in ascending order."""
        return dict(sorted(self._newest_first()))

    def latest(self, as_of: int | None = None) -> Release | None:
        """Return the latest published release, optionally at or before version `as_of`."""
        candidates = (
            r for r in self._newest_first() if as_of is None or r.number <= as_of
        )
        return next(candidates, None)

    def current(self) -> str:
        """Return the folder of the latest published release."""
        if latest := self.latest():
            return latest.folder
        raise FileNotFoundError(f"nothing is published in {self.root}")

    def _newest_first(self) -> Iterator[Release]:
        for name in reversed(entries(self.spark, self.root)):
            folder = f"{self.root}/{name}"
            if name.startswith(_RELEASE_PREFIX) and exists(
                self.spark, f"{folder}/{_PUBLISH_MARKER}"
            ):
                yield Release(int(name.split("-")[1]), folder)

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[str]:
        """Yield a new draft folder, and publish it if the block exits without an error."""
        if version is None:
            version = latest.number + 1 if (latest := self.latest()) else 1
        folder = f"{self.root}/{_RELEASE_PREFIX}{version:09d}-{uuid.uuid4().hex[:8]}"
        yield folder
        write_bytes(self.spark, f"{folder}/{_PUBLISH_MARKER}", b"")


@contextmanager
def new_release(spark: SparkSession, target: str | None, output: str) -> Iterator[str]:
    """Yield a draft release of `target/output`, using a scratch folder if `target` is unset."""
    with Releases(
        spark, f"{target or scratch_folder(spark)}/{output}"
    ).draft() as folder:
        yield folder
