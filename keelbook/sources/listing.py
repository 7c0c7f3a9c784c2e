"""List the files under a path, including empty ones, and read them whole or in chunks."""

from __future__ import annotations

import re
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    try_validate_utf8,
)

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"
_LINES_PER_CHUNK = 2000


class FileListing:
    """The files under `path` whose names match `pattern`, numbered from 1 in path order.

    Spark lists zero-byte files but returns no rows for them. `files` has a row for every file, so
    joining to it identifies the empty ones. Each new scan makes Spark list the folder and collect
    the entries on the driver, so all readers share one binary file scan and one text scan.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*"):
        self.spark = spark
        self.path = path
        self.pattern = pattern
        self._whole = self._reader().format("binaryFile").load(path)
        locations = sorted(
            re.sub(_SCHEME_AND_HOST, "", uri) for uri in self._whole.inputFiles()
        )
        path_parts = [unquote(location).split("/") for location in locations]
        columns = {
            "file_key": pa.array(range(1, len(locations) + 1), pa.int64()),
            "location": pa.array(locations, pa.string()),
            "folder_name": pa.array([parts[-2] for parts in path_parts], pa.string()),
            "file_name": pa.array([parts[-1] for parts in path_parts], pa.string()),
        }
        self._listed = spark.createDataFrame(pa.table(columns))
        self.files = self._listed.drop("location")

    def contents(self, suffix: str = "") -> DataFrame:
        """Return `file_key` and `file_bytes` for non-empty files whose names end in `suffix`."""
        scan = self._whole.select(
            "_metadata.file_path", col("content").alias("file_bytes")
        )
        return self._keyed(scan.filter(col("file_path").endswith(suffix)))

    def empty_files(self) -> DataFrame:
        """Return the rows of `files` for zero-byte files, without opening any file."""
        return self.files.join(
            self.contents().select("file_key"), "file_key", "left_anti"
        )

    def pieces(self, suffix: str = "") -> DataFrame:
        """Read files whose names end in `suffix` as the text chunks that `text_files` expects.

        Spark can split a file at any line break, so no task holds more than one split of it.
        """
        matching_lines = self._lines.filter(col("file_path").endswith(suffix))
        lines = matching_lines.withColumn("place", monotonically_increasing_id())
        # A scan returns lines in file order, so chunk boundaries are stable across task retries.
        chunk_index = floor(col("place") / _LINES_PER_CHUNK)
        chunk_key = struct("file_block_start", chunk_index).alias("piece_no")
        sorted_lines = sort_array(collect_list(struct("place", "value")))["value"]
        chunk_text = concat(array_join(sorted_lines, "\n"), lit("\n")).alias("piece")
        chunks = lines.groupBy("file_path", chunk_key).agg(chunk_text)
        return self._keyed(chunks.withColumn("piece", try_validate_utf8("piece")))

    @cached_property
    def _lines(self) -> DataFrame:
        scan = self._reader().text(self.path, lineSep="\n")
        return scan.select("_metadata.file_path", "_metadata.file_block_start", "value")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            pathGlobFilter=self.pattern, recursiveFileLookup=True
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        normalized = df.withColumn(
            "location", regexp_replace("file_path", _SCHEME_AND_HOST, "")
        )
        file_keys = self._listed.select("location", "file_key")
        return normalized.join(file_keys, "location").drop("location", "file_path")
