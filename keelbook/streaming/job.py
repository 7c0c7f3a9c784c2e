"""Base class, landing zone readers and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from keelbook.functions.dates import month_number
from keelbook.schemas import Dataset
from keelbook.session import apply_query_settings
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.catalog import INBOX_FOLDER
from keelbook.sources.deliveries import BINARY_FILE_SCHEMA

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """An input directory with one Parquet subdirectory per dataset and other files in `inbox`."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read a dataset as a stream using its declared schema."""
        return self._reader(dataset.schema).parquet(f"{self.folder}/{dataset.name}")

    def deliveries(self, pattern: str) -> DataFrame:
        """Stream `file_name` and `file_bytes` for the inbox files that match `pattern`."""
        reader = self._reader(BINARY_FILE_SCHEMA).format("binaryFile")
        return reader.load(self.inbox, pathGlobFilter=pattern).selectExpr(
            "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
        )

    @property
    def inbox(self) -> str:
        return f"{self.folder}/{INBOX_FOLDER}"

    def _reader(self, schema: str) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `target` so it can resume."""

    def __init__(self, spark: SparkSession, target: str, settings: Settings = DEFAULTS):
        self.spark = apply_query_settings(spark)
        self.target = target
        self.settings = settings

    @abstractmethod
    def arrivals(self, landing: LandingZone) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches committed so far."""

    def start(
        self, landing: LandingZone, interval: str | None = None
    ) -> StreamingQuery:
        """Poll for new files every `interval`; if omitted, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals(landing)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.target}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: LandingZone) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(landing).awaitTermination()
        return self.result()


def get_overlapping_months(batch: DataFrame, start: Column, end: Column) -> set[int]:
    """Return the month numbers that overlap any row's range from `start` to `end`.

    Ranges are expanded per row, so a late row adds only its own months.
    """
    months = explode(sequence(month_number(start), month_number(end))).alias("month")
    return {row.month for row in batch.select(months).distinct().collect()}


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several tables. Lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
