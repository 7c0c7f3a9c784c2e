"""Spark session setup, checkpointing, and concurrent execution of independent jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Performance settings that affect query execution but never query results.
QUERY_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The driver can list a few years of monthly partitions faster than a listing job can start.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One task per folder adds too much scheduling and reporting overhead for so few files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Casting a wide table can generate a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most jobs share their first stages, so stable class names let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each Arrow batch has several off-heap copies, in buffers that are retained for reuse.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every stage; simple mode is much faster.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

VALUES_PER_TASK = 1_000_000

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Results are the same on any other session."""
    builder = SparkSession.builder.appName("keelbook")
    if master:
        builder = builder.master(master)
    return apply_query_settings(
        builder.config(map={**STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    )


def apply_query_settings(spark: SparkSession) -> SparkSession:
    """Apply any `QUERY_SETTINGS` that are not already set, and return the same session."""
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster has no safe default, so there the setting is required.
    """
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder:
                if not context.master.startswith("local"):
                    raise RuntimeError(
                        "set spark.checkpoint.dir to a folder on shared storage"
                    )
                folder = tempfile.mkdtemp(prefix="keelbook-")
                atexit.register(shutil.rmtree, folder, ignore_errors=True)
            context.setCheckpointDir(folder)
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs without an output target."""
    return f"{shared_folder(spark)}/job-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of fixed-width columns and coalesce it according to its size.

    A checkpoint keeps the partitions of its last shuffle regardless of row count, and each
    partition writes its own files in every later shuffle. To limit this, count the rows and
    coalesce to one partition per core or per `VALUES_PER_TASK` values, whichever gives more.
    """
    checkpointed_df = checkpoint(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_values = checkpointed_df.coalesce(num_cores).count() * len(
        checkpointed_df.columns
    )
    return checkpointed_df.coalesce(
        max(num_cores, math.ceil(num_values / VALUES_PER_TASK))
    )


class _StepResults(Mapping[str, Result]):
    """Step results backed by futures. A lookup blocks only until that step completes."""

    def __init__(self, futures: Mapping[str, Future[Result]]):
        self._futures = futures

    def __getitem__(self, name: str) -> Result:
        return self._futures[name].result()

    def __iter__(self) -> Iterator[str]:
        return iter(self._futures)

    def __len__(self) -> int:
        return len(self._futures)


@contextmanager
def started_together(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> Iterator[Mapping[str, Result]]:
    """Run Spark actions in background threads. On exit, wait for all and raise if any failed."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        yield _StepResults(futures)
        for future in futures.values():
            future.result()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with started_together(spark, steps) as results:
        return dict(results)
