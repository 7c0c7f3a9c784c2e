"""Versioned Parquet tables whose commit cost scales with the change, not table size or age.

A table is split into partitions, such as months. Each partition is a short list of runs (immutable
batches of rows) that are merged on read. A commit appends one run to each partition it has rows
for. Once a partition ends in `fan_in` runs of the same tier, they are compacted into one run of
the next tier, so a row is rewritten only O(log n) times and other partitions are unaffected.

Commits are idempotent: committing the same version again is a no-op, so an interrupted job or
stream can safely be rerun.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keelbook.operators.keyed import semi_join, anti_join, lookup_join, union_by_name
from keelbook.sources.folders import Releases, entries, read_bytes, write_bytes

_PARTITION = "part"
_MANIFEST = "_runs.json"


class _Run(NamedTuple):
    """A data folder, relative to the table root, and its compaction tier."""

    folder: str
    tier: int


_Runs = Mapping[int, Sequence[_Run]]


class AppendTable:
    """A persisted table where each commit appends rows.

    `partition_by` must evaluate to a non-null integer partition value for each row.
    """

    _bookkeeping = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Column | None = None,
        fan_in: int = 8,
    ):
        self.spark = spark
        self.columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(schema + self._bookkeeping)
        self._partition_by = partition_by
        self._fan_in = fan_in
        self._commits = Releases(spark, path)

    @property
    def version(self) -> int:
        """The last committed version; -1 for a new table."""
        latest = self._commits.latest()
        return latest.number if latest else -1

    def read(
        self, as_of: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one at `as_of`, optionally pruned to `partitions`."""
        runs = self._runs(as_of)
        if partitions is not None:
            runs = {
                part: part_runs
                for part, part_runs in runs.items()
                if part in partitions
            }
        return self._state(runs).select(*self.columns)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit `df` as `version`. No-op if the table is already at or past that version."""
        if version <= self.version:
            return
        runs = self._runs()
        with self._commits.draft(version) as folder:
            for partition, added in self._write(df, folder, "added").items():
                runs[partition] = [*runs.get(partition, []), _Run(added, 0)]
            to_compact = {
                part: part_runs[-count:]
                for part, part_runs in runs.items()
                if (count := self._due(part_runs)) > 1
            }
            if to_compact:
                for partition, merged in self._write(
                    self._combine(to_compact), folder, "merged"
                ).items():
                    tier = to_compact[partition][0].tier + 1
                    runs[partition][-len(to_compact[partition]) :] = [
                        _Run(merged, tier)
                    ]
            write_bytes(self.spark, f"{folder}/{_MANIFEST}", json.dumps(runs).encode())

    def expired(self, oldest_version: int) -> list[str]:
        """List commit folders unused by `oldest_version` and later, for the caller to delete."""
        oldest = self._commits.latest(oldest_version)
        referenced = {
            run.folder.split("/")[0]
            for runs in self._runs(oldest_version).values()
            for run in runs
        }
        return [
            folder
            for version, folder in self._commits.published().items()
            if oldest
            and version < oldest.number
            and posixpath.basename(folder) not in referenced
        ]

    def _due(self, runs: Sequence[_Run]) -> int:
        """Count the trailing runs to compact into one, cascading when the next tier fills up."""
        count, tier = 1, runs[-1].tier
        while sum(run.tier == tier for run in runs[:-count]) == self._fan_in - 1:
            count, tier = count + self._fan_in - 1, tier + 1
        return count

    def _runs(self, as_of: int | None = None) -> dict[int, list[_Run]]:
        """Load each partition's runs from the manifest, oldest first."""
        latest = self._commits.latest(as_of)
        if latest is None:
            return {}
        manifest = json.loads(read_bytes(self.spark, f"{latest.folder}/{_MANIFEST}"))
        return {
            int(part): [_Run(*run) for run in runs] for part, runs in manifest.items()
        }

    def _write(self, df: DataFrame, commit_folder: str, name: str) -> dict[int, str]:
        """Write `df` under the commit folder and return each partition's relative run path."""
        df = df.to(self._schema)
        if self._partition_by is None:
            df = df.withColumn(_PARTITION, lit(0))
        else:
            df = df.withColumn(_PARTITION, self._partition_by).hint(
                "rebalance", _PARTITION
            )
        df.write.partitionBy(_PARTITION).parquet(f"{commit_folder}/{name}")
        relative_path = f"{posixpath.basename(commit_folder)}/{name}"
        return {
            int(entry.partition("=")[2]): f"{relative_path}/{entry}"
            for entry in entries(self.spark, f"{commit_folder}/{name}")
            if entry.startswith(_PARTITION)
        }

    def _scan(self, runs: _Runs, run_slice: slice = slice(None)) -> DataFrame:
        folders = [
            f"{self._commits.root}/{run.folder}"
            for part_runs in runs.values()
            for run in part_runs[run_slice]
        ]
        if not folders:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _combine(self, runs: _Runs) -> DataFrame:
        """Merge the given consecutive runs into one equivalent DataFrame."""
        return self._scan(runs)

    def _state(self, runs: _Runs) -> DataFrame:
        return self._combine(runs)


class RollupTable(AppendTable):
    """A persisted table with one aggregate row per key, updated incrementally by each commit.

    `merge` reduces any number of partial aggregates to one row per key and must be associative.
    Keys must be non-null and must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        **kwargs,
    ):
        super().__init__(spark, path, schema, **kwargs)
        self._keys = list(keys)
        self._merge = merge

    def upsert(self, aggregates: DataFrame, version: int) -> None:
        """Merge partial aggregates into the existing rows by key, inserting any new keys."""
        self.commit(self._merge(aggregates.select(*self.columns)), version)

    def _combine(self, runs: _Runs) -> DataFrame:
        """Merge runs, re-aggregating only keys that appear after the oldest (and largest) run."""
        base = self._scan(runs, slice(1))
        deltas = self._scan(runs, slice(1, None))
        updated = self._merge(
            union_by_name([semi_join(base, deltas, self._keys), deltas])
        )
        return union_by_name([anti_join(base, deltas, self._keys), updated])


class UpsertTable(AppendTable):
    """A persisted table where each commit replaces or deletes all rows for the given keys.

    A key must always map to the same partition.
    """

    _bookkeeping = ", _version bigint, _deleted boolean"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **kwargs
    ):
        super().__init__(spark, path, schema, **kwargs)
        self._keys = list(keys)

    def upsert(
        self, df: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose keys appear in `df` or `delete`, then insert `df`."""
        changes = [df.select(*self.columns, lit(False).alias("_deleted"))]
        if delete is not None:
            changes.append(delete.select(*self._keys, lit(True).alias("_deleted")))
        self.commit(
            union_by_name(changes).withColumn("_version", lit(version)), version
        )

    def written_after(self, version: int) -> DataFrame:
        """Return the current rows that were upserted after the given version."""
        return (
            self._state(self._runs())
            .filter(col("_version") > version)
            .select(*self.columns)
        )

    def _combine(self, runs: _Runs) -> DataFrame:
        """Keep each key's latest version. Tombstones stay, as they may mask rows in older runs."""
        deltas = self._scan(runs, slice(1, None))
        latest = deltas.groupBy(*self._keys).agg(F.max("_version").alias("_newest"))
        is_superseded = col("_version") < col("_newest")
        return lookup_join(
            self._scan(runs), latest, self._keys, "left_anti", where=is_superseded
        )

    def _state(self, runs: _Runs) -> DataFrame:
        return self._combine(runs).filter(~col("_deleted"))
