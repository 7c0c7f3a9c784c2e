"""Tests for release publishing and the versioned tables built on it."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelbook.session import shared_folder
from keelbook.sources.folders import Releases
from keelbook.sources.tables import AppendTable, RollupTable, UpsertTable
from tests.support import collect_tuples

SCHEMA = "key string, value bigint"


def test_interrupted_draft_is_not_published(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.current()
    with releases.draft() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(InterruptedError), releases.draft() as aborted_path:
        spark.range(2).write.parquet(aborted_path)
        raise InterruptedError
    assert releases.current() == first_path
    with releases.draft() as second_path:
        spark.range(3).write.parquet(second_path)
    assert releases.published() == {1: first_path, 2: second_path}


@pytest.mark.parametrize("fan_in", [32, 2], ids=["pending changes", "compacted"])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, fan_in):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=fan_in)
    assert (table.version, collect_tuples(table.read())) == (-1, [])
    initial_rows = [(None, 0), ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3)]
    table.upsert(make_df(*initial_rows), 0)
    table.upsert(make_df(("a", None), ("d", 4)), 1, delete=make_df(("a", 0), ("b", 0)))
    table.upsert(make_df(("b", 5)), 2, delete=make_df(("d", 0)))
    table.upsert(make_df(("e", 6)), 3)
    table.upsert(make_df(("replayed", 7)), 3)
    assert collect_tuples(table.read()) == [
        (None, 0),
        ("a", None),
        ("b", 5),
        ("c", 3),
        ("c", 3),
        ("e", 6),
    ]
    assert collect_tuples(table.read(as_of=0)) == initial_rows
    assert collect_tuples(table.written_after(1)) == [("b", 5), ("e", 6)]


def test_rollup_counts_each_version_once_across_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    for version in (0, 1, 1, 2, 3, 2, 4):
        table = RollupTable(spark, str(tmp_path), SCHEMA, ["key"], sum_by_key, fan_in=3)
        table.upsert(
            spark.createDataFrame([("all", 1), ("all", 10**version)], SCHEMA), version
        )
    assert collect_tuples(table.read()) == [("all", 11_116)]
    assert len(list(tmp_path.glob("*/merged"))) == 1


def test_append_table_prunes_partitions_and_limits_write_amplification(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "month int, value bigint", partition_by=col("month")
    )
    for version in range(73):
        table.commit(
            spark.sql(f"SELECT {min(version, 1)} AS month, {version} AS value"), version
        )
    assert collect_tuples(table.read(partitions=[1, 5]), "value") == [
        (n,) for n in range(1, 73)
    ]
    assert len(list(tmp_path.glob("*/*/part=0"))) == 1
    assert not [
        path for path in table.read(partitions=[1]).inputFiles() if "part=0" in path
    ]
    rewritten_row_count = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/merged/*/*.parquet")
    )
    assert rewritten_row_count <= 2 * 72

    expired = {Path(folder).name for folder in table.expired(oldest_version=70)}
    in_use = {
        Path(path).parts[-4]
        for n in (70, 71, 72)
        for path in table.read(n).inputFiles()
    }
    assert len(expired) == 63 and not expired & in_use


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
