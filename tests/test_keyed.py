"""Tests for key-based deduplication and joins."""

from pyspark.sql import functions as F

from keelbook.operators import keyed
from tests.support import collect_tuples


def test_deduplication_preserves_entire_row_including_nulls(spark):
    rows = [("a", 1, None, 1), ("a", 5, "x", 2), ("a", 9, "y", None), (None, 2, "z", 3)]
    df = spark.createDataFrame(rows, "key string, row_no long, text string, number int")
    assert collect_tuples(keyed.first_per_key(df, "key")) == [rows[0]]
    assert collect_tuples(keyed.last_per_key(df, "key")) == [rows[2]]


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert collect_tuples(keyed.lookup_join(df, lookup_df, "key"), "value") == [
        (None,),
        (None,),
        (1,),
        (1,),
    ]
    assert collect_tuples(keyed.semi_join(df, lookup_df, "key")) == [("a",), ("a",)]
    assert collect_tuples(keyed.anti_join(df, lookup_df, "key")) == [(None,), ("b",)]


def test_lookup_join_uses_skew_join_against_aggregated_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(CAST(id AS STRING)) AS payload"
    )
    joined_df = keyed.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    summary_df = joined_df.agg(F.sum("count"), F.max("payload"))
    assert summary_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()
