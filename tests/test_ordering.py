"""Tests comparing cross-partition row numbers, running aggregates and medians with plain Python."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelbook.operators.ordering import number_rows, running_aggregates
from keelbook.operators.port_bills import exact_medians
from keelbook.sources.catalog import read_lines
from tests.support import assert_rows_equal, collect_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


def test_rows_are_numbered_in_code_point_order_with_nulls_first(spark):
    names = [
        f"{letter}{n}" for letter in "aZÉ\N{SHIP}\N{FULLWIDTH TILDE}" for n in range(60)
    ]
    df = spark.createDataFrame([(name,) for name in [*names, None]], "name string")
    assert collect_tuples(number_rows(df, ["name"], "n")) == list(
        enumerate([None, *sorted(names)], 1)
    )


def test_numbering_can_restart_for_each_group(spark):
    sizes = {"a": 1, "b": 300, "c": 7}
    rows = [(label, -(n**5)) for label, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "label string, key long")
    expected = [
        (size - n, label, -(n**5)) for label, size in sizes.items() for n in range(size)
    ]
    assert_rows_equal(number_rows(df, ["key"], "n", restart_on="label"), expected)


def test_number_rows_handles_empty_input(spark):
    assert collect_tuples(number_rows(spark.range(0), ["id"], "n")) == []


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(400)]
    for name, file_lines in {
        "a": lines[:5],
        "b": lines[5:390],
        "c": lines[390:],
    }.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in file_lines))
    assert collect_tuples(read_lines(spark, str(tmp_path))) == list(enumerate(lines, 1))


def test_running_aggregates_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(groups), n, rng.choice([None, n % 17 - 8])) for n in range(500)]
    df = spark.createDataFrame(rows, "g string, n int, sum long").withColumn(
        "low", col("sum")
    )
    expected = []
    for group, n, _ in rows:
        window_values = [
            v for g, m, v in rows if g == group and m <= n and v is not None
        ]
        expected.append(
            (
                group,
                n,
                sum(window_values) if window_values else None,
                min(window_values, default=None),
            )
        )
    assert_rows_equal(
        running_aggregates(df, ["g"], ["n"], {"sum": F.sum, "low": F.min}), expected
    )


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        f"g{n}": [float(rng.randint(1, 5)) for _ in range(n)] for n in range(1, 14)
    }
    groups["hot"] = [rng.random() for _ in range(1000)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key string, value double"), "key", "value"
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )
