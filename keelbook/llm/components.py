"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n steps. Neighbourhoods are aggregated
rather than collected, so a single component can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from keelbook.operators.keyed import lookup_join_checkpointed
from keelbook.session import checkpoint_narrow


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `df` is an undirected edge list with two columns of node ids. It is read only once.
    """
    endpoints_df = df.toDF("one", "other")
    edges_df = checkpoint_narrow(
        endpoints_df.select(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
        .filter("node > root")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_narrow(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every `node` has exactly one outgoing edge and never appears as a `root`."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return checkpoint_narrow(
        edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join_checkpointed(edges_df, min_neighbours_df, "root")
    return checkpoint_narrow(
        joined_df.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = lookup_join_checkpointed(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        src_node.alias("node"), col("lowest").alias("root")
    ).distinct()
