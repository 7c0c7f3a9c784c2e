"""Graph analytics on the port network formed by the fleet's movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide

from keelbook.functions.mapping import explode_records, make_struct
from keelbook.functions.numbers import total
from keelbook.functions.text import is_missing, is_sts
from keelbook.operators.keyed import first_per_key, lookup_join, union_by_name
from keelbook.session import checkpoint

_STEPS_PER_CHECKPOINT = 4
_MAX_CHECKPOINTS = 200


def count_port_movements(voyages: DataFrame) -> DataFrame:
    """Count laden and ballast movements between distinct ports, excluding missing and STS ones."""

    def is_port(name: str) -> Column:
        return ~is_missing(name) & ~is_sts(name)

    voyage_ports = voyages.select(
        "voyage_id", "row_no", "ballast_origin", "load_port", "discharge_port"
    )
    legs = explode_records(
        [
            make_struct(origin=col("ballast_origin"), destination=col("load_port")),
            make_struct(origin=col("load_port"), destination=col("discharge_port")),
        ]
    )
    return (
        first_per_key(voyage_ports, "voyage_id")
        .select(legs)
        .filter(is_port("origin") & is_port("destination"))
        .filter(col("origin") != col("destination"))
        .groupBy("origin", "destination")
        .agg(count("*").alias("moves"))
    )


def compute_port_pagerank(
    moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of each port, with movement counts as edge weights.

    Dangling nodes (ports without departures) distribute their score evenly across all ports.
    Iterates until the scores, which sum to 1, change by less than `tolerance` in L1 norm. The
    base score that every port receives is updated per checkpoint rather than per iteration,
    which converges to the same solution and lets several iterations run as one query.
    """
    moves = checkpoint(moves)
    endpoints = explode_records(
        [
            make_struct(port=col("origin"), departures=col("moves"), arrivals=0),
            make_struct(port=col("destination"), departures=0, arrivals=col("moves")),
        ]
    )
    ports = (
        moves.select(endpoints)
        .groupBy("port")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    port_count = ports.count()
    if not port_count:
        return ports.withColumn("score", lit(0.0))
    weighted_edges = lookup_join(
        moves.withColumnRenamed("origin", "port"), ports, "port"
    ).selectExpr("port", "destination", "moves / departures AS share")
    # A null-weight self-loop keeps a port without arrivals in the result of each iteration.
    edges = checkpoint(
        union_by_name([weighted_edges, ports.selectExpr("port", "port AS destination")])
    )

    ranks = ports.withColumn("score", lit(1 / port_count))
    base_score = (1 - damping) / port_count
    for _ in range(_MAX_CHECKPOINTS):
        scores = ranks.select("port", "score")
        for _ in range(_STEPS_PER_CHECKPOINT):
            inflow = total(col("score") * col("share"))
            scores = (
                lookup_join(edges, scores, "port")
                .groupBy(col("destination").alias("port"))
                .agg((base_score + damping * inflow).alias("score"))
            )
        updated = checkpoint(
            ranks.withColumnRenamed("score", "previous").join(scores, "port")
        )
        total_mass, dangling_mass, delta = updated.agg(
            F.sum("score"),
            total("score", where=col("departures") == 0),
            F.sum(F.abs(col("score") - col("previous"))),
        ).first()
        ranks = updated.drop("previous").withColumn("score", col("score") / total_mass)
        if delta < tolerance:
            return ranks
        base_score = (1 - damping + damping * dangling_mass / total_mass) / port_count
    raise RuntimeError(f"port scores did not settle to within {tolerance}")


def compute_lane_values(voyages: DataFrame, min_voyages: int = 2) -> DataFrame:
    """Compute each lane's mean earnings per voyage in excess of the fleet's daily rate.

    A lane runs from one open position to the next: from the ballast origin to the discharge port.
    """
    lane_totals = checkpoint(
        voyages.groupBy(
            col("ballast_origin").alias("port"),
            col("discharge_port").alias("next_port"),
        ).agg(
            count("*").alias("voyages"),
            F.sum("net_result_usd").alias("net"),
            F.sum("total_days").alias("days"),
        )
    )
    fleet_rate = lane_totals.agg(try_divide(F.sum("net"), F.sum("days"))).first()[0]
    surplus = col("net") - col("days") * lit(fleet_rate)
    return lane_totals.filter(
        (col("voyages") >= min_voyages) & ~is_sts("port") & ~is_sts("next_port")
    ).select("port", "next_port", (surplus / col("voyages")).alias("worth"))


def compute_best_sequences(lanes: DataFrame, max_voyages: int = 6) -> DataFrame:
    """Compute the maximum total value of up to `max_voyages` consecutive lanes from each port.

    Uses backward dynamic programming with one best value per port and step, so sequences are
    never enumerated.
    """
    lane_values = lanes.withColumn("onward", lit(0.0))
    path_value = col("worth") + greatest("onward", lit(0.0))
    for _ in range(max_voyages - 1):
        best_by_port = lane_values.groupBy(col("port").alias("next_port")).agg(
            F.max(path_value).alias("onward")
        )
        lane_values = lookup_join(lanes, best_by_port, "next_port")
    return lane_values.groupBy("port").agg(
        count("*").alias("lanes"),
        F.max("worth").alias("best_lane_usd"),
        F.max(path_value).alias("best_sequence_usd"),
    )
