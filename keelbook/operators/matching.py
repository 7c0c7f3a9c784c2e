"""Match tracker rows to voyages by scoring the fields they agree on.

A match always has the same vessel and, with the default weights, the same charterer, so these
serve as blocking keys. Nearly all blocks contain only a few voyages and are scored pairwise.
A skewed block, such as that of the placeholder for vessels still to be named, would produce a
quadratic number of pairs, so it uses a sort-based search that gives the same result.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    floor,
    forall,
    inline,
    least,
    lit,
    ln,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from keelbook.functions.mapping import explode_records, make_struct
from keelbook.operators.keyed import semi_join, lookup_join, union_by_name, drop_nulls
from keelbook.operators.ordering import running_aggregates
from keelbook.session import checkpoint
from keelbook.settings import MatchRule

# Maximum number of voyages in a block that is still scored pairwise.
MAX_DIRECT_BLOCK = 256

_TEXT_TERMS = ("charterer", "load_port", "discharge_port", "grade")
_TERMS = (*_TEXT_TERMS, "quantity")


def best_matches(
    positions: DataFrame,
    voyages: DataFrame,
    rule: MatchRule,
    max_direct_block: int = MAX_DIRECT_BLOCK,
) -> DataFrame:
    """Return the best-matching voyage for each tracker row that has a vessel and a charterer.

    Returns `row_no`, `voyage_id`, `score` and `is_ambiguous`. The id and score are null if no
    voyage reaches the threshold. A tie goes to the first voyage in the extract, and is flagged as
    ambiguous if the tied rows have different ids.
    """
    term_sets = _qualifying_term_sets(rule)
    block_keys = [
        "vessel",
        *[term for term in _TEXT_TERMS if all(term in terms for terms in term_sets)],
    ]
    queries = _prepare_positions(positions)
    candidates = drop_nulls(_prepare_voyages(voyages), *block_keys)
    skewed_blocks = checkpoint(
        candidates.groupBy(*block_keys).count().filter(col("count") > max_direct_block)
    )
    if not term_sets or skewed_blocks.isEmpty():
        return _select_best_candidates(
            _score_pairs(queries, candidates, block_keys, rule)
        )
    direct_scores = _score_pairs(
        queries,
        lookup_join(candidates, skewed_blocks, block_keys, "left_anti"),
        block_keys,
        rule,
    )
    skewed_scores = _search_sorted(
        checkpoint(
            lookup_join(queries, skewed_blocks, block_keys, "left_semi").repartition(
                "row_no"
            )
        ),
        checkpoint(
            lookup_join(candidates, skewed_blocks, block_keys, "left_semi").repartition(
                "voyage_row"
            )
        ),
        rule,
    )
    return _select_best_candidates(union_by_name([direct_scores, skewed_scores]))


def evaluate_match_accuracy(
    positions: DataFrame, voyages: DataFrame, rule: MatchRule
) -> DataFrame:
    """Evaluate the rule on rows with a known voyage, grouped by best score (0 if unmatched)."""
    labeled = semi_join(
        positions, voyages.select(col("voyage_id").alias("voy_ref")), "voy_ref"
    )
    return (
        best_matches(labeled, voyages, rule)
        .join(positions.select("row_no", "voy_ref"), "row_no")
        .groupBy(coalesce("score", lit(0)).alias("score"))
        .agg(
            count("*").alias("positions"),
            count_if(col("voyage_id") == col("voy_ref")).alias("correct"),
            count_if("is_ambiguous").alias("ambiguous"),
        )
    )


def _qualifying_term_sets(rule: MatchRule) -> dict[tuple[str, ...], int]:
    """Map each set of matching terms that reaches the threshold to its score."""
    scores = {
        terms: rule.vessel + sum(getattr(rule, term) for term in terms)
        for size in range(len(_TERMS) + 1)
        for terms in combinations(_TERMS, size)
    }
    return {terms: score for terms, score in scores.items() if score >= rule.threshold}


def _comparable_load_port() -> Column:
    """Coalesce null load ports to an empty string so that they match, unlike null grades."""
    return coalesce("load_port", lit("")).alias("load_port")


def _prepare_positions(positions: DataFrame) -> DataFrame:
    return drop_nulls(positions, "vessel_raw", "charterer").select(
        "row_no",
        "vessel",
        "charterer",
        _comparable_load_port(),
        col("disch_port").alias("discharge_port"),
        "grade",
        col("qty_mt").alias("quantity"),
    )


def _prepare_voyages(voyages: DataFrame) -> DataFrame:
    return drop_nulls(voyages, "voyage_id").select(
        col("row_no").alias("voyage_row"),
        "voyage_id",
        col("vessel_name").alias("vessel"),
        "charterer",
        _comparable_load_port(),
        "discharge_port",
        col("cargo_grade").alias("grade"),
        col("cargo_qty_mt").alias("quantity"),
    )


def _quantity_within_tolerance(
    voyage_qty: Column, position_qty: Column, rule: MatchRule
) -> Column:
    relative_diff = try_divide(F.abs(voyage_qty - position_qty), voyage_qty)
    return (voyage_qty > 0) & (relative_diff <= rule.quantity_tolerance)


def _candidate_summary() -> list[Column]:
    """Return a voyage's initial aggregation state: first voyage, minimum id and maximum id."""
    return [
        struct("voyage_row", "voyage_id").alias("first"),
        col("voyage_id").alias("lowest_id"),
        col("voyage_id").alias("highest_id"),
    ]


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce each row's scored summaries to its best match. A null score means no candidate."""
    has_match = col("score").isNotNull()
    best = candidates.groupBy("row_no").agg(
        F.min(when(has_match, struct(-col("score"), "first"))).alias("winner"),
        F.min(when(has_match, struct(-col("score"), "lowest_id"))).alias("low"),
        F.max(when(has_match, struct("score", "highest_id"))).alias("high"),
    )
    return best.select(
        "row_no",
        "winner.first.voyage_id",
        "high.score",
        (~col("low.lowest_id").eqNullSafe(col("high.highest_id"))).alias(
            "is_ambiguous"
        ),
    )


def _score_pairs(
    queries: DataFrame, candidates: DataFrame, block_keys: list[str], rule: MatchRule
) -> DataFrame:
    """Score each tracker row against the voyages in its block, keeping unmatched rows."""
    compared_terms = [term for term in _TERMS if term not in block_keys]
    score = lit(sum(getattr(rule, term) for term in block_keys))
    for term in compared_terms:
        candidate_col = col(f"offered_{term}")
        query_col = col(term)
        is_match = (
            _quantity_within_tolerance(candidate_col, query_col, rule)
            if term == "quantity"
            else candidate_col == query_col
        )
        score += when(is_match, getattr(rule, term)).otherwise(0)
    renamed = candidates.withColumnsRenamed(
        {term: f"offered_{term}" for term in compared_terms}
    )
    pairs = lookup_join(queries, renamed, block_keys, where=score >= rule.threshold)
    match_score = when(col("voyage_id").isNotNull(), score)
    return pairs.select("row_no", match_score.alias("score"), *_candidate_summary())


def _search_sorted(
    queries: DataFrame, candidates: DataFrame, rule: MatchRule
) -> DataFrame:
    """Summarise the matching voyages per row and qualifying term set, without a pairwise join.

    Text terms form a signature that must be equal on both sides. That leaves the quantity, which
    must lie in a range of fixed relative width. Quantities are binned into log-scale buckets
    slightly narrower than that, so a range covers the top of one bucket and the bottom of the
    next, or rarely the next two. Each part is then a running aggregate over a bucket's voyages,
    in ascending or descending order.
    """
    tolerance = rule.quantity_tolerance
    quantity = col("quantity")
    bucket_width = 0.99 * math.log((1 + tolerance) / (1 - tolerance))

    def bucket(qty: Column) -> Column:
        return floor(ln(qty) / bucket_width)

    def ascending_key(bucket_id: Column, qty: Column) -> Column:
        return make_struct(cell=bucket_id, direction=1, stop=qty)

    def descending_key(qty: Column) -> Column:
        return make_struct(cell=bucket(qty), direction=-1, stop=-qty)

    def matching_values_near(bound: Column) -> Column:
        """Return the doubles near a bound that pass the tolerance check under float rounding."""
        bound = least(bound, lit(sys.float_info.max))
        nearby = transform(
            sequence(lit(-8), lit(8)), lambda n: bound + bound / 2**53 * n
        )
        return F.filter(
            nearby, lambda qty: _quantity_within_tolerance(qty, quantity, rule)
        )

    low, high = col("low"), col("high")
    query_ranges = queries.withColumns(
        {
            "low": array_min(matching_values_near(quantity / (1 + tolerance))),
            "high": array_max(matching_values_near(quantity / (1 - tolerance))),
        }
    )
    upper_keys = transform(
        sequence(bucket(low) + 1, bucket(high)), lambda n: ascending_key(n, high)
    )
    query_entries = _expand_search_entries(
        query_ranges, array_append(upper_keys, descending_key(low)), rule, "row_no"
    )
    candidate_entries = _expand_search_entries(
        candidates,
        array(ascending_key(bucket(quantity), quantity), descending_key(quantity)),
        rule,
        "voyage_row",
        *_candidate_summary(),
    )
    # A voyage has a null `row_no`, so it sorts before a tracker row with the same `stop` value.
    running = running_aggregates(
        union_by_name([candidate_entries, query_entries]),
        groups=["way", "signature", "cell", "direction"],
        order=["stop", "row_no", "voyage_row"],
        aggregates={"first": F.min, "lowest_id": F.min, "highest_id": F.max},
    )
    return drop_nulls(running, "row_no", "first").select(
        "row_no", "score", "first", "lowest_id", "highest_id"
    )


def _expand_search_entries(
    df: DataFrame,
    quantity_keys: Column,
    rule: MatchRule,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Explode each row into its sort-based search entries for every qualifying term set."""
    term_sets = explode_records(
        make_struct(
            way=term_set_id,
            score=score,
            needs_quantity="quantity" in terms,
            signature=array("vessel", *[term for term in terms if term != "quantity"]),
        )
        for term_set_id, (terms, score) in enumerate(
            _qualifying_term_sets(rule).items()
        )
    )
    wildcard_keys = array(
        make_struct(cell=lit(0).cast("bigint"), direction=0, stop=0.0)
    )
    search_keys = when(~col("needs_quantity"), wildcard_keys).when(
        col("quantity") > 0, quantity_keys
    )
    return (
        df.select("*", term_sets)
        .filter(forall("signature", lambda value: value.isNotNull()))
        .select("way", "score", "signature", inline(search_keys), *passthrough_cols)
    )
