"""Record linkage from tracker rows to voyages, trained on rows that already have a reference.

The rule-based matcher needs an exact ship and charterer. Here, overlapping blocking keys generate
candidates, so a typo in any one field leaves some key intact, and a logistic regression learns the
weight of each field comparison. Voyages with the same ship, charterer, route and grade form a
voyage set and differ only in cargo quantity (`first_twin` identifies the set, `twins` is its size).
Each set sharing a key with a row is searched by quantity, so a voyage is pruned only in favour of
an equal or better match from its set. A large block size (`lookalikes`) is evidence against a link.

A skewed key, such as a large charterer's usual port and grade, would produce a quadratic number of
pairs, so its voyages use a sort-based search instead. There a voyage is pruned only in favour of
one that shares the key, matches the row on at least the same fields, and is as close in quantity.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    ln,
    lower,
    overlay,
    rank,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keelbook.functions.mapping import explode_records, make_struct
from keelbook.models.regression import FeatureSpec, RidgeRegression
from keelbook.operators.keyed import (
    first_per_key,
    lookup_join,
    lookup_join_checkpointed,
    union_by_name,
    drop_nulls,
)
from keelbook.operators.ordering import running_aggregates
from keelbook.session import checkpoint, run_concurrently, scratch_folder
from keelbook.sources.sinks import write_parquet

# Maximum voyage sets per blocking key for a direct join. Keys with more are treated as skewed.
MAX_DIRECT_SETS = 64

_NAME_COLUMNS = ("charterer", "load", "discharge", "grade")
_BLOCKING_KEYS = (
    ("ship", *_NAME_COLUMNS),
    ("ship", "charterer"),
    ("ship", "charterer", "load"),
    ("ship", "charterer", "discharge"),
    ("ship", "charterer", "grade"),
    ("ship", "load", "discharge"),
    ("charterer", "load", "discharge"),
    ("charterer", "load", "grade"),
    ("charterer", "discharge", "grade"),
    _NAME_COLUMNS,
)
# Fields combined with a ship name variant to form keys that tolerate a one-character typo.
_FUZZY_BLOCKING_KEYS = (("charterer",), ("load", "discharge"))


def learn_links(
    positions: DataFrame, voyages: DataFrame, cutoff: date, min_probability: float = 0.5
) -> DataFrame:
    """Predict the voyage for rows with no reference or a charter date on or after the cutoff.

    The latter serve as a holdout set: their `known_voyage_id` is returned but never trained on.
    """
    charters = first_per_key(
        voyages.select(
            "voyage_id",
            "row_no",
            "cp_date",
            _terms(
                "vessel_name", "discharge_port", "cargo_grade", "cargo_qty_mt"
            ).alias("theirs"),
        ),
        "voyage_id",
    ).withColumnRenamed("row_no", "voyage_row")
    references = charters.selectExpr("voyage_id AS voy_ref", "cp_date")
    rows = (
        lookup_join(positions, references, "voy_ref")
        .filter("voy_ref IS NULL OR cp_date IS NOT NULL")
        .select(
            "row_no",
            "voy_ref",
            "cp_date",
            _terms("vessel", "disch_port", "grade", "qty_mt").alias("ours"),
        )
    )
    materialised = run_concurrently(
        positions.sparkSession,
        {
            "rows": lambda: _materialise(rows.repartition("row_no")),
            "charters": lambda: _materialise(charters.drop("cp_date")),
        },
    )
    is_train = (col("cp_date") < cutoff).eqNullSafe(True)
    feature_cols = _match_features()
    pairs = _materialise(
        _nominees(materialised["rows"], materialised["charters"]).select(
            "row_no",
            "voyage_row",
            is_train.alias("in_history"),
            (col("voyage_id") == col("voy_ref")).alias("is_right"),
            *[value.alias(name) for name, value in feature_cols.items()],
        )
    )
    features = FeatureSpec(
        numbers={name: col(name) for name in feature_cols}, discrete=True
    )
    train_df = pairs.filter("in_history")
    model = RidgeRegression(
        train_df, col("is_right"), features, binary=True, fallback=0.0
    )
    best_matches = (
        model.predict(pairs.filter("NOT in_history"), "probability", decimals=6)
        .filter(col("probability") >= min_probability)
        .groupBy("row_no")
        .agg(
            F.min(struct(-col("probability"), "voyage_row"))["voyage_row"].alias(
                "voyage_row"
            )
        )
    )
    ids = materialised["charters"].selectExpr(
        "voyage_row", "voyage_id AS predicted_voyage_id"
    )
    links = lookup_join(best_matches, ids.hint("merge"), "voyage_row").drop(
        "voyage_row"
    )
    rows_to_link = (
        materialised["rows"]
        .filter(~is_train)
        .selectExpr("row_no", "voy_ref AS known_voyage_id")
    )
    return rows_to_link.join(links, "row_no", "left")


def _materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet, which is far smaller than a checkpoint for strings and flags.

    Spark estimates table size from the compressed files, so large joins need hints to avoid a
    broadcast.
    """
    return write_parquet(rows, scratch_folder(rows.sparkSession))


def _terms(vessel: str, discharge: str, grade: str, tonnes: str) -> Column:
    """Build a struct of a fixture's terms, with the text fields lowercased."""
    return make_struct(
        ship=lower(vessel),
        charterer=lower("charterer"),
        load=lower("load_port"),
        discharge=lower(discharge),
        grade=lower(grade),
        tonnes=col(tonnes),
    )


def _deletion_variants(name: Column) -> Column:
    """Return the name and its single-character deletions. Names one edit apart share a variant."""
    positions = sequence(lit(1), length(name) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(name, lit(""), pos, 1))
    )


def _shared_name_variants(ships: DataFrame) -> DataFrame:
    """Return each `ship` with the hashed variants (`spellings`) it shares with another name."""
    variants = (
        ships.distinct()
        .withColumn("spelling", explode(_deletion_variants(col("ship"))))
        .withColumn("spelling", xxhash64("spelling"))
    )
    return (
        variants.withColumn("names", count("*").over(Window.partitionBy("spelling")))
        .filter("names > 1")
        .groupBy("ship")
        .agg(collect_list("spelling").alias("spellings"))
    )


def _hash_terms(terms: str, fields: tuple[str, ...], *extra_cols: Column) -> Column:
    """Hash the given fields of the `terms` struct, or return null if any of them is null."""
    field_cols = [col(f"{terms}.{name}") for name in fields]
    is_complete = expr(
        " AND ".join(f"{terms}.{name} IS NOT NULL" for name in fields) or "true"
    )
    return when(is_complete, xxhash64(lit(" ".join(fields)), *field_cols, *extra_cols))


def _name_bitmask(fields: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, name in enumerate(_NAME_COLUMNS) if name in fields)


def _keyed(side: DataFrame, terms: str) -> DataFrame:
    """Explode to one row per non-null blocking key.

    Hashing the keys is safe because candidates are compared in full later. `open_names` is a
    bitmask of the fields that can refine the key. It is zero for a key without a ship, because
    refining that key gives another blocking key.
    """

    def build_key(fields: tuple[str, ...], *variant: Column) -> Column:
        refine_mask = (
            _name_bitmask(_NAME_COLUMNS) - _name_bitmask(fields)
            if variant or "ship" in fields
            else 0
        )
        return make_struct(
            key=_hash_terms(terms, fields, *variant), open_names=refine_mask
        )

    def build_fuzzy_keys(variant: Column) -> Column:
        return array(*[build_key(fields, variant) for fields in _FUZZY_BLOCKING_KEYS])

    exact_keys = array(*[build_key(fields) for fields in _BLOCKING_KEYS])
    fuzzy_keys = flatten(transform("spellings", build_fuzzy_keys))
    keys = concat(exact_keys, coalesce(fuzzy_keys, array()))
    return drop_nulls(side.select("*", inline(keys)), "key")


def _find_candidate_sets(rows: DataFrame, voyages: DataFrame) -> DataFrame:
    """Pair each row with its candidate voyage sets and the size of their smallest shared block."""
    voyage_sets = voyages.filter("voyage_row = first_twin")
    set_keys = _keyed(voyage_sets, "terms").select("key", "first_twin", "twins")
    row_keys = _keyed(rows, "ours").select("key", "row_no", "ours.tonnes")
    skewed_keys = checkpoint(
        set_keys.groupBy("key")
        .agg(F.sum("twins").alias("lookalikes"), count("*").alias("sets"))
        .filter(col("sets") > MAX_DIRECT_SETS)
        .drop("sets")
    )
    non_skewed = lookup_join_checkpointed(
        set_keys, skewed_keys, "key", "left_anti"
    ).withColumn("lookalikes", F.sum("twins").over(Window.partitionBy("key")))
    matches = lookup_join_checkpointed(row_keys, skewed_keys, "key", "left_anti").join(
        non_skewed.hint("merge"), "key"
    )
    if not skewed_keys.isEmpty():
        skewed_matches = _match_skewed_keys(rows, voyages, skewed_keys)
        set_sizes = voyage_sets.select("first_twin", "twins").hint("merge")
        matches = union_by_name(
            [matches, lookup_join(skewed_matches, set_sizes, "first_twin")]
        )
    return matches.groupBy("row_no", "tonnes", "first_twin", "twins").agg(
        F.min("lookalikes").alias("lookalikes")
    )


def _match_skewed_keys(
    rows: DataFrame, voyages: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Pair each row with its best-matching voyage sets (`first_twin`) for each skewed key.

    A sub-block (`niche`) is a key plus any subset of the fields that can refine it. The fields a
    voyage shares with a row always form one of the row's sub-blocks, which leaves only quantity
    to search by. Null quantities are handled as in `_best_candidate_voyages`.
    """
    subsets = [
        fields
        for size in range(len(_NAME_COLUMNS))
        for fields in combinations(_NAME_COLUMNS, size)
    ]

    def explode_sub_blocks(side: DataFrame, terms: str) -> DataFrame:
        sub_block_keys = [
            when(
                col("open_names").bitwiseAND(_name_bitmask(fields))
                == _name_bitmask(fields),
                _hash_terms(terms, fields, col("key")),
            )
            for fields in subsets
        ]
        skewed_rows = lookup_join_checkpointed(
            _keyed(side, terms), skewed_keys, "key", "inner"
        )
        return skewed_rows.withColumn(
            "niche", explode(array_compact(array(*sub_block_keys)))
        )

    def build_queries() -> DataFrame:
        exploded = explode_sub_blocks(rows, "ours")
        return _materialise(
            exploded.select("niche", "row_no", "ours.tonnes", "lookalikes")
        )

    def build_cargo_lookup() -> DataFrame:
        grouped = explode_sub_blocks(voyages, "terms").groupBy("niche", "tonnes")
        return _materialise(grouped.agg(F.min("first_twin").alias("voyage_row")))

    steps = {"asked": build_queries, "cargoes": build_cargo_lookup}
    queries, cargoes = run_concurrently(rows.sparkSession, steps).values()
    with_tonnes = drop_nulls(queries, "tonnes")
    first_voyages = cargoes.groupBy("niche").agg(
        F.min("voyage_row").alias("voyage_row")
    )
    return union_by_name(
        [
            lookup_join(
                queries.filter("tonnes IS NULL"), first_voyages, "niche", "inner"
            ),
            _nearest_cargoes(with_tonnes, cargoes, "niche"),
            lookup_join(
                with_tonnes,
                cargoes.filter("tonnes IS NULL").drop("tonnes"),
                "niche",
                "inner",
            ),
        ]
    ).withColumnRenamed("voyage_row", "first_twin")


def _nearest_cargoes(
    matches: DataFrame, cargoes: DataFrame, group_col: str
) -> DataFrame:
    """Find the voyages nearest in quantity below and above each row, within `group_col`.

    Both sides are unioned and sorted in each direction, and a running maximum forward-fills the
    preceding voyage onto each row. Ties on quantity go to the lowest `voyage_row`.
    """

    def explode_sort_keys(side: DataFrame) -> DataFrame:
        tonnes = col("tonnes")
        sort_keys = [
            make_struct(upwards=True, stop=tonnes),
            make_struct(upwards=False, stop=0 - tonnes),
        ]
        return drop_nulls(side, "tonnes").select("*", explode_records(sort_keys))

    candidate = struct("stop", -col("voyage_row"), "voyage_row")
    # A voyage has a null `row_no`, so it sorts before a tracker row with the same quantity.
    forward_filled = running_aggregates(
        union_by_name(
            [
                explode_sort_keys(cargoes).withColumn("passed", candidate),
                explode_sort_keys(matches),
            ]
        ),
        groups=[group_col, "upwards"],
        order=["stop", "row_no", "voyage_row"],
        aggregates={"passed": F.max},
    )
    return drop_nulls(forward_filled, "row_no", "passed").select(
        *matches.columns, "passed.voyage_row"
    )


def _best_candidate_voyages(matches: DataFrame, cargoes: DataFrame) -> DataFrame:
    """Expand each matched voyage set to the `voyage_row` of every viable candidate in it.

    If the row's quantity is null, all voyages in the set tie and the first is used. Voyages with a
    null quantity cannot be ruled out, so the first of them is kept alongside the nearest cargoes.
    """
    needs_search = (col("twins") > 1) & isnotnull("tonnes")
    without_tonnes = first_per_key(
        cargoes.filter("tonnes IS NULL"), "first_twin", "voyage_row"
    )
    return union_by_name(
        [
            matches.filter(~needs_search).withColumn("voyage_row", col("first_twin")),
            _nearest_cargoes(matches.filter(needs_search), cargoes, "first_twin"),
            lookup_join(
                matches.filter(needs_search),
                without_tonnes.drop("tonnes"),
                "first_twin",
                "inner",
            ),
        ]
    )


def _nominees(rows: DataFrame, charters: DataFrame) -> DataFrame:
    """Generate ranked row-voyage candidate pairs with their relative quantity difference."""
    voyages = charters.select(
        "voyage_row", "theirs.tonnes", col("theirs").dropFields("tonnes").alias("terms")
    )
    ships = union_by_name([rows.select("ours.ship"), charters.select("theirs.ship")])
    variants = _materialise(_shared_name_variants(ships))

    def with_variants(side: DataFrame, terms: str) -> DataFrame:
        return lookup_join(side.select("*", f"{terms}.ship"), variants, "ship").drop(
            "ship"
        )

    voyage_sets = voyages.groupBy("terms").agg(
        F.min("voyage_row").alias("first_twin"), count("*").alias("twins")
    )
    steps = {
        "rows": lambda: _materialise(
            with_variants(rows.select("row_no", "ours"), "ours")
        ),
        "voyages": lambda: _materialise(
            with_variants(lookup_join(voyages, voyage_sets, "terms"), "terms")
        ),
    }
    tracker_df, voyage_df = run_concurrently(rows.sparkSession, steps).values()
    cargoes = voyage_df.filter("twins > 1").select("voyage_row", "tonnes", "first_twin")
    candidates = _best_candidate_voyages(
        _materialise(_find_candidate_sets(tracker_df, voyage_df)), cargoes
    ).drop("tonnes")
    relative_diff = F.abs(try_divide("ours.tonnes", "theirs.tonnes") - 1)
    set_window = Window.partitionBy("row_no", "first_twin")
    rank_window = Window.partitionBy("row_no").orderBy(
        desc(_count_matching_terms()), asc_nulls_last(relative_diff)
    )
    return (
        lookup_join(candidates, charters.hint("merge"), "voyage_row", "inner")
        .join(rows.hint("merge"), "row_no")
        .withColumns(
            {
                "gap": relative_diff,
                "smallest_gap": F.min(relative_diff).over(set_window),
                "fit_rank": rank().over(rank_window),
            }
        )
    )


def _count_matching_terms() -> Column:
    """Count the fields on which a row and a voyage match, allowing three edits in the ship name."""
    tracker, voyage = col("ours"), col("theirs")
    similar_ship = levenshtein(tracker["ship"], voyage["ship"], 3) >= 0
    conditions = [
        similar_ship,
        *(tracker[name] == voyage[name] for name in _NAME_COLUMNS),
    ]
    return sum(condition.eqNullSafe(True).cast("int") for condition in conditions)


def _match_features() -> dict[str, Column]:
    tracker = col("ours")
    voyage = col("theirs")
    relative_diff = col("gap")
    conditions = {
        "same_ship": tracker["ship"] == voyage["ship"],
        "similar_ship": levenshtein(tracker["ship"], voyage["ship"], 3) >= 0,
        "mistyped_ship": levenshtein(tracker["ship"], voyage["ship"], 1) >= 0,
        **{f"same_{name}": tracker[name] == voyage[name] for name in _NAME_COLUMNS},
        **{
            f"other_{name}": tracker[name] != voyage[name]
            for name in ("charterer", "grade")
        },
        "same_tonnes": relative_diff == 0,
        "near_tonnes": relative_diff <= 0.03,
        "far_tonnes": relative_diff > 0.15,
        "has_twin": col("twins") > 1,
        "twin_is_nearer": relative_diff > col("smallest_gap"),
        "another_fits_better": col("fit_rank") > 1,
    }
    flags = {name: condition.eqNullSafe(True) for name, condition in conditions.items()}
    return {**flags, "log_lookalikes": ln("lookalikes")}
