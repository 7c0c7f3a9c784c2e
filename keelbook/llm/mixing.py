"""Mixing sources to target weights by capped water-filling, using built-in functions only.

The budget of words is shared by weight, but no source is repeated more than `max_epochs` times:
what a small source cannot take is shared again among the others. A source with 1.4 epochs then
gives every document once, and a seeded draw of them, holding 40% of its words, a second time.
Sources stay in a DataFrame throughout, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from keelbook.llm.columns import unique_column_name
from keelbook.operators.keyed import lookup_join_checkpointed
from keelbook.operators.ordering import number_rows, running_aggregates
from keelbook.session import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """`weights` maps each source to its weight, and leaves out the sources it does not name.

    A sequence of weights is instead dealt to the sources in turn, in code point order with null
    last. `budget` is the size of the mix as a multiple of the corpus.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "weights are needed, and no weight, budget or epochs can be negative"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row: doc_id, `size` in words, its source's `source_size` and `target`, `taken`, `copies`.

    A source's taken words miss its target by at most half of one document. The same recipe gives
    the same mix however the input is partitioned. If the caps cannot fill the budget, every source
    gets its cap.

    Null is a source like any other. A null or empty text has size 0 and is not taken. Texts are
    counted whole. Rows that share a doc_id and source each count, and are drawn together. An empty
    table gives no rows. Other columns are ignored.
    """
    sized = _compute_doc_sizes(docs)
    planned = lookup_join_checkpointed(
        sized, _compute_quotas(sized, recipe), "source_key"
    )
    copies = when(
        col("size") > 0, _copy_count(recipe, "whole_epochs", "last_draw")
    ).otherwise(0)
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows of `docs` with all their columns, each as many times as `plan_mix` takes it."""
    key, whole, last, copy = (
        unique_column_name(docs, name) for name in ("key", "whole", "last", "copy")
    )
    quotas = _compute_quotas(_compute_doc_sizes(docs), recipe).select(
        "source_key", "whole_epochs", "last_draw"
    )
    worded = docs.filter(col("text").rlike(_WORD_PATTERN)).withColumn(
        key, _source_key()
    )
    return (
        lookup_join_checkpointed(worded, quotas.toDF(key, whole, last), key)
        .withColumn(
            copy, explode(array_repeat(lit(0), _copy_count(recipe, whole, last)))
        )
        .drop(key, whole, last, copy)
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add the `target` of each source, given its `source_size` and `weight`.

    Each pass clamps the sources that overflow at the present words per weight, and raises that
    level so that the others absorb the excess. It ends when a pass clamps no further source.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        clamped = weight * level >= cap
        words_left, open_weight = sources.agg(
            F.sum(size) * budget
            - F.sum(when(clamped, size).otherwise(0)) * float(max_epochs),
            F.sum(when(~clamped, weight)),
        ).first()
        if not open_weight or words_left / open_weight <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = words_left / open_weight


def _source_key() -> Column:
    return xxhash64("source", isnull("source"))


def _sampling_hash(recipe: MixConfig) -> Column:
    return xxhash64(lit(recipe.seed), "doc_id")


def _copy_count(recipe: MixConfig, whole_epochs: str, last_draw: str) -> Column:
    return col(whole_epochs) + when(
        _sampling_hash(recipe) <= col(last_draw), 1
    ).otherwise(0)


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
    return checkpoint(
        docs.select(
            "doc_id", "source", _source_key().alias("source_key"), size.alias("size")
        )
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        named = sources.sparkSession.createDataFrame(
            rows, "named string, weight double"
        )
        matches = col("source").cast("string").eqNullSafe(col("named"))
        return sources.join(named, matches, "left").fillna({"weight": 0.0})
    in_order = sources.withColumn("unnamed", isnull("source"))
    turn = (col("place") - 1) % len(weights)
    weight = get(lit([float(weight) for weight in weights]), turn.cast("int"))
    return number_rows(in_order, ["unnamed", "source"], "place").withColumn(
        "weight", weight
    )


def _compute_quotas(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its size, target, `whole_epochs`, and the `last_draw` that gets one copy more.

    Documents are taken in the order of their draws until the fractional epoch is full. That running
    sum spans range slices, so a source of any size is spread over many tasks.
    """
    sources = sized.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = checkpoint(_with_weights(sources, recipe.weights))
    epochs = floor(coalesce(try_divide("target", "source_size"), lit(0))).cast("int")
    targets = water_fill(weighted, recipe.budget, recipe.max_epochs).select(
        "source_key", "source_size", "target", epochs.alias("whole_epochs")
    )
    drawn = sized.groupBy("source_key", _sampling_hash(recipe).alias("draw")).agg(
        F.sum("size").alias("size"), F.sum("size").alias("so_far")
    )
    queue = running_aggregates(drawn, ["source_key"], ["draw"], {"so_far": F.sum})
    words_wanted = col("target") - col("whole_epochs") * col("source_size")
    last_draws = (
        lookup_join_checkpointed(queue, targets, "source_key")
        .filter(col("so_far") - col("size") / 2 < words_wanted)
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return checkpoint(targets.join(last_draws, "source_key", "left"))
