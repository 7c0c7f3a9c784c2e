"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and a word is a
sequence of digits, ASCII letters and non-ASCII characters. All benchmark word n-grams are compiled
into an automaton that scans each document once, regardless of the number of n-grams. The corpus
is not shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    lit,
    md5,
    pmod,
    size,
    xxhash64,
)

from keelbook.llm.batches import apply_text_udf, whole_text
from keelbook.llm.columns import unique_column_name
from keelbook.operators.keyed import lookup_join, union_by_name
from keelbook.session import checkpoint

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MATCH_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, n_words: long, start: long, end: long>>"
)

# An automaton uses about 500 bytes per benchmark character in each Python worker.
AUTOMATON_CHARS = 500_000


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_chars: int = AUTOMATON_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` for each row.

    `benchmark_df` has an `item_id` and the text `fields`, such as a question and an answer. Each
    field is split into n-grams of `window` words; shorter fields are matched in full. `n_hit`
    counts the words covered by a match. `spans` lists the maximal ranges of matched words, with
    `start` and `end` as code point offsets in the original text. `item_ids` are sorted as strings.

    A benchmark larger than `automaton_chars` characters is sharded across several automata, each
    requiring its own scan. Sharding does not affect the result.

    Null or empty documents have no words and are clean; null or empty items match nothing. Items
    with a null id still match but are omitted from `item_ids`. Texts are never truncated.
    Duplicate items count once, and duplicate rows each get a result. An empty benchmark leaves
    all documents clean, and an empty corpus returns no rows. Other columns are ignored.
    """
    texts_df = docs_df.select("doc_id", "text")
    matches_df = _with_benchmark_matches(
        texts_df, "found", benchmark_df, fields, window, automaton_chars
    )
    n_hit = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    return matches_df.select("doc_id", "found.*").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        (size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_chars: int = AUTOMATON_CHARS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    match_col = unique_column_name(docs_df, "found")
    matches_df = _with_benchmark_matches(
        docs_df, match_col, benchmark_df, fields, window, automaton_chars
    )
    return matches_df.filter(size(col(match_col)["spans"]) == 0).drop(match_col)


def _with_benchmark_matches(
    docs_df: DataFrame,
    match_col: str,
    benchmark_df: DataFrame,
    fields: Sequence[str],
    window: int,
    automaton_chars: int,
) -> DataFrame:
    """Add benchmark matches as the struct column `match_col`.

    Matches from all shards but the first are checkpointed, then merged into the first shard's scan.
    """
    passages = explode(array(*map(whole_text, fields))).alias("passage")
    items_df = benchmark_df.select(col("item_id").cast("string"), passages).distinct()
    total_chars = items_df.agg(F.sum(F.length("passage"))).first()[0]
    n_shards = math.ceil((total_chars or 1) / automaton_chars)
    first_shard, *other_shards = (
        items_df.filter(pmod(xxhash64("item_id", "passage"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    if not other_shards:
        return docs_df.withColumn(match_col, _scan(first_shard, window))

    join_key = unique_column_name(docs_df, "text_digest")
    keyed_df = docs_df.withColumn(join_key, md5("text"))

    def checkpoint_matches(shard: DataFrame) -> DataFrame:
        matches = F.filter(
            array(_scan(shard, window)), lambda match: size(match["spans"]) > 0
        )
        return checkpoint(
            keyed_df.select(join_key, explode(matches).alias(match_col)).distinct()
        )

    prior_matches_df = (
        union_by_name(map(checkpoint_matches, other_shards))
        .groupBy(join_key)
        .agg(collect_list(match_col).alias(match_col))
    )
    return (
        lookup_join(keyed_df, prior_matches_df, join_key)
        .withColumn(match_col, _scan(first_shard, window, col(match_col)))
        .drop(join_key)
    )


def _scan(items_df: DataFrame, window: int, *prior_match_cols: Column) -> Column:
    """Match the text column against `items_df` and merge the result with any prior matches."""
    spark = items_df.sparkSession
    passages = spark.sparkContext.broadcast(frozenset(map(tuple, items_df.collect())))

    def scan_slice(
        texts: pa.Array, prior_matches: pa.Array | None = None
    ) -> list[tuple]:
        automaton = _build_automaton(passages.value, window)
        prior_by_row = (
            [None] * len(texts) if prior_matches is None else prior_matches.to_pylist()
        )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return list(
            zip(
                *(
                    _find_matches(automaton, text, prior or [])
                    for text, prior in zip(encoded, prior_by_row)
                )
            )
        )

    return apply_text_udf(spark, scan_slice, _MATCH_SCHEMA, "text", *prior_match_cols)


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends so that only whole words can match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@lru_cache(maxsize=1)
def _build_automaton(
    passages: frozenset[tuple[str | None, str]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and source item ids."""
    ids_by_ngram = defaultdict(set)
    for item_id, passage in passages:
        if words := passage.encode().translate(_NORMALISATION_TABLE).split():
            for start in range(max(1, len(words) - window + 1)):
                ids_by_ngram[_join_padded(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_ngram.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, prior_matches: list[dict]
) -> tuple:
    words = text.translate(_NORMALISATION_TABLE).split()
    normalised = _join_padded(words)
    matches = list(automaton.iter(normalised)) if len(automaton) else []
    item_ids = {item_id for match in prior_matches for item_id in match["item_ids"]}
    word_spans = [
        (span["first_word"], span["n_words"])
        for match in prior_matches
        for span in match["spans"]
    ]
    if matches:
        # Each match ends on a space, whose index in `spaces` equals the number of preceding words.
        spaces = np.flatnonzero(
            np.frombuffer(normalised.encode("latin-1"), np.uint8) == ord(" ")
        )
        ends = np.searchsorted(spaces, [last_char for last_char, _ in matches]).tolist()
        word_spans += [
            (end - length, length) for end, (_, (length, _)) in zip(ends, matches)
        ]
        item_ids.update(*{matched_ids for _, (_, matched_ids) in matches})
    offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        if word_spans
        else []
    )
    spans = [
        (start, end - start, offsets[start][0], offsets[end - 1][1])
        for start, end in _merge_spans(word_spans)
    ]
    return len(words), sorted(item_ids), spans


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent (start, length) spans into end-exclusive [start, end] pairs."""
    merged: list[list[int]] = []
    for start, length in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    return merged
