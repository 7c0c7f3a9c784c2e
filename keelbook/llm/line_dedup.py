"""Remove exact and near-duplicate lines by edit distance, using only built-in Spark functions.

A variant of a line has `max_edits` gap markers, each replacing zero or one character. Two lines
are within `max_edits` edits if and only if they share a variant: a substitution deletes a
character from both lines, an insertion from one. Because the gaps are part of the variant, all
lines that share a variant are near duplicates of each other. Each line is therefore compared only
with the earliest in its group, which avoids an all-pairs comparison. The same approach works on
words instead of characters, and finds duplicates of long lines that differ by whole words.

Each line has many variants, so two lossless prefilters run first. Exact duplicates are reduced to
their first occurrence. Each line is then split into `max_edits + 1` segments, at least one of which
survives the edits, so a line that shares no segment with another needs no variants.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lag,
    least,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keelbook.functions.mapping import evaluate_once, explode_records, make_struct
from keelbook.operators.keyed import lookup_join
from keelbook.operators.ordering import number_rows
from keelbook.session import checkpoint, scratch_folder, shuffle_partitions
from keelbook.sources.sinks import write_parquet

# Lines never contain a newline, so it is safe to use as the gap marker.
_GAP_MARKER = "\n"
_CHUNK_CHARS = 64
_DOCUMENT_KEY = ["without_id", "doc_order", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, max_word_edits: int = 0, min_words: int = 8
) -> DataFrame:
    """Remove lines that equal an earlier line or are within `max_edits` character edits of one.

    If `max_word_edits` is set, two lines of at least `min_words` words each are also near
    duplicates when they are within that many word substitutions, insertions or deletions, ignoring
    spacing. Shorter lines use only character edits, since one word can change their meaning.

    Lines are split on "\\n" and ordered by (doc_id, line number). An earlier line counts as a match
    even if it is itself removed. Returns one row per input row: doc_id, the remaining `text`,
    `n_lines`, and the number of exact (`n_repeated`) and near (`n_near`) duplicates removed.

    Whitespace-only lines are preserved as formatting and not counted. Null text stays null, and
    text with all lines removed becomes empty. Lines are never truncated; with one edit, the cost is
    linear in line length. Identical rows are treated as one document and get the same result.
    Different texts with the same doc_id are ordered by hash, and null ids sort last. Empty input
    returns no rows. Other columns are ignored.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    if max_word_edits < 0:
        raise ValueError("max_word_edits must not be negative")
    if max_word_edits and min_words <= 2 * max(max_edits, max_word_edits):
        raise ValueError("min_words must be more than twice the number of edits")
    texts = docs.select(
        "text",
        isnull("doc_id").alias("without_id"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_order"),
        F.hash("text").alias("text_hash"),
    )
    lines = texts.select(*_DOCUMENT_KEY, posexplode(_lines()).alias("line_no", "line"))
    lines = lines.filter(_is_non_blank(col("line")))
    line_hashes = {
        f"line_hash_{seed}": xxhash64(lit(seed), "line") for seed in range(2)
    }

    hashed_lines = lines.withColumns(line_hashes).withColumn(
        "place", struct(*_LINE_KEY)
    )
    first_occurrences = write_parquet(
        _with_segments(hashed_lines, max_edits, max_word_edits, min_words)
        .groupBy(*line_hashes, "segments")
        .agg(F.min("place").alias("first"), (count("*") > 1).alias("repeated"))
        .select(*line_hashes, "segments", "first.*", "repeated"),
        scratch_folder(docs.sparkSession),
    )
    repeated = first_occurrences.filter("repeated").select(
        *line_hashes, struct(*_LINE_KEY).alias("first")
    )
    exact_duplicates = lookup_join(
        hashed_lines, repeated, list(line_hashes), "inner"
    ).filter("place > first")

    # Both joins below need all of these columns, so they reuse the same shuffle.
    partitioned_texts = texts.repartition(
        shuffle_partitions(docs.sparkSession), *_DOCUMENT_KEY
    )
    candidates = number_rows(
        checkpoint(_find_candidate_lines(first_occurrences, _LINE_KEY)),
        _LINE_KEY,
        "rank",
    )
    ranked_lines = _with_line_text(candidates, partitioned_texts)
    duplicate_ranks = _find_char_near_duplicates(ranked_lines, max_edits)
    if max_word_edits:
        duplicate_ranks = duplicate_ranks.unionByName(
            _find_word_near_duplicates(ranked_lines, max_word_edits, min_words)
        )
    near_duplicates = candidates.join(duplicate_ranks, "rank", "left_semi")

    removals = (
        exact_duplicates.select("place.*", lit(False).alias("near"))
        .unionByName(near_duplicates.select(*_LINE_KEY, lit(True).alias("near")))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("removed"), count_if("near").alias("n_near"))
    )
    return _drop_duplicate_lines(
        partitioned_texts.join(removals, _DOCUMENT_KEY, "left")
    )


def _lines() -> Column:
    return split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r")) != ""


def _split_words(line: str) -> Column:
    return array_remove(split(line, r"\s"), "")


def _with_segments(
    lines: DataFrame, max_edits: int, max_word_edits: int, min_words: int
) -> DataFrame:
    """Add `segments`, an array of blocking keys. Any two near-duplicate lines share at least one.

    For two long lines, word segments cover both edit limits. A character edit can merge two words,
    so one word is skipped between segments to ensure that each edit affects at most one segment.
    """
    char_segments = _character_segments(max_edits)
    if not max_word_edits:
        return lines.withColumn("segments", char_segments)
    n_words = array_size("words")
    edit_limit = max(max_edits, max_word_edits)
    word_segments = _segment_keys(
        n_words, partial(F.slice, "words"), edit_limit, between=1
    )
    segments = (
        when(n_words < min_words, char_segments)
        .when(n_words < min_words + max_edits, concat(char_segments, word_segments))
        .otherwise(word_segments)
    )
    tokenized = lines.withColumn("words", evaluate_once(_split_words("line")))
    return tokenized.withColumn("segments", segments)


def _character_segments(max_edits: int) -> Column:
    return _segment_keys(F.length("line"), partial(substring, "line"), max_edits)


def _segment_keys(
    size: Column,
    slice_fn: Callable[[Column, Column], Column],
    max_edits: int,
    between: int = 0,
) -> Column:
    """Hash the line's segments and every slice that could match a near duplicate's segment.

    If a near duplicate is `length_diff` characters or words shorter, then for some i its segment i
    is intact and shifted by at most i from the start and at most `max_edits - i` from the end.
    """
    n_segments = max_edits + 1
    keys = []
    for length_diff in range(n_segments):
        length = size - length_diff
        for i in range(n_segments):
            start, end = ((length * (j / n_segments)).cast("int") for j in (i, i + 1))
            width = end - start - (between if i < max_edits else 0)
            min_shift = max(-i, length_diff - max_edits + i)
            max_shift = min(i, length_diff + max_edits - i)
            for shift in range(min_shift, max_shift + 1):
                keys.append(
                    xxhash64(length, lit(i), slice_fn(start + shift + 1, width))
                )
    return array(*keys)


def _find_candidate_lines(lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """Return the distinct `id_cols` of lines that share a segment key with another line."""
    keys = lines.select(*id_cols, explode(array_distinct("segments")).alias("key"))
    shared_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    return (
        lookup_join(keys, shared_keys, "key", "left_semi").select(*id_cols).distinct()
    )


def _with_line_text(candidates: DataFrame, partitioned_texts: DataFrame) -> DataFrame:
    """Return the `rank` and `line` of each candidate, partitioned by rank.

    Both columns are non-nullable. Otherwise Spark would push a different null filter into each
    consumer's copy of this plan, preventing shuffle reuse.
    """
    candidates_by_doc = candidates.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("line_no", "rank")).alias("all")
    )

    def with_line(candidate: Column) -> Column:
        return make_struct(
            rank=candidate["rank"], line=get("lines", candidate["line_no"])
        )

    return (
        partitioned_texts.join(candidates_by_doc, _DOCUMENT_KEY)
        .select("all", evaluate_once(_lines()).alias("lines"))
        .select(inline(transform("all", with_line)))
        .fillna({"rank": 0, "line": ""})
        .repartition(shuffle_partitions(partitioned_texts.sparkSession), "rank")
        .distinct()
    )


def _find_char_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ranks of lines within `max_edits` character edits of an earlier line."""
    # Skip character variants for lines that share only word segments.
    segmented = candidates.withColumn("segments", _character_segments(max_edits))
    lines = candidates.join(_find_candidate_lines(segmented, ["rank"]), "rank")
    # Lines are distinct, so a key has at most one row for each choice of deleted characters.
    variants = _char_variant_keys(lines, max_edits).repartition("key")
    pairs = _with_pair_text(
        variants.join(_min_rank_per_shared_key(variants), "key"), candidates
    )
    return pairs.filter(
        _within_edit_distance(col("line"), col("other"), max_edits)
    ).select("rank")


def _find_word_near_duplicates(
    candidates: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ranks of long lines within `max_edits` word edits of an earlier long line."""
    lines = candidates.select(
        "rank", evaluate_once(_split_words("line")).alias("words")
    )
    variants = _word_variant_keys(
        lines.filter(array_size("words") >= min_words), max_edits
    )
    # Any number of distinct words can fill the same gap, so this join key may be skewed.
    pairs = _with_pair_text(
        lookup_join(variants, _min_rank_per_shared_key(variants), "key", "inner"),
        candidates,
    )
    return _filter_by_word_distance(pairs, max_edits)


def _min_rank_per_shared_key(variants: DataFrame) -> DataFrame:
    """Return the minimum rank, as `earlier`, for each key shared by multiple lines."""
    return (
        variants.groupBy("key")
        .agg(F.min("rank").alias("earlier"), F.max("rank").alias("latest"))
        .filter("earlier < latest")
    )


def _with_pair_text(matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct (`rank`, `earlier`) pairs with their text as `line` and `other`."""
    pairs = matches.filter("earlier < rank").select("rank", "earlier").distinct()
    earlier_lines = candidates.select(
        col("rank").alias("earlier"), col("line").alias("other")
    )
    return lookup_join(
        pairs.join(candidates, "rank"), earlier_lines, "earlier", "inner"
    )


def _char_variant_keys(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return `rank` and a hash `key` for each character-level variant of each line.

    A key is the XOR of the hashes of the variant's indexed chunks. The last gap changes one chunk,
    and either leaves later chunks in place (a character was deleted) or shifts them by one (no
    deletion). Each key can therefore be derived from cumulative XORs by hashing just one chunk.
    """
    lines = candidates
    for _ in range(max_edits - 1):
        lines = _explode_gaps(lines, F.length("line") + 1)
        lines = lines.select("rank", _with_gap("line").alias("line")).distinct()

    # If the last chunk is full, a trailing empty chunk is needed for a gap at the end of the line.
    n_chunks = (F.length("line") / _CHUNK_CHARS).cast("int") + 1
    chunks = lines.withColumn("variant", xxhash64("line")).select(
        "rank",
        "variant",
        posexplode(F.slice(_split_chunks(col("line")), 1, n_chunks)).alias(
            "chunk_no", "chunk"
        ),
    )

    def hash_chunk(chunk: Column) -> Column:
        """Hash a chunk. Empty chunks hash to zero, so a trailing one does not affect the key."""
        chunk_hash = xxhash64("chunk_no", substring(chunk, 1, _CHUNK_CHARS))
        return chunk_hash.bitwiseXOR(xxhash64("chunk_no", lit("")))

    window = Window.partitionBy("rank", "variant").orderBy("chunk_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_char = substring(lag("chunk", 1, "").over(window), -1, 1)
    unshifted_hash = col("still")
    shifted_hash = col("moved")
    contexts = chunks.withColumns(
        {
            "still": hash_chunk(col("chunk")),
            "moved": hash_chunk(concat(carry_char, "chunk")),
        }
    ).select(
        "rank",
        "chunk_no",
        "chunk",
        unshifted_hash.bitwiseXOR(bit_xor(unshifted_hash).over(full_window)).alias(
            "others_still"
        ),
        unshifted_hash.bitwiseXOR(
            bit_xor(unshifted_hash.bitwiseXOR(shifted_hash)).over(running_window)
        )
        .bitwiseXOR(bit_xor(shifted_hash).over(full_window))
        .alias("later_moved"),
    )
    gaps = _explode_gaps(contexts, least(F.length("chunk") + 1, lit(_CHUNK_CHARS)))
    context_hash = when(col("deleted") == 1, col("others_still")).otherwise(
        col("later_moved")
    )
    return gaps.select(
        "rank",
        xxhash64(context_hash.bitwiseXOR(hash_chunk(_with_gap("chunk")))).alias("key"),
    )


def _word_variant_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return `rank` and a hash `key` for each variant of each line's `words`.

    A key is the XOR of the hashes of the words before the last gap, indexed from the start, and of
    the words after it, indexed from the end. Both are computed as cumulative XORs.
    """
    n_words, gap = array_size("words"), col("gap")
    for _ in range(max_edits - 1):
        prefix = F.slice("words", 1, gap - 1)
        suffix = F.slice("words", gap + col("deleted"), n_words)
        words_with_gap = concat(prefix, lit([_GAP_MARKER]), suffix)
        lines = (
            _explode_gaps(lines, n_words + 1)
            .select("rank", words_with_gap.alias("words"))
            .distinct()
        )

    # Append an empty word to allow a gap at the end of the line.
    words = lines.withColumns(
        {"variant": xxhash64("words"), "end": n_words + 1}
    ).select(
        "rank",
        "variant",
        "end",
        posexplode(array_append("words", "")).alias("word_no", "word"),
    )
    window = Window.partitionBy("rank", "variant").orderBy("word_no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_hash = xxhash64("word_no", "word")
    backward_hash = xxhash64(col("word_no") - col("end"), "word")
    prefix_correction = coalesce(
        bit_xor(forward_hash.bitwiseXOR(backward_hash)).over(preceding_window), lit(0)
    )
    gaps = words.withColumn(
        "kept", prefix_correction.bitwiseXOR(bit_xor(backward_hash).over(full_window))
    )
    keys = [
        xxhash64(key) for key in (col("kept"), col("kept").bitwiseXOR(backward_hash))
    ]
    return gaps.select("rank", explode(array(*keys)).alias("key"))


def _explode_gaps(df: DataFrame, n_positions: Column) -> DataFrame:
    """Explode each row over `gap` positions 1 to `n_positions` and `deleted` counts 0 and 1."""
    gaps = df.withColumn("gap", explode(sequence(lit(1), n_positions)))
    return gaps.withColumn("deleted", explode(lit([0, 1])))


def _with_gap(text_col: str) -> Column:
    return overlay(text_col, lit(_GAP_MARKER), "gap", "deleted")


def _split_chunks(text: Column) -> Column:
    """Split text into chunks of up to `_CHUNK_CHARS` characters, plus a trailing empty chunk."""
    return regexp_extract_all(text, lit(f"(?s).{{0,{_CHUNK_CHARS}}}"), 0)


def _within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two lines is at most `max_edits`.

    `levenshtein` is quadratic even with a threshold, so trim the common prefix and suffix first.
    """

    def common_prefix_length(left: Column, right: Column) -> Column:
        chunk_matches = zip_with(
            _split_chunks(left), _split_chunks(right), lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(chunk_matches, False).cast("int") - 1) * _CHUNK_CHARS

    prefix_len = common_prefix_length(line, other)
    max_suffix_len = least(F.length(line), F.length(other)) - prefix_len
    suffix_len = least(
        common_prefix_length(reverse(line), reverse(other)), max_suffix_len
    )
    trimmed = [
        substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    ]
    return levenshtein(*trimmed, max_edits) >= 0


def _filter_by_word_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return the ranks of pairs whose word-level edit distance is at most `max_edits`.

    Each iteration skips the common prefix and tries all three edits on the first mismatched word.
    """

    def slice_suffix(words_col: str, n_dropped: int) -> Column:
        return F.slice(words_col, col("differs") + n_dropped, array_size(words_col))

    suffixes = pairs.select(
        "rank",
        explode_records(
            [make_struct(line=_split_words("line"), other=_split_words("other"))]
        ),
    )
    word_matches = zip_with("line", "other", lambda a, b: a.eqNullSafe(b))
    first_mismatch = array_position(array_append(word_matches, False), False).cast(
        "int"
    )
    edits = [
        make_struct(
            line=slice_suffix("line", line_skip),
            other=slice_suffix("other", other_skip),
        )
        for line_skip, other_skip in ((1, 1), (0, 1), (1, 0))
    ]
    for _ in range(max_edits):
        suffixes = suffixes.withColumn("differs", first_mismatch).select(
            "rank", explode_records(edits)
        )
    return suffixes.filter(col("line") == col("other")).select("rank")


def _drop_duplicate_lines(texts: DataFrame) -> DataFrame:
    removed_indices = coalesce("removed", array().cast("array<int>"))
    n_near = coalesce("n_near", lit(0))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), removed_indices
    )
    n_lines = coalesce(array_size(F.filter("lines", _is_non_blank)), lit(0))
    return texts.withColumn("lines", evaluate_once(_lines())).select(
        when(~col("without_id"), col("doc_order")).alias("doc_id"),
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        n_lines.cast("long").alias("n_lines"),
        (array_size(removed_indices) - n_near).alias("n_repeated"),
        n_near.alias("n_near"),
    )
