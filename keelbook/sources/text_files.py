"""Parse CSV records and log lines from chunked text files using only built-in functions.

Spark's CSV source cannot split a file with multiline values, number the records in a file or map
columns using each file's own header. This module represents a file as chunks that end at line
breaks: rows of `file_key`, `piece_no` (any value that sorts in file order) and `piece`, which is
null for invalid UTF-8. Chunks are parsed independently, and only their summaries go through the
per-file window functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    lag,
    last,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from keelbook.functions.mapping import evaluate_once, make_struct, translate
from keelbook.functions.text import WHITESPACE
from keelbook.operators.keyed import lookup_join_checkpointed, union_by_name
from keelbook.session import checkpoint

CHUNK_CHARS = 1 << 18

# A field is quoted only if it starts with a quote. Inside it, quotes are escaped by doubling.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_RECORD = rf'^(?:{_FIELD},)*+"{_QUOTED}\z'


def split_into_chunks(files_df: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Split rows of `file_key` and `file_bytes` into text chunks, stripping any byte-order mark."""
    text = regexp_replace(
        try_validate_utf8(col("file_bytes").cast("string")), "^\ufeff", ""
    )
    chunks = regexp_extract_all(text, lit(rf"(?s).{{1,{chunk_chars}}}+[^\n]*+\n?"), 0)
    chunks_or_null = coalesce(chunks, array(lit(None).cast("string")))
    return files_df.select(
        "file_key", posexplode(chunks_or_null).alias("piece_no", "piece")
    )


def parse_log_lines(chunks_df: DataFrame) -> DataFrame:
    """Return `file_key`, 1-based `line_no` and `raw_line`; a non-UTF-8 file yields one null row."""
    lines = regexp_extract_all("piece", lit(r"(?!\z)([^\n]*+)\n?"))
    lines_df = checkpoint(
        chunks_df.select("file_key", "piece_no", lines.alias("lines"))
    )
    counts_df = lines_df.select(
        "file_key", "piece_no", array_size("lines").alias("count")
    )
    offsets_df, undecodable_df = _compute_chunk_offsets(counts_df)
    exploded_df = lines_df.join(offsets_df, ["file_key", "piece_no"]).select(
        "file_key", "before", posexplode("lines").alias("place", "raw_line")
    )
    line_no = (col("before") + col("place") + 1).alias("line_no")
    return union_by_name(
        [exploded_df.select("file_key", line_no, "raw_line"), undecodable_df]
    )


def parse_csv_records(chunks_df: DataFrame) -> DataFrame:
    """Return `file_key`, `record_no` and `fields`; a non-UTF-8 file yields one null row.

    The header is record 0, and empty lines are skipped. A chunk may start inside or outside a
    quoted field, so it is summarised for both cases and the actual quote state is resolved from
    the file's summaries. The few records that span chunks are reassembled.
    """
    quote_prefixed = concat(lit('"'), "piece")
    summaries_df = checkpoint(
        chunks_df.repartition("file_key", "piece_no")
        .withColumn("outside", evaluate_once(_records(col("piece"))))
        .withColumn("inside", evaluate_once(_records(quote_prefixed)))
        .withColumns({state: _summary(state) for state in ("outside", "inside")})
    )
    offsets_df, undecodable_df = _compute_chunk_offsets(
        _resolve_quote_state(summaries_df.drop("piece"))
    )
    resolved_df = summaries_df.select("file_key", "piece_no", "piece").join(
        offsets_df, ["file_key", "piece_no"]
    )

    def split_into_records(df: DataFrame) -> DataFrame:
        raw_records = _records(
            when(col("begins_inside"), quote_prefixed).otherwise(col("piece"))
        )
        return df.select(
            "*", posexplode(raw_records).alias("place", "text")
        ).selectExpr(
            "file_key",
            "piece_no",
            "before + place - INT(begins_inside) AS record_no",
            "IF(record_no < before, substr(text, 2), text) AS text",
            "record_no < before OR ends_inside AND record_no = before + count - 1 AS is_fragment",
        )

    sorted_fragments = sort_array(collect_list(struct("piece_no", "text")))["text"]
    reassembled_df = (
        split_into_records(resolved_df.filter("begins_inside OR ends_inside"))
        .filter("is_fragment")
        .groupBy("file_key", "record_no")
        .agg(array_join(sorted_fragments, "").alias("text"))
    )
    records_df = union_by_name(
        [split_into_records(resolved_df).filter("NOT is_fragment"), reassembled_df]
    )
    return union_by_name(
        [
            records_df.select(
                "file_key", "record_no", _split_fields("text").alias("fields")
            ),
            undecodable_df,
        ]
    )


def headers(records: DataFrame, synonyms: Mapping[str, str] | None = None) -> DataFrame:
    """Return each `file_key` with its header `labels`, lowercased and trimmed."""

    def normalize_label(label: Column) -> Column:
        name = lower(btrim(label, lit(WHITESPACE)))
        return coalesce(translate(name, synonyms or {}), name)

    return records.filter("record_no = 0").select(
        "file_key", transform("fields", normalize_label).alias("labels")
    )


def bind_columns(
    records: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract `columns` from the data records as strings, using each file's header.

    The rightmost of any duplicate labels is used, and missing columns are null. `is_whole` is true
    when a record has the same number of fields as its header.
    """
    num_fields = size("labels")

    def get_column_index(name: str) -> Column:
        reverse_position = array_position(reverse("labels"), name)
        return (
            when(reverse_position > 0, num_fields - reverse_position)
            .cast("int")
            .alias(name)
        )

    layouts_df = checkpoint(
        headers_df.select(
            "file_key", num_fields.alias("width"), *map(get_column_index, columns)
        )
    )
    return lookup_join_checkpointed(
        records.filter("record_no > 0"), layouts_df, "file_key", "inner"
    ).select(
        *records.columns,
        (size("fields") == col("width")).alias("is_whole"),
        *[get("fields", col(name)).alias(name) for name in columns],
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_key").orderBy("piece_no")


def _records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _summary(records: str) -> Column:
    is_unclosed = try_element_at(records, lit(-1)).rlike(_UNCLOSED_RECORD)
    return make_struct(count=array_size(records), unclosed=is_unclosed.eqNullSafe(True))


def _resolve_quote_state(summaries_df: DataFrame) -> DataFrame:
    """Resolve each chunk's start and end quote state, and the `count` of records starting in it.

    A chunk either resets the state to a fixed value, preserves it or toggles it. Its end state is
    therefore the state at the last reset, inverted once for each toggle since then.
    """
    unclosed_if_outside = col("outside.unclosed")
    unclosed_if_inside = col("inside.unclosed")
    is_inverted = col("inverted")
    toggle_count = count_if(unclosed_if_outside & ~unclosed_if_inside).over(
        _file_window()
    )
    reset_state = when(
        unclosed_if_outside == unclosed_if_inside, unclosed_if_outside != is_inverted
    )
    last_reset_state = last(reset_state, ignorenulls=True)
    return (
        summaries_df.withColumn("inverted", toggle_count % 2 == 1)
        .withColumn(
            "ends_inside",
            last_reset_state.over(_file_window()).eqNullSafe(True) != is_inverted,
        )
        .withColumn("begins_inside", lag("ends_inside", 1, False).over(_file_window()))
        .withColumn("count", expr("IF(begins_inside, inside.count - 1, outside.count)"))
        .drop("outside", "inside", "inverted")
    )


def _compute_chunk_offsets(summaries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of decodable files with their offsets, and the keys of undecodable files.

    The offset, `before`, is the sum of `count` over the preceding chunks in the file.
    """
    offsets_df = summaries_df.withColumns(
        {
            "before": F.sum("count").over(_file_window()) - col("count"),
            "decodable": bool_and(isnotnull("count")).over(
                Window.partitionBy("file_key")
            ),
        }
    )
    return (
        offsets_df.filter("decodable"),
        offsets_df.filter("NOT decodable").select("file_key").distinct(),
    )


def _split_fields(text: str) -> Column:
    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, rf'(?s)^"({_QUOTED})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"))
    has_quotes = col(text).contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(split(text, ","))
