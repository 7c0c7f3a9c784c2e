"""Broker message log parsing, voyage linking and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    substring,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from keelbook.functions.dates import local_epoch_seconds
from keelbook.functions.mapping import evaluate_once
from keelbook.functions.numbers import or_zero
from keelbook.functions.text import trim_to_null
from keelbook.operators.keyed import lookup_join, union_by_name, drop_nulls
from keelbook.operators.ordering import number_rows

# Maps each output column to the JSON key that a log line must have.
MESSAGE_KEYS = {
    "message_id": "message_id",
    "received_at": "received_at",
    "from_addr": "from",
    "subject": "subject",
    "body": "body",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TOKEN_CHARACTER = "[A-Za-z0-9]"
# Captures the text up to the next JSON numeric value outside a string, then the number itself.
_UP_TO_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` in log order. Blank and malformed lines are counted too."""
    return number_rows(lines, ["byte_offset"], "line_no")


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Add the five message columns and `is_message` to each non-blank `raw_line`.

    A valid message is exactly one JSON object with all five keys. It is parsed as a map to
    distinguish a missing key from a null value. Spark ignores trailing content after a JSON value,
    so the line is wrapped in an array and followed by a sentinel (`seal`) that is only reached if
    the line ends cleanly. Spark would also rewrite `1.50` as `1.5`, so numbers are passed through
    the parser as sentinel-tagged strings.

    With `keep_blank`, blank lines are retained with a null `is_message`.
    """
    sentinel = col("seal")
    tagged_number = concat(lit('$1"<'), sentinel, lit("$2\\"), sentinel, lit('>"'))
    tagged_line = regexp_replace("line", lit(_UP_TO_NUMBER), tagged_number)
    wrapped = concat(lit("["), tagged_line, lit(',{"seal":"'), sentinel, lit('"}]'))
    values = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    parsed = (
        lines.withColumn("line", trim_to_null("raw_line"))
        .filter(isnotnull("line") | keep_blank)
        .withColumn("seal", xxhash64("line").cast("string"))
        .withColumn("values", evaluate_once(values))
    )
    fields = get("values", 0)
    has_sentinel = try_element_at(get("values", 1), lit("seal")) == sentinel
    missing_keys = array_except(lit(list(MESSAGE_KEYS.values())), map_keys(fields))

    def get_last_value(key: str) -> Column:
        position_from_end = array_position(reverse(map_keys(fields)), key)
        value = get(map_values(fields), (size(fields) - position_from_end).cast("int"))
        # A tagged number nested in an array or object still has its quotes.
        for prefix, suffix in (('"<', ""), ("", '>"'), ("<", ""), ("", ">")):
            value = replace(value, concat(lit(prefix), sentinel, lit(suffix)))
        return value

    is_message = (has_sentinel & (size(missing_keys) == 0)).eqNullSafe(True)
    return parsed.select(
        *lines.columns,
        *[get_last_value(key).alias(name) for name, key in MESSAGE_KEYS.items()],
        when(isnotnull("line"), is_message).alias("is_message"),
    )


def messages(parsed: DataFrame) -> DataFrame:
    """Return the valid messages from numbered, parsed lines."""
    return parsed.filter("is_message").select("line_no", *MESSAGE_KEYS)


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the numbered, parsed lines that are not valid messages."""
    return parsed.filter("NOT is_message").select("line_no", "raw_line")


def link_to_voyages(
    message_log: DataFrame, line_numbers: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Count the messages and senders that mention each voyage id as a whole word, ignoring case.

    Message text is searched map-side, so only the mentions are shuffled.
    """
    voyage_ids = drop_nulls(voyages, "voyage_id").select("voyage_id").distinct()
    id_tokens = voyage_ids.filter(
        col("voyage_id").rlike(rf"^{_TOKEN_CHARACTER}+\z")
    ).withColumn("word", upper("voyage_id"))
    text = concat_ws(" ", "subject", "body")
    candidates = regexp_extract_all(text, lit(_build_token_pattern(id_tokens)), 0)
    mentions = (
        drop_nulls(message_log, "message_id")
        .withColumn("word", explode(array_distinct(candidates)))
        .withColumn("word", upper("word"))
    )
    mention_stats = (
        lookup_join(
            mentions.join(line_numbers, "byte_offset"), id_tokens, "word", "inner"
        )
        .groupBy("voyage_id")
        .agg(
            count_distinct("message_id").alias("messages"),
            count_distinct(lower("from_addr")).alias("senders"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    return voyage_ids.join(mention_stats, "voyage_id", "left").withColumns(
        {name: or_zero(name) for name in ("messages", "senders")}
    )


def _build_token_pattern(id_tokens: DataFrame) -> str:
    """Build a regex from the ids' initials and length range, to filter out prose before joining."""
    initials, min_length, max_length = id_tokens.agg(
        collect_set(substring("word", 1, 1)),
        F.min(length("word")),
        F.max(length("word")),
    ).first()
    if not initials:
        return "(?!)"
    body = f"[{''.join(sorted(initials))}]{_TOKEN_CHARACTER}{{{min_length - 1},{max_length - 1}}}"
    return f"(?i)(?<!{_TOKEN_CHARACTER}){body}(?!{_TOKEN_CHARACTER})"


def extend_sessions(
    sessions: DataFrame, new_messages: DataFrame, gap_seconds: int
) -> DataFrame:
    """Find the sessions that new messages (`sender`, `sent_at`) start, extend or merge.

    Returns one row per affected segment (a stored session or a bucket of new messages), with the
    `session` it now belongs to; `is_new` is false for stored sessions. Messages are pre-aggregated
    into time buckets of `gap_seconds`, so the size of a sender's window partition is bounded by
    elapsed time rather than message volume.
    """
    time_buckets = (
        new_messages.groupBy(
            "sender", floor(local_epoch_seconds("sent_at") / gap_seconds)
        )
        .agg(
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            count("*").alias("messages"),
        )
        .select(*sessions.columns, lit(True).alias("is_new"))
    )
    sender_window = Window.partitionBy("sender").orderBy("first_at", "is_new")
    max_previous_end = F.max(local_epoch_seconds("last_at")).over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([sessions.withColumn("is_new", lit(False)), time_buckets])
        .withColumn(
            "after_gap",
            local_epoch_seconds("first_at") - max_previous_end > gap_seconds,
        )
        .withColumn("session", count_if("after_gap").over(sender_window))
        .withColumn(
            "touched", F.max("is_new").over(Window.partitionBy("sender", "session"))
        )
        .filter("touched")
        .drop("after_gap", "touched")
    )


def merge_session_segments(segments: DataFrame) -> DataFrame:
    """Aggregate the segments from `extend_sessions` into one row per session."""
    return (
        segments.groupBy("sender", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
