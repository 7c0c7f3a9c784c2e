"""Queries that run each corpus operator on Parquet tables with its production parameters.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, size

from keelbook.llm.bottom_k import JaccardSimilarity
from keelbook.llm.decontamination import find_contamination
from keelbook.llm.line_dedup import dedup_lines
from keelbook.llm.mixing import MixConfig, plan_mix
from keelbook.llm.near_duplicates import near_duplicate_groups
from keelbook.llm.quality_classifier import fit_quality_model
from keelbook.llm.quality_rules import apply_quality_rules
from keelbook.llm.sharding import (
    category_dimension,
    assign_kd_shards,
    log_size_dimension,
)
from keelbook.llm.token_files import read_token_files, write_token_files
from keelbook.llm.toxicity import fit_from_document_labels, score_toxicity
from keelbook.llm.training import is_held_out
from keelbook.session import scratch_folder, apply_query_settings

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SHARDS = 24
RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the query settings and read a Parquet table from `data_dir`."""
    return apply_query_settings(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def round_trip_token_files(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's metadata."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or scratch_folder(docs_df.sparkSession)
    write_token_files(docs_df, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    return read_token_files(docs_df.sparkSession, output_dir, with_ids=False)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the weighted quality rules."""
    return apply_quality_rules(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, length and checksum in the range-coded token files."""
    return round_trip_token_files(table(spark, data_dir, "documents"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character edit (one word edit for long lines) of an earlier line."""
    return dedup_lines(table(spark, data_dir, "documents"), max_word_edits=1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality probability and whether it meets the threshold."""
    docs_df = table(spark, data_dir, "documents")
    model = fit_quality_model(docs_df, training_labels(spark, data_dir))
    return _select_predictions(
        docs_df.select("doc_id", model.score(spark).alias("score")), MIN_QUALITY
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, partitioning by language, source and size.

    The `law` column names the sharding guarantee: shards are balanced by bytes. Adding a shard
    recomputes every shard boundary, so `grown_shard` is null.
    """
    dimensions = [
        category_dimension("lang"),
        category_dimension("source"),
        log_size_dimension(),
    ]
    return assign_kd_shards(
        table(spark, data_dir, "documents"), dimensions, shards=SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    return plan_mix(table(spark, data_dir, "documents"), RECIPE)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item IDs."""
    contamination_df = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), JaccardSimilarity(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic span offsets."""
    docs_df = table(spark, data_dir, "documents")
    model = fit_from_document_labels(docs_df, training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs_df, model), MIN_TOXICITY)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored_df.columns[2:]
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
