"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and the directory containing the other input tables.
Stage outputs are materialised as Parquet, so downstream stages never recompute them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from keelbook.llm import queries
from keelbook.llm.decontamination import drop_contaminated
from keelbook.llm.mixing import mix_sources
from keelbook.llm.near_duplicates import drop_near_duplicates
from keelbook.llm.quality_classifier import fit_quality_model
from keelbook.session import build_session, scratch_folder, apply_query_settings
from keelbook.sources.folders import Releases


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. All pass if there are no training labels.

    Null text is scored as an empty string. Duplicate rows and extra columns are preserved.
    """
    model = fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return docs.filter(model.score(spark) >= queries.MIN_QUALITY)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words are all kept, duplicate rows are kept once, and extra columns are
    preserved.
    """
    apply_query_settings(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full.

    Documents with no words are kept. Duplicate rows and extra columns are preserved.
    """
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target; upsampled copies keep their doc_id.

    Documents with no words are dropped, null counts as a source, and extra columns are preserved.
    """
    apply_query_settings(spark)
    return mix_sources(docs, queries.RECIPE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files and return the location, length and checksum of each row.

    Null text encodes to just the end-of-document token. Duplicates are all written, and extra
    columns are ignored.
    """
    apply_query_settings(spark)
    return queries.round_trip_token_files(docs, target)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns no rows.

    Each stage publishes `rows` under its name in `work_folder`; the last also publishes `tokens`.
    Reusing an interrupted run's folder resumes after the last completed stage.
    """
    work_folder = work_folder or scratch_folder(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        releases = Releases(spark, f"{work_folder}/{name}")
        if releases.latest() is None:
            with releases.draft() as draft_dir:
                stage_kwargs = (
                    {"target": f"{draft_dir}/tokens"} if stage is encode else {}
                )
                stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                    f"{draft_dir}/rows"
                )
        docs = spark.read.parquet(f"{releases.current()}/rows")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work_folder", help="folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    encoded_df = run(build_session(), arguments.source, arguments.work_folder)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
