"""End-to-end tests for the corpus pipeline. The low-quality texts and the benchmark are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keelbook.llm.token_files import read_token_files
from keelbook.sources.folders import Releases
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples

QUESTION = generate_prose(5000, 30)


def write_folder(data_dir, docs_df, quality_by_id):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = {
        "doc_id": pa.array(quality_by_id, pa.int64()),
        "quality": pa.array(quality_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    clean = [generate_prose(n, 80 + n**3 // 10) for n in range(60)]
    low_quality = ["%%% ".join(generate_prose(n, 100).split()) for n in range(60, 80)]
    duplicate_or_contaminated = [
        clean[0],
        clean[1] + " and more.",
        f"{generate_prose(90, 100)} {QUESTION}",
    ]
    texts = [
        *clean,
        *low_quality,
        *duplicate_or_contaminated,
        *EDGE_CASE_TEXTS,
        clean[2],
    ]
    docs_df = make_documents_df(
        spark, texts, [*range(len(texts) - 1), 2], source=["a", "b", None, "c"] * 23
    )
    input_dir = write_folder(
        tmp_path, docs_df, {n: int(n < 60) for n in range(0, 80, 2)}
    )

    def interrupt_stage(spark, docs, sf_dir):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    work_dir = f"{tmp_path}/work"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    tokens_df = corpus_pipeline.run(spark, input_dir, work_dir)

    *stage_dirs, final_dir = (
        Releases(spark, f"{work_dir}/{name}").current() for name, _ in stages
    )
    stage_dfs = [spark.read.parquet(f"{stage_dir}/rows") for stage_dir in stage_dirs]
    assert collect_tuples(
        read_token_files(spark, f"{final_dir}/tokens", with_ids=False)
    ) == collect_tuples(tokens_df)
    assert all(stage_df.columns == docs_df.columns for stage_df in stage_dfs)
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_tuples(stage_df, "doc_id") if doc_id < 83]
        for stage_df in stage_dfs
    )
    assert filtered_ids == sorted([*range(60), 2, 80, 81, 82])
    assert deduplicated_ids == [*range(60), 82]
    assert decontaminated_ids == list(range(60))
    assert set(Counter(mixed_ids).values()) == {1, 2}
    assert collect_tuples(tokens_df, "doc_id") == collect_tuples(
        stage_dfs[-1], "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_folder(tmp_path, make_documents_df(spark, []), {})
    ).isEmpty()
