"""Tests for eviction of the encoder that a Python worker caches between tasks."""

import weakref

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from keelbook.llm.batches import apply_text_udf
from keelbook.llm.random_indexing import IndexSpace
from keelbook.llm.tokenizing import get_worker_encoder

TEXTS = pa.record_batch({"text": ["word word"]})


@pytest.fixture
def kept_encoder():
    tokenizer_json = Tokenizer(models.WordLevel({"word": 0}, "word")).to_str()
    encoder_ref = weakref.ref(get_worker_encoder(tokenizer_json))
    assert get_worker_encoder(tokenizer_json) is encoder_ref()
    return encoder_ref


def test_count_words_evicts_cached_encoder(kept_encoder):
    (counts,) = IndexSpace()._count_words(iter([TEXTS]))
    assert counts["uses"].to_pylist() == [2]
    assert kept_encoder() is None


def test_apply_text_udf_evicts_cached_encoder(spark, monkeypatch, kept_encoder):
    def make_local_udf(func):
        return lambda column: list(func(iter([TEXTS.to_struct_array()])))

    monkeypatch.setattr(
        "pyspark.sql.functions.arrow_udf", lambda return_type: make_local_udf
    )
    (result,) = apply_text_udf(spark, lambda texts: [texts], "copy string")
    assert result.to_pylist() == [{"copy": "word word"}]
    assert kept_encoder() is None
