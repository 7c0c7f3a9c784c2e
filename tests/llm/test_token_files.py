"""Tests for the range coder, the tokenizer cache and token files. Data corruption is simulated."""

import os
import zlib
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from keelbook.llm.range_coder import CorruptBlock, decode_block, encode_block
from keelbook.llm.token_files import read_token_files, write_token_files
from keelbook.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER = str(TOKENIZER_DIR / "byte_bpe_50k.json")
RNG = np.random.default_rng(0)
FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85\x1c'.,!1é中🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "Word",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "ids",
    [
        np.zeros(0, int),
        np.array([2**20 - 1]),
        np.full(70_000, 7),
        RNG.integers(2**20, size=300_000),
        RNG.zipf(1.3, 100_001) % 50_000,
    ],
    ids=["empty", "one", "constant", "uniform", "skewed"],
)
def test_blocks_round_trip(ids):
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@given(st.lists(st.integers(0, 5) | st.integers(0, 60_000), max_size=80))
@settings(deadline=None)
def test_any_short_block_round_trips(ids):
    assert decode_block(encode_block(np.array(ids, int))).tolist() == ids


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.array(ids))) / len(ids)

    assert bits_per_id(RNG.choice(16, 200_000, p=[0.85, *[0.01] * 15])) < 1.6
    assert bits_per_id(np.tile(RNG.permutation(251), 800)) < 0.6
    # Order-2 context: each ID is predictable from the previous two, but not from the previous one alone.
    pairs = [token_id for pair in combinations(range(31), 2) for token_id in pair] * 200
    assert bits_per_id(pairs) < 0.6 < 4 < bits_per_id(RNG.permutation(pairs))


def test_detects_bit_flip_or_truncation_at_any_offset():
    block = encode_block(RNG.integers(100, size=200))
    for offset in range(len(block)):
        with pytest.raises(CorruptBlock):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlock):
            decode_block(block[:offset])


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder((TOKENIZER_DIR / request.param).read_text(encoding="utf-8"))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(max_examples=500, deadline=None)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("slot_bits", [1, 6, 16])
def test_cache_handles_slot_collisions_and_oversized_pieces(slot_bits):
    text_encoder = TextEncoder(
        Path(BYTE_LEVEL_TOKENIZER).read_text(encoding="utf-8"), slot_bits
    )
    similar_words = [
        stem * n + suffix
        for stem in "a中"
        for n in range(1, 30)
        for suffix in ("", "b", "\0")
    ]
    for text in 2 * [
        " ".join(similar_words),
        generate_prose(1, 2000),
        "",
        generate_prose(2, 2000),
    ]:
        ids, _ = text_encoder.encode(pa.array([text]))
        assert (
            ids.tolist()
            == text_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_full_cache_admits_new_words():
    text_encoder = TextEncoder(
        Path(BYTE_LEVEL_TOKENIZER).read_text(encoding="utf-8"), slot_bits=4
    )
    text_encoder.encode(pa.array([generate_prose(0, 2000)]))
    assert text_encoder.table.counts.all()
    new_word = pa.array([" Neuankömmling"])
    text_encoder.encode(new_word)
    assert text_encoder.table.recall(new_word)[0].all()


def test_files_contain_all_rows_in_id_order(spark, tmp_path, many_slices):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_prose(0, 400_000),
        *(generate_prose(n, 40) for n in range(200)),
        "same",
        "same",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**40, 2**40]
    write_token_files(
        make_documents_df(spark, texts, doc_ids),
        str(tmp_path),
        BYTE_LEVEL_TOKENIZER,
        2,
        block_ids=1000,
    )

    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    tokens = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for doc_id, start, token_ids in zip(
            doc_ids, accumulate(map(len, tokens), initial=0), tokens
        )
    ]
    assert (
        list(
            map(
                tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    assert blocks_df.count() > blocks_df.select("part").distinct().count() > 1


def test_reading_corrupt_file_raises(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [generate_prose(0, 50)]),
        f"{tmp_path}/good",
        BYTE_LEVEL_TOKENIZER,
        2,
    )
    blocks_df, parts_df = (
        spark.read.parquet(f"{tmp_path}/good/{name}") for name in ("blocks", "parts")
    )
    blocks_df.withColumn("payload", overlay("payload", lit(b"??"), 40)).write.parquet(
        f"{tmp_path}/bad/blocks"
    )
    parts_df.write.parquet(f"{tmp_path}/bad/parts")
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
