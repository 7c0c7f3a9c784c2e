"""Write a corpus as compressed token ids in doc_id order, and read it back.

A token directory contains two Parquet tables:

    blocks   one row per block of whole documents: `part`, `offset` (token offset within the
             part), `n_ids`, `doc_ids`, `lengths`, and `payload`, encoded by `range_coder`
    parts    `part` and `part_start`, the token count of all earlier parts; written last

A part is the output of one task. Spark's writer commits the files, so task retries leave no
partial output, and any task can read any block.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from keelbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_bounds,
    whole_text,
)
from keelbook.llm.range_coder import CorruptBlock, decode_block, encode_block, ids_crc32
from keelbook.llm.tokenizing import TextEncoder, get_worker_encoder
from keelbook.shipping import ship_library

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)

# Rows are megabytes each and already compressed; small row groups keep the files splittable.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    eos_id: int,
    block_ids: int = 1 << 20,
) -> None:
    """Tokenize each full `text`, append `eos_id`, and write the ids by ascending `doc_id`.

    `token_dir` must be a new path on storage shared by all executors. `tokenizer_file` is a
    `tokenizers` JSON file, which only the driver needs to read. A block is flushed once it holds
    at least `block_ids` ids, so a very long document just produces a larger block.

    A null or empty text is written as `eos_id` alone. Rows with a duplicate doc_id are all
    written, ordered by text; null doc_ids sort first. Empty input produces an empty blocks table.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = _tokenize_batches(
            batches, get_worker_encoder(tokenizer_broadcast.value), eos_id
        )
        return _pack_blocks(token_batches, block_ids)

    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(
            spark_partition_id().alias("part"), "doc_id", whole_text().alias("text")
        )
        .mapInArrow(encode_partition, from_arrow_schema(_BLOCK_SCHEMA))
        .write.options(**_BLOCK_FILE_OPTIONS)
        .parquet(f"{token_dir}/blocks")
    )
    # One row per write task regardless of corpus size, so the unpartitioned window is safe.
    sizes_df = (
        _read_blocks(spark, token_dir)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{token_dir}/parts"
    )


def read_token_files(
    spark: SparkSession, token_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode all blocks into rows of doc_id, start, n_tokens, ids_crc32 and optionally `ids`.

    `start` is the document's global token offset, and `n_tokens` includes the EOS token. A corrupt
    block fails the job with `CorruptBlock`.
    """
    ship_library(spark)
    schema = (
        _DOCUMENT_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _DOCUMENT_SCHEMA
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield pa.RecordBatch.from_pydict(_decode_documents(block), schema)

    parts_df = broadcast(spark.read.parquet(f"{token_dir}/parts"))
    blocks_df = _read_blocks(spark, token_dir).join(parts_df, "part")
    return blocks_df.mapInArrow(decode_partition, from_arrow_schema(schema))


def _read_blocks(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{token_dir}/blocks"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with `text` replaced by EOS-terminated token `ids`."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            chunk = batch[start:end]
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = to_list_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield chunk.drop_columns("text").append_column("ids", ids_with_eos)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one partition's batches into blocks, and compress each block."""
    buffer, n_ids, offset = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_ids += len(batch["ids"].values)
        if n_ids >= block_ids:
            yield _build_block(pa.concat_batches(buffer), offset)
            buffer, n_ids, offset = [], 0, offset + n_ids
    if buffer:
        yield _build_block(pa.concat_batches(buffer), offset)


def _build_block(batch: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    ids = batch["ids"].flatten().to_numpy()
    list_offsets = np.array([0, len(batch)])
    columns = {
        "part": batch["part"][:1],
        "offset": [offset],
        "n_ids": [len(ids)],
        "doc_ids": to_list_array(batch["doc_id"], list_offsets),
        "lengths": to_list_array(
            batch["ids"].value_lengths().cast(pa.int64()), list_offsets
        ),
        "payload": [encode_block(ids)],
    }
    return pa.RecordBatch.from_pydict(columns, _BLOCK_SCHEMA)


def _decode_documents(block: pa.StructScalar) -> dict:
    ids = decode_block(block["payload"].as_py())
    lengths = block["lengths"].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(ids):
        raise CorruptBlock("the documents of a token block do not add up to its ids")
    return {
        "doc_id": block["doc_ids"].values,
        "start": block["part_start"].as_py() + block["offset"].as_py() + offsets[:-1],
        "n_tokens": lengths,
        "ids_crc32": [
            ids_crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
        ],
        "ids": to_list_array(ids.view(np.int32), offsets),
    }
