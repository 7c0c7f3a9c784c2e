"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  Words\n",
    "no\xa0break here \x85 nor\x1fhere\x00",
    "İ É ß 中文 🙂🙂 é, it's <b>#1</b> & more…",
    "a\r\nb\r\na\r\n\n\na\r",
]

# Names that the operators use for their output and intermediate columns.
_CLASHING_NAMES = """
    size score kept key line lines line_no rank shard slot weight target taken copies found spans
    n_words label root component_id text_hash part all copy whole last row point""".split()

_SYLLABLES = "ka lo mi ra te su no vi da pe zu bo".split()
_SHORT_WORDS = "the of and to in a is it".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with about three sentences per line."""
    rng = random.Random(seed)
    words = []
    for position in range(1, n_words + 1):
        long_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else long_word
        words.append(
            word
            + (
                "."
                if position == n_words
                else (
                    ".\n" if position % 33 == 0 else ". " if position % 11 == 0 else " "
                )
            )
        )
    return "".join(words)


def make_documents_table(
    texts: Iterable[str | None], ids: Sequence | None = None, **columns: Sequence
) -> pa.Table:
    """Build an Arrow table of documents. Default ids start at 0, and omitted columns are null."""
    texts = list(texts)
    data = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        **columns,
    }
    return pa.table(
        {
            name: list(data.get(name, [None] * len(texts)))
            for name in DOCUMENTS_SCHEMA.names
        },
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a multi-partition DataFrame from `make_documents_table`.

    Extra columns are added to expose name collisions with the operators' own columns.
    """
    docs_df = spark.createDataFrame(
        make_documents_table(texts, ids, **columns)
    ).repartition(3)
    return docs_df.withColumns({name: lit(f"own {name}") for name in _CLASHING_NAMES})
