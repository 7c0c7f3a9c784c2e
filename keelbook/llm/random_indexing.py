"""Random-indexing word vectors and pooled document embeddings.

Every word has a fixed, sparse, random index vector of +1 and -1 entries. Its context vector is the
sum of the index vectors of its neighbours over the whole corpus, which is a random projection of
its co-occurrence counts. The most frequent words get dedicated rows and the rest share hash
buckets, so the embedding table is bounded for any corpus. Half of an index vector depends only on
the word shape (the classes of its first and last character), so rare words with the same shape get
similar vectors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from keelbook.llm.batches import clear_worker_cache, slice_bounds, whole_text
from keelbook.llm.words import EncodedWords, to_utf8_buffer
from keelbook.shipping import ship_library

_BYTE_CLASS_PATTERNS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"""[.,;:'"()]""",
    rb"[!?]",
    rb"(?s).",
)
_BYTE_TO_CLASS = np.array(
    [
        [
            bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASS_PATTERNS
        ].index(True)
        for byte in range(256)
    ]
)
_SIGNS = (1, -1, 1, -1)
_ROWS_PER_BATCH = 2048
_POOLED_WORDS = 8192
_POOLED_STATISTICS = 4


@dataclass(frozen=True)
class IndexSpace:
    """Embedding table layout and the random seed for the index vectors.

    The table has `rows` shared hash buckets, followed by one dedicated row for each of the sorted
    word hashes in `frequent`.
    """

    rows: int = 1 << 15
    dimensions: int = 64
    seed: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def size(self) -> int:
        return self.rows + len(self.frequent)

    def with_own_rows(self, docs_df: DataFrame) -> IndexSpace:
        """Return a copy with dedicated rows for the `rows` most frequent words across all texts."""
        ship_library(docs_df.sparkSession)
        most_frequent = (
            docs_df.select(whole_text().alias("text"))
            .mapInArrow(self._count_words, "word long, uses long")
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .orderBy(desc("uses"), "word")
            .limit(self.rows)
            .toArrow()
        )
        return replace(
            self, frequent=np.sort(most_frequent["word"].to_numpy().view(np.uint64))
        )

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        clear_worker_cache()
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                words = EncodedWords.of(batch["text"][start:end])
                columns = [
                    words.hashes(self.seed).view(np.int64),
                    np.bincount(words.codes),
                ]
                yield pa.record_batch(columns, ["word", "uses"])

    def locate(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each vocabulary entry's table row and its index-vector positions for `_SIGNS`."""
        hashes = words.hashes(self.seed)
        vocab_bytes, offsets = to_utf8_buffer(words.vocabulary)
        first_class, last_class = _BYTE_TO_CLASS[
            np.frombuffer(vocab_bytes, np.uint8)[[offsets[:-1], offsets[1:] - 1]]
        ]
        shape_positions = np.random.default_rng(self.seed).integers(
            self.dimensions,
            size=(2, len(_BYTE_CLASS_PATTERNS), len(_BYTE_CLASS_PATTERNS)),
        )
        hash_positions = np.stack([hashes >> 32, hashes >> 48]) % self.dimensions
        positions = np.concatenate(
            [hash_positions.astype(int), shape_positions[:, first_class, last_class]]
        )
        rows = (hashes % self.rows).astype(int)
        if len(self.frequent):
            frequent_indices = np.searchsorted(self.frequent, hashes)
            is_frequent = self.frequent.take(frequent_indices, mode="clip") == hashes
            rows = np.where(is_frequent, self.rows + frequent_indices, rows)
        return rows, positions

    def sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's partial context-vector sums: `row` and one column per dimension."""
        sums = np.zeros((self.size + 1, self.dimensions), np.int64)
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                self._add_neighbours(
                    EncodedWords.of(batch["text"][start:end]), sums.ravel()
                )
        nonzero_rows = np.flatnonzero(sums[:-1].any(axis=1))
        for start in range(0, len(nonzero_rows), _ROWS_PER_BATCH):
            rows = nonzero_rows[start : start + _ROWS_PER_BATCH]
            columns = [rows, *np.ascontiguousarray(sums[rows].T)]
            yield pa.record_batch(columns, ["row", *self.columns])

    def _add_neighbours(self, words: EncodedWords, sums: np.ndarray) -> None:
        rows, positions = self.locate(words)
        offsets = (rows * self.dimensions)[words.codes]
        # Word pairs that cross a document boundary go to a trailing dummy row, which is discarded.
        is_boundary = np.diff(words.owners) > 0
        dummy_offset = self.size * self.dimensions
        left_offsets = np.where(is_boundary, dummy_offset, offsets[:-1])
        right_offsets = np.where(is_boundary, dummy_offset, offsets[1:])
        for sign, sign_positions in zip(_SIGNS, positions[:, words.codes]):
            np.add.at(sums, left_offsets + sign_positions[1:], sign)
            np.add.at(sums, right_offsets + sign_positions[:-1], sign)

    @property
    def columns(self) -> list[str]:
        return [f"dimension_{i}" for i in range(self.dimensions)]


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings, each the sum of its row's unit context vector and its unit index vector."""

    space: IndexSpace
    contexts: np.ndarray

    @classmethod
    def learn(cls, docs_df: DataFrame, space: IndexSpace = IndexSpace()) -> WordVectors:
        """Aggregate context vectors over all words in `text`. Each task emits at most one table."""
        ship_library(docs_df.sparkSession)
        schema = ", ".join(f"{name} long" for name in ["row", *space.columns])
        context_sums = (
            docs_df.select(whole_text().alias("text"))
            .mapInArrow(space.sum_contexts, schema)
            .groupBy("row")
            .agg(*[F.sum(name).cast("float").alias(name) for name in space.columns])
            .toArrow()
        )
        contexts = np.zeros((space.size, space.dimensions), np.float32)
        contexts[context_sums["row"].to_numpy()] = np.column_stack(
            context_sums.columns[1:]
        )
        return cls(space, _normalise_rows(contexts))

    @property
    def pooled_size(self) -> int:
        return self.space.dimensions + _POOLED_STATISTICS

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its mean-pooled word vectors, followed by summary statistics.

        The statistics are the squared norm of the mean, the mean and mean square of the cosine
        similarity between adjacent words, and log(1 + word count). A text with no words gets zeros.
        """
        words = EncodedWords.of(texts)
        rows, positions = self.space.locate(words)
        vectors = self.contexts[rows]
        for sign, sign_positions in zip(_SIGNS, positions):
            vectors[np.arange(len(rows)), sign_positions] += sign / len(_SIGNS) ** 0.5
        vectors = _normalise_rows(vectors)

        sums = np.zeros((len(texts), self.space.dimensions))
        cosines = np.zeros(len(words.codes), np.float32)
        for doc_sum, start, end in zip(
            sums, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            for offset in range(start, end, _POOLED_WORDS):
                chunk = vectors.take(
                    words.codes[offset : min(end, offset + _POOLED_WORDS + 1)], axis=0
                )
                doc_sum += chunk[:_POOLED_WORDS].sum(axis=0)
                cosines[offset : offset + len(chunk) - 1] = np.einsum(
                    "ij,ij->i", chunk[:-1], chunk[1:]
                )
        means = sums / np.maximum(words.counts, 1)[:, None]
        n_pairs = np.maximum(words.counts - 1, 1)
        moments = [words.totals(cosines) / n_pairs, words.totals(cosines**2) / n_pairs]
        statistics = [(means**2).sum(axis=1), *moments, np.log1p(words.counts)]
        return np.column_stack([means, *statistics]).astype(np.float32)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-9)[:, None]
