"""Tokenize a batch of texts into integer arrays to avoid per-word Python overhead."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keelbook.llm.batches import lengths_to_offsets


def byte_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching the pattern to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_table(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_table(rb"[0-9A-Za-z\x80-\xFF]")


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeStringArray:
    """Return the strings between consecutive byte offsets as a zero-copy array."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize pairs of non-negative integers into zero-based codes, one per distinct pair."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text i consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> EncodedWords:
        """Tokenize texts into maximal runs of the bytes flagged in the `word_bytes` table."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, text_bounds = to_utf8_buffer(
            pc.binary_join_element_wise(space, texts, space, empty)
        )
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        words_and_separators = split_at_offsets(data, np.append(edges, len(data)))
        words = words_and_separators.take(
            np.arange(0, len(edges), 2)
        ).dictionary_encode()
        bounds = np.searchsorted(edges[::2], text_bounds)
        return cls(
            words.dictionary, words.indices.to_numpy(), bounds, edges, text_bounds + 1
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_spans(self) -> np.ndarray:
        """Return each word's start and end UTF-8 byte offsets, relative to its own text."""
        return self._edges.reshape(-1, 2) - self._text_starts[self.owners, None]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across processes."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digest = xxhash.xxh3_64_intdigest
        return np.array([digest(entry, seed) for entry in entries], np.uint64)

    def windows(self, size: int) -> WordWindows:
        """Return all n-grams of `size` words. A shorter non-empty text yields one padded n-gram."""
        ngram_counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        bounds = lengths_to_offsets(ngram_counts)
        starts = np.arange(bounds[-1]) + np.repeat(
            self.bounds[:-1] - bounds[:-1], ngram_counts
        )
        word_counts = np.repeat(self.counts, ngram_counts)
        pad_code = len(self.vocabulary)
        columns = [
            np.where(
                offset < word_counts,
                self.codes.take(starts + offset, mode="clip"),
                pad_code,
            )
            for offset in range(size)
        ]
        return WordWindows(starts, bounds, columns)


@dataclass(frozen=True)
class WordWindows:
    """Word n-grams. `columns[j][i]` encodes word j of n-gram i; padding is `len(vocabulary)`."""

    starts: np.ndarray
    bounds: np.ndarray
    columns: list[np.ndarray]

    def identities(self) -> np.ndarray:
        """Return an integer ID for each n-gram, shared only by identical n-grams."""
        return reduce(pair_codes, self.columns)
