"""Bottom-k sketches of shingle sets, used to compare two size-bounded blocks of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keelbook.llm.words import EncodedWords, pair_codes

SKETCH_FIELDS = "n_shingles long, set_digest binary, sketch array<long>"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match documents whose word shingle sets have at least `min_percent` Jaccard similarity.

    A sketch stores a set's `sketch_size` smallest hashes. The sketch estimate is the only source
    of false negatives. Its threshold is set so that a pair exactly at `min_percent` is missed with
    probability at most `miss_probability`, and more similar pairs even less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 96
    miss_probability: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_shared < 1
        ):
            raise ValueError(
                "need words in a shingle, 1 to 100 percent and a sketch to suit it"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of hashes in a full sketch that a candidate pair must share."""
        k, p = self.sketch_size, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    def sketch(self, texts: pa.Array) -> list[tuple]:
        """Compute the size, digest and bottom-k sketch of each text's set of shingle hashes."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        word_hashes = np.append(words.hashes(self.seed), np.uint64(0))
        shingles = words.windows(self.shingle_words)
        hashes = np.zeros(len(shingles.starts), np.uint64)
        for codes in shingles.columns:
            hashes = (hashes ^ word_hashes[codes]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        sketches = []
        for doc_hashes in np.split(hashes.view(np.int64), shingles.bounds[1:-1]):
            doc_hashes.sort()
            distinct = np.delete(
                doc_hashes, np.flatnonzero(doc_hashes[1:] == doc_hashes[:-1])
            )
            digest = xxhash.xxh3_128_digest(distinct.tobytes())
            sketches.append((len(distinct), digest, distinct[: self.sketch_size]))
        return list(zip(*sketches))

    def links(self, docs: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return similar pairs between rows `left` and `right` of `docs` as a 2 x n index array."""
        sizes = docs["n_shingles"].to_numpy()
        candidates = self._estimates(
            docs["sketch"].combine_chunks(), sizes, left, right
        )
        candidates &= left[:, None] != right
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[np.ix_(rows, columns)]
        if candidates.size:
            doc_rows = np.union1d(left, right)
            texts = pc.ascii_lower(docs["text"].take(doc_rows).combine_chunks())
            shingles = EncodedWords.of(texts).windows(self.shingle_words)
            set_ids = np.repeat(doc_rows, np.diff(shingles.bounds))
            members = shingles.identities()
            is_new = (
                np.diff(np.maximum.accumulate(pair_codes(set_ids, members)), prepend=-1)
                > 0
            )
            set_ids = set_ids[is_new]
            members = members[is_new]
            n_shared = _intersection_sizes(set_ids, members, left, right, len(docs))
            sizes = np.bincount(set_ids)
            candidates &= 100 * n_shared >= self.min_percent * (
                sizes[left, None] + sizes[right] - n_shared
            )
        rows, columns = np.nonzero(candidates)
        return np.stack([left[rows], right[columns]])

    def _estimates(
        self,
        sketches: pa.ListArray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidate pairs, based on the sketch of each pair's union.

        Two sketches contain every hash of both sets up to the smaller of their maximums. Those
        hashes are a uniform sample of the union, so the shared fraction estimates Jaccard.
        """
        hashes = sketches.flatten().to_numpy()
        set_ids = sketches.value_parent_indices().to_numpy()
        ends = np.cumsum(sketches.value_lengths().to_numpy())
        cutoffs = np.where(
            sizes > self.sketch_size, hashes[ends - 1], np.iinfo(np.int64).max
        )
        doc_sketches = np.split(hashes, ends[:-1])

        def count_within_cutoff(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
            counts = [
                doc_sketches[row].searchsorted(cutoffs[other_rows], "right")
                for row in rows
            ]
            return np.reshape(counts, (len(rows), len(other_rows)))

        n_shared = _intersection_sizes(
            set_ids, pd.factorize(hashes)[0], left, right, len(sizes)
        )
        n_union = (
            count_within_cutoff(left, right)
            + count_within_cutoff(right, left).T
            - n_shared
        )
        return n_shared * self.sketch_size >= self.min_shared * n_union


def _intersection_sizes(
    set_ids: np.ndarray,
    members: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_sets: int,
) -> np.ndarray:
    """Compute pairwise intersection sizes of the `left` and `right` sets as a matrix product."""
    is_shared = np.bincount(members) > 1
    shared_mask = is_shared[members]
    set_ids = set_ids[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[members[shared_mask]]
    n_shared = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (n_sets, min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return n_shared


def find_component_roots(edges: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, unmerged]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
