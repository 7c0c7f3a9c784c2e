"""Encode batches of text as token ids using the `tokenizers` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from keelbook.llm.batches import lengths_to_offsets, get_or_build_cached
from keelbook.llm.words import byte_table, split_at_offsets, to_utf8_buffer

_PIECES_PER_CALL = 4096

# The piece cache uses about 100 MB per Python worker, or 150 MB with over 65,536 ids.
SLOT_BITS = 21
_KEY_BYTES = 24
_SLOT_IDS = 12
_KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_ALPHANUMERIC = byte_table(rb"[0-9A-Za-z]")
_PUNCTUATION = byte_table(rb"[!-/:-@\[-`{-~]")
# Leading UTF-8 bytes that can never start a whitespace character.
_VISIBLE = byte_table(rb"[!-~\xC3-\xE0\xE4-\xF4]")


class _PieceCache:
    """Direct-mapped cache from short pieces of text to their token ids.

    A new piece evicts the entry in its hash slot, so the cache adapts as the language or source
    changes. Keys store the piece's bytes and length, so hash collisions never cause false hits.
    """

    def __init__(self, slot_bits: int, highest_id: int):
        self.shift = np.uint64(64 - slot_bits)
        self.keys = np.zeros((1 << slot_bits, len(_KEY_MULTIPLIERS)), np.uint64)
        self.ids = np.zeros((1 << slot_bits, _SLOT_IDS), np.min_scalar_type(highest_id))
        self.counts = np.zeros(1 << slot_bits, np.uint8)

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the concatenated ids of the hits, and the id count per hit."""
        keys, slots, _ = self._locate(pieces)
        is_hit = (self.keys.take(slots, axis=0) == keys).all(axis=1)
        ids = self.ids.take(slots[is_hit], axis=0)
        counts = self.counts.take(slots[is_hit])
        return (
            is_hit,
            ids[np.arange(_SLOT_IDS, dtype=np.uint8) < counts[:, None]],
            counts,
        )

    def remember(self, pieces: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        keys, slots, lengths = self._locate(pieces)
        counts = np.diff(offsets)
        cacheable = np.flatnonzero((lengths < _KEY_BYTES) & (counts <= _SLOT_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_store = cacheable[first_indices]
        self.keys[slots], self.counts[slots] = keys[to_store], counts[to_store]
        self.ids[slots] = _gather_padded_rows(ids, offsets[to_store], _SLOT_IDS)

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's key, slot and length. Lengths are capped at `_KEY_BYTES`."""
        data, offsets = to_utf8_buffer(pieces)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
        padded = _gather_padded_rows(
            np.frombuffer(data, np.uint8), offsets[:-1], _KEY_BYTES
        )
        padded *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        padded[:, -1] = lengths
        keys = padded.view(np.uint64)
        return keys, (keys @ _KEY_MULTIPLIERS >> self.shift).astype(int), lengths


def _gather_padded_rows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of `width` values for each start offset, zero-padded past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


class TextEncoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer encodes each word independently, and words repeat across a corpus. Texts
    are therefore split at guaranteed pre-tokenizer boundaries, and only cache misses are sent to
    the tokenizer. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, slot_bits: int = SLOT_BITS):
        # Spark gives a task one core; the library would otherwise start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.word_by_word = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content.encode() for token in added_tokens]
        self.table = _PieceCache(slot_bits, max(self.tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        data, text_offsets = to_utf8_buffer(texts)
        if not self.word_by_word or any(token in data for token in self.added_tokens):
            return self._ask_tokenizer(texts.to_pylist())
        split_offsets = _safe_split_offsets(data, text_offsets)
        pieces = split_at_offsets(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        _, offsets_buffer, values_buffer = ids.buffers()
        piece_offsets = np.frombuffer(offsets_buffer, np.int64, len(ids) + 1)
        token_offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        return (
            np.frombuffer(values_buffer or b"", np.uint32, token_offsets[-1]),
            token_offsets,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed ids of each distinct piece, tokenizing and caching any misses."""
        is_hit, ids, counts = self.table.recall(pieces)
        packed = [_pack_ids(ids, lengths_to_offsets(counts))]
        misses = pieces.filter(~is_hit)
        for start in range(0, len(misses), _PIECES_PER_CALL):
            batch = misses[start : start + _PIECES_PER_CALL]
            ids, offsets = self._ask_tokenizer(
                batch.to_numpy(zero_copy_only=False).tolist()
            )
            self.table.remember(batch, ids, offsets)
            packed.append(_pack_ids(ids, offsets))
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(counts) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(packed).take(indices)

    def _ask_tokenizer(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the ids between consecutive offsets as bytes, which Arrow gathers faster than lists."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype(np.uint32, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _safe_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets between texts, and before a word's leading space or trailing punctuation."""
    is_alphanumeric, is_punctuation, is_visible = (
        np.frombuffer(data.translate(table), np.bool_)
        for table in (_ALPHANUMERIC, _PUNCTUATION, _VISIBLE)
    )
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_alphanumeric[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def get_worker_encoder(tokenizer_json: str) -> TextEncoder:
    """Return this process's cached encoder for the tokenizer, reused by successive tasks."""
    return get_or_build_cached(TextEncoder, tokenizer_json)
