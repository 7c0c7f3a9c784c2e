"""A range coder for token ids, driven by a mixture of order-0, order-1 and order-2 predictions.

Each block is encoded with a fresh model, so it can be decoded independently. Its ids are split
into lanes of consecutive ids, and all lanes advance in lockstep, one id per step. This lets numpy
vectorize thousands of coders, which all update one shared model. Only integer arithmetic is used,
so decoding is deterministic across platforms.

Block layout, little-endian:

    crc32 of remaining bytes    u32
    magic number                4 bytes
    number of ids               u32
    crc32 of the ids as u32     u32
    alphabet size in bytes      u32
    alphabet                    deflated bitmap of the ids that occur
    digit counts                u16 per lane
    digits                      u32 each, concatenated in lane order
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"KRC1"
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512
_DIGIT_BITS = 32
_RADIX = 1 << _DIGIT_BITS
_FULL_RANGE = (1 << 64) - 1
_WEIGHT_BITS = 8
_MAX_ID = (1 << 20) - 1

# A context table entry packs the predicted symbol (high bits) and its confidence (low four bits).
_CONFIDENCE_BITS = 4
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
_CONFIDENCE_PER_HIT = 4
_ORDER_2_SLOTS = 1 << 18
_ORDER_2_MULTIPLIER = 40503


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the unsigned crc32 of the ids serialized as little-endian uint32."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _ContextMixer:
    """Adaptive probability model for the next symbol in each lane.

    Order 0 uses the symbol frequencies observed so far. Orders 1 and 2 each predict one symbol,
    the one that recently followed the same context. The three are mixed linearly, with weights
    learned per mixing context: the confidence of the two predictions, and whether they agree.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self.frequency_bits = n_symbols.bit_length() + 3
        self.total_bits = self.frequency_bits + _WEIGHT_BITS
        self.symbols = n_symbols
        self.counts = np.ones(n_symbols, np.int64)
        self.wins = np.tile(np.array([4, 1, 1]), (2 * _CONFIDENCE_LEVELS**2, 1))
        self.entries = np.zeros(n_symbols + _ORDER_2_SLOTS, np.int32)
        self.slots = np.repeat(np.array([[0], [n_symbols]]), n_lanes, axis=1)
        self.seen: list[np.ndarray] = []
        self.outcomes: list[np.ndarray] = []
        self.steps = 0
        self._rescale()

    def _rescale(self) -> None:
        """Normalize the counts into frequencies and weights that sum to powers of two."""
        budget = (1 << self.frequency_bits) - self.symbols
        ends = np.cumsum(self.counts) * budget // self.counts.sum() + np.arange(
            1, self.symbols + 1
        )
        self.frequency = np.diff(ends, prepend=0)
        self.below = ends - self.frequency
        self.symbol_at = None
        weights = self.wins.T[1:] * ((1 << _WEIGHT_BITS) - 1) // self.wins.sum(axis=1)
        self.order_0_weights = (1 << _WEIGHT_BITS) - weights.sum(axis=0)
        self.prediction_masses = np.ascontiguousarray(weights << self.frequency_bits)

    def predict(self) -> None:
        self.entry = self.entries.take(self.slots)
        self.predicted = self.entry >> _CONFIDENCE_BITS
        self.trust = self.entry & (_CONFIDENCE_LEVELS - 1)
        agree = self.predicted[0] == self.predicted[1]
        self.situation = (
            (self.trust[0] << _CONFIDENCE_BITS | self.trust[1]) << 1 | agree
        ).astype(int)
        self.weight = self.order_0_weights.take(self.situation)
        self.mass = self.prediction_masses.take(self.situation, axis=1)

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each lane's symbol in its mixed distribution."""
        preceding_mass = self.mass * (self.predicted < symbol)
        symbol_mass = self.mass * (self.predicted == symbol)
        start = (
            self.weight * self.below.take(symbol)
            + preceding_mass[0]
            + preceding_mass[1]
        )
        return (
            start,
            self.weight * self.frequency.take(symbol) + symbol_mass[0] + symbol_mass[1],
        )

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target cumulative frequency.

        A predicted symbol's mass lies just before its order-0 interval. Subtracting the part of
        both masses that lies below the target therefore maps it into the order-0 distribution.
        """
        if self.symbol_at is None:
            self.symbol_at = np.repeat(
                np.arange(self.symbols, dtype=np.int32), self.frequency
            )
        other_mass = self.mass[::-1] * (
            self.predicted[::-1] < self.predicted + np.int32([[0], [1]])
        )
        mass_below = target - (
            self.weight * self.below.take(self.predicted) + other_mass
        )
        mass_below = np.minimum(np.maximum(mass_below, 0), self.mass)
        order_0_target = (target - mass_below[0] - mass_below[1]).astype(np.uint32)
        return self.symbol_at.take(
            order_0_target // self.weight.astype(np.uint32), mode="clip"
        )

    def learn(self, symbol: np.ndarray) -> None:
        hit = self.predicted == symbol
        confidence = np.minimum(
            self.trust + hit * np.int32(_CONFIDENCE_PER_HIT + 1) - 1,
            _CONFIDENCE_LEVELS - 1,
        )
        updated = self.entry - self.trust + confidence
        entry = updated + (confidence <= 0) * (
            (symbol << _CONFIDENCE_BITS | 2) - updated
        )
        # When lanes share a context, the last lane's entry overwrites the others.
        self.entries[self.slots.ravel()] = entry.ravel()
        order_2_hash = (self.slots[0] * _ORDER_2_MULTIPLIER + symbol) & (
            _ORDER_2_SLOTS - 1
        )
        self.slots[0], self.slots[1] = symbol, order_2_hash + self.symbols

        self.seen.append(symbol)
        self.outcomes.append(
            self.situation * 3 + np.maximum(hit[0], hit[1] * np.int8(2))
        )
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % 128 == 0:
            self.counts += np.bincount(
                np.concatenate(self.seen), minlength=self.symbols
            )
            outcome_counts = np.bincount(
                np.concatenate(self.outcomes), minlength=self.wins.size
            )
            self.wins += outcome_counts.reshape(self.wins.shape)
            self.seen, self.outcomes = [], []
            self._rescale()


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return a block's lane and step counts. Trailing lanes are padded with symbol 0."""
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to 2**20 - 1 into one self-contained, checksummed block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= _MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {_MAX_ID}")
    is_present = np.zeros(int(ids.max(initial=0)) + 1, np.bool_)
    is_present[ids] = is_present[-1] = True
    n_lanes, n_steps = _block_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    model = _ContextMixer(int(is_present.sum()), n_lanes)
    lane_capacity = n_steps + 2
    digits = np.zeros(n_lanes * lane_capacity, np.uint64)
    cursor = np.arange(n_lanes) * lane_capacity
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    for symbol in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        model.predict()
        start, width = model.interval(symbol)
        model.learn(symbol)
        scale = range_size >> model.total_bits
        increment = scale * start.view(np.uint64)
        low += increment
        digits[cursor[low < increment] - 1] += 1
        range_size = scale * width.view(np.uint64)
        renorm_lanes = np.flatnonzero(range_size < _RADIX)
        digits[cursor[renorm_lanes]] = low[renorm_lanes] >> _DIGIT_BITS
        cursor[renorm_lanes] += 1
        low[renorm_lanes] <<= _DIGIT_BITS
        range_size[renorm_lanes] <<= _DIGIT_BITS
    digits[cursor], digits[cursor + 1] = low >> _DIGIT_BITS, low & (_RADIX - 1)
    while len(carry_indices := np.flatnonzero(digits >= _RADIX)):
        digits[carry_indices] -= _RADIX
        digits[carry_indices - 1] += 1

    lengths = cursor % lane_capacity + 2
    used_digits = digits.reshape(n_lanes, lane_capacity)[
        np.arange(lane_capacity) < lengths[:, None]
    ]
    alphabet = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(_MAGIC, len(ids), ids_crc32(ids), len(alphabet))
    body = b"".join(
        [header, alphabet, lengths.astype("<u2"), used_digits.astype("<u4")]
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 token ids. Raises `CorruptBlock` if validation fails."""
    checksum = block[: _CHECKSUM.size]
    body = memoryview(block)[_CHECKSUM.size :]
    if checksum != _CHECKSUM.pack(zlib.crc32(body)) or body[: len(_MAGIC)] != _MAGIC:
        raise CorruptBlock("the bytes of a token block do not match their checksum")
    _, n_ids, expected_crc, alphabet_bytes = _HEADER.unpack_from(body)
    lengths_offset = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(
        zlib.decompress(body[_HEADER.size : lengths_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.uint32)
    n_lanes, n_steps = _block_shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, lengths_offset).astype(int)
    digits = np.frombuffer(body, "<u4", offset=lengths_offset + 2 * n_lanes).astype(
        np.uint64
    )

    model = _ContextMixer(len(alphabet), n_lanes)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    cursor = np.cumsum(lengths) - lengths + 2
    code = digits[cursor - 2] << _DIGIT_BITS | digits[cursor - 1]
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    for symbol in symbols:
        model.predict()
        scale = range_size >> model.total_bits
        symbol[:] = model.locate((code // scale).view(np.int64))
        start, width = model.interval(symbol)
        model.learn(symbol)
        code -= scale * start.view(np.uint64)
        range_size = scale * width.view(np.uint64)
        renorm_lanes = np.flatnonzero(range_size < _RADIX)
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[cursor[renorm_lanes]]
        )
        cursor[renorm_lanes] += 1
        range_size[renorm_lanes] <<= _DIGIT_BITS

    ids = alphabet.take(symbols.T.ravel()[:n_ids])
    if ids_crc32(ids) != expected_crc:
        raise CorruptBlock("the ids of a token block do not match their checksum")
    return ids
