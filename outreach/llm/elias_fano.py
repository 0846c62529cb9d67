"""Compressed integer sequences that support vectorized queries without decompression.

Each is a single array of 64-bit words, so it can be used directly from a memory-mapped file.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from outreach.llm.arrays import offsets, run_starts

# Lookup table of the set bit positions of each byte value, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, kind="stable"
).ravel()


class PackedIntegers:
    """Integers bit-packed at the minimum width for their range, which must be at most 56 bits."""

    def __init__(self, words: np.ndarray) -> None:
        self._least, self._width = map(int, words[:2])
        # Overlapping 64-bit windows, one per byte offset, so every value fits in a single window.
        self._windows = np.ndarray(
            8 * len(words) - 23, "<i8", words, offset=16, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        residuals = (values - min_value).view(np.uint64)
        width = int(residuals.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        packed = np.zeros(len(values) * width // 64 + 2, np.uint64)
        word_starts = run_starts(word_indices)
        overflows = np.flatnonzero(shifts > 64 - width)
        packed[word_indices[word_starts]] = np.bitwise_or.reduceat(
            residuals << shifts, word_starts
        )
        packed[word_indices[overflows] + 1] |= residuals[overflows] >> (
            64 - shifts[overflows]
        )
        return np.concatenate([[min_value, width], packed.view(np.int64)])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (
            (self._windows[bit_offsets >> 3] >> (bit_offsets & 7))
            & ((1 << self._width) - 1)
        ) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers up to u, stored in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector, with a
    one for each value and a zero terminating each bucket of equal high bits.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._low_bits, self._last, num_high_words = map(int, words[:3])
        self._highs = words[3 : 3 + num_high_words].view(np.uint8)
        self._lows = PackedIntegers(words[3 + num_high_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        max_value = int(values[-1])
        low_bits = min(56, max(0, (max_value // len(values)).bit_length() - 1))
        set_bits = (values >> low_bits) + np.arange(len(values))
        bit_vector = np.zeros(((set_bits[-1] + 2) // 64 + 1) * 64, bool)
        bit_vector[set_bits] = True
        highs = np.packbits(bit_vector, bitorder="little").view(np.int64)
        lows = PackedIntegers.encode(values & ((1 << low_bits) - 1))
        return np.concatenate([[low_bits, max_value, len(highs)], highs, lows])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._ones.select(positions) - positions
        ) << self._low_bits | self._lows[positions]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._last + 1)
        high = values >> self._low_bits
        low = values & ((1 << self._low_bits) - 1)
        begin = np.where(
            high > 0, self._zeros.select(np.maximum(high - 1, 0)) - high + 1, 0
        )
        end = self._zeros.select(high) - high
        is_equal = np.zeros(len(values), bool)
        pending = np.flatnonzero(begin < end)
        while len(pending):
            left, right = begin[pending], end[pending]
            middle = (left + right) >> 1
            diff = self._lows[middle] - low[pending]
            is_equal[pending[diff == 0]] = True
            begin[pending] = left = np.where(diff < 0, middle + 1, left)
            end[pending] = right = np.where(diff < 0, right, middle)
            pending = pending[left < right]
        return begin, is_equal

    @cached_property
    def _ones(self) -> _BitSelectIndex:
        return _BitSelectIndex(self._highs)

    @cached_property
    def _zeros(self) -> _BitSelectIndex:
        return _BitSelectIndex(~self._highs)


class _BitSelectIndex:
    """An index for finding a bit vector's k-th set bit, using prefix sums of per-byte popcounts."""

    def __init__(self, bit_vector: np.ndarray) -> None:
        self._vector = bit_vector
        self._before = offsets(np.bitwise_count(bit_vector))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices = np.searchsorted(self._before, ranks, side="right") - 1
        lookup_indices = (
            self._vector[byte_indices].astype(np.int64) * 8
            + ranks
            - self._before[byte_indices]
        )
        return byte_indices * 8 + _SET_BIT_POSITIONS[lookup_indices]
