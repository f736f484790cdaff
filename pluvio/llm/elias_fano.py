"""Sorted integers in little more than their entropy, read and searched without unpacking."""

from __future__ import annotations

import math
import os

import numpy as np

U64 = np.uint64


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits (0 or 1) as 64-bit words, least significant first, with a spare word at the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view(U64)


class EliasFano:
    """A strictly or weakly rising sequence of integers below 2**63, in memory-mapped files.

    The low bits of each number lie side by side. The high bits are a unary code: for
    each number a 1, after as many 0s as its high part exceeds the one before. Counts of
    1s before every word find the n-th 1 or 0. All methods take and return whole arrays.
    """

    PARTS = ("low", "high", "ones")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.ones = count, low_bits, low, high, ones
        self.zeros = 64 * np.arange(len(ones), dtype=np.int64) - ones
        self.highest = 64 * len(high) - count - 64  # beyond any high part that was stored

    @classmethod
    def build(cls, values: np.ndarray, folder: str, name: str) -> EliasFano:
        """Stores ``values`` (int64, sorted) under ``folder`` and maps the files."""
        count, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, int(math.log2(top / count))) if count else 0
        shifts = np.arange(low_bits, dtype=np.int64)
        low = _words(((values[:, None] >> shifts) & 1).astype(np.uint8).ravel())
        bits = np.zeros(count + (top >> low_bits) + 130, np.uint8)
        bits[(values >> low_bits) + np.arange(count)] = 1
        high = _words(bits)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]])
        parts = []
        for part, data in zip(cls.PARTS, (low, high, ones), strict=True):
            np.save(path := os.path.join(folder, f"{name}-{part}.npy"), data)
            parts.append(np.load(path, mmap_mode="r"))
        return cls(count, low_bits, *parts)

    def _select(self, before: np.ndarray, words: np.ndarray, wanted: np.ndarray, flip: bool) -> np.ndarray:
        """Places of the ``wanted``-th set bits (unset ones with ``flip``)."""
        at = np.searchsorted(before, wanted, side="right") - 1
        word = ~words[at] if flip else words[at]
        left, place = wanted - before[at], np.zeros(len(wanted), U64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count((word >> place) & U64((1 << width) - 1)).astype(np.int64)
            beyond = left >= inside
            left = left - inside * beyond
            place = place + beyond * U64(width)
        return 64 * at + place.astype(np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), np.int64)
        bit = at * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(U64)
        value = (self.low[word] >> shift) | np.where(shift > 0, self.low[word + 1] << ((U64(64) - shift) & U64(63)), U64(0))
        return (value & U64((1 << self.low_bits) - 1)).astype(np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at places ``at``."""
        return ((self._select(self.ones, self.high, at, False) - at) << self.low_bits) | self._low(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Places of the first numbers not below ``values``; ``count`` where there is none."""
        high = np.minimum(values >> self.low_bits, self.highest)
        low = values & ((1 << self.low_bits) - 1)
        after = self._select(self.zeros, self.high, high, True) - high
        begin = np.where(high > 0, self._select(self.zeros, self.high, np.maximum(high - 1, 0), True) - high + 1, 0)
        end = after.copy()
        while (open_ := np.flatnonzero(begin < end)).size:
            middle = (begin[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            begin[open_] = np.where(below, middle + 1, begin[open_])
            end[open_] = np.where(below, end[open_], middle)
        return begin

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of ``values``; -1 where they are absent."""
        if not self.count:
            return np.full(len(values), -1)
        at = self.successor(values)
        held = self.access(np.minimum(at, self.count - 1)) == values
        return np.where((at < self.count) & held, at, -1)
