"""Elias-Fano sequences: non-decreasing whole numbers in little more than two bits each beyond their spacing."""

from __future__ import annotations

import numpy as np

# The place of every so many-th bit is kept, so that any one is found within few words.
_STEP = 32


def _select(row: np.ndarray, marks: np.ndarray, index: np.ndarray, flip: bool) -> np.ndarray:
    """The places of the ones (``flip``: of the zeros) number ``index`` in a bit row."""
    turn = np.uint64(0xFFFFFFFFFFFFFFFF if flip else 0)
    at = marks[index // _STEP]
    left = index % _STEP
    word = at >> 6
    bits = (row[word] ^ turn) & (np.uint64(0xFFFFFFFFFFFFFFFF) << (at & 63).astype(np.uint64))
    count = np.bitwise_count(bits)
    far = np.flatnonzero(count <= left)
    while len(far):
        left[far] -= count[far]
        word[far] += 1
        bits[far] = row[word[far]] ^ turn
        count[far] = np.bitwise_count(bits[far])
        far = far[count[far] <= left[far]]
    left, place = left.astype(np.uint8), np.zeros(len(index), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):  # halve the word towards the wanted bit
        ones = np.bitwise_count((bits >> place) & np.uint64((1 << width) - 1))
        beyond = ones <= left
        left -= ones * beyond
        place += beyond * np.uint64(width)
    return (word << 6) + place.astype(np.int64)


class EliasFano:
    """A sorted sequence, read by position and searched by value.

    The low bits of each number are packed side by side.  Its high part is the
    count of zeros before the number's one in a bit row.  All parts are numpy
    arrays, and may be views of a memory-mapped file.
    """

    def __init__(self, shape: np.ndarray, low: np.ndarray, row: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.size, self.low_bits, self.top = map(int, shape)
        self.parts = [shape, low, row, ones, zeros]
        self.low, self.row, self.ones, self.zeros = low, row, ones, zeros

    @classmethod
    def build(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, ((top + 1) // max(size, 1)).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(size)
        bits = np.zeros(((size + (top >> low_bits) + 1) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        low = np.zeros((size, low_bits), np.uint8)
        for k in range(low_bits):
            low[:, k] = (values >> k) & 1
        return cls(np.array([size, low_bits, top]), np.append(np.packbits(low, bitorder="little"), np.zeros(8, np.uint8)),
                   np.packbits(bits, bitorder="little").view(np.uint64), ones[::_STEP], np.flatnonzero(bits == 0)[::_STEP])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the positions ``index``."""
        high = _select(self.row, self.ones, index, False) - index
        start, found = index * self.low_bits, np.zeros(len(index), np.int64)
        for k in range((self.low_bits + 14) // 8):
            found |= self.low[(start >> 3) + k].astype(np.int64) << (8 * k)
        return (high << self.low_bits) | ((found >> (start & 7)) & ((1 << self.low_bits) - 1))

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each of ``wanted`` (0 or more) the first position whose number is at least that; ``size`` if there is none."""
        high = np.minimum(wanted, self.top) >> self.low_bits
        # The zeros number high - 1 and high enclose the ones of all numbers with this high part.
        low = np.where(high > 0, _select(self.row, self.zeros, np.maximum(high - 1, 0), True) - high + 1, 0)
        end = _select(self.row, self.zeros, high, True) - high
        left = np.flatnonzero(low < end)
        while len(left):
            middle = (low[left] + end[left]) >> 1
            below = self[middle] < wanted[left]
            low[left[below]] = middle[below] + 1
            end[left[~below]] = middle[~below]
            left = left[low[left] < end[left]]
        return low
