"""A compressed full-text index over words, and search for repeated windows in it.

The Burrows-Wheeler transform of a shard is kept in a wavelet matrix: one
packed bit vector per bit of the symbols, with counts per 64 bits.  Backward
search runs for very many places at once.
"""

from __future__ import annotations

import numpy as np

from meterline.llm.suffix_array import suffix_array


class FmIndex:
    """Index of ``text``, whose last symbol is 0 and its only 0; symbols are below ``size``."""

    def __init__(self, text: np.ndarray, size: int) -> None:
        order = suffix_array(text, size)
        symbols = text[order - 1]
        self.n = len(text)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=size)))
        self.levels = []
        for bit in reversed(range(max(int(size - 1).bit_length(), 1))):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((self.n // 64 + 1) * 64, bool)
            padded[: self.n] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, counts, self.n - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each match: the matches between ``low`` and ``high`` become those returned."""
        both = np.concatenate([low, high])
        start = np.zeros(len(low), np.int64)
        for bit, packed, counts, zeros in self.levels:
            at = np.concatenate([both, start])
            inside = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[at >> 6] + np.bitwise_count(inside)
            is_one = np.tile(symbols >> bit & 1, 3).astype(bool)
            at = np.where(is_one, zeros + ones, at - ones)
            both, start = at[: len(both)], at[len(both) :]
        first = self.first[symbols]
        return first + both[: len(low)] - start, first + both[len(low) :] - start


def repeated_windows(text: np.ndarray, size: int, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Which positions of ``text`` start a window, within the given passages, that starts elsewhere too.

    Each passage is searched from its right end: the longest match that ends
    there and occurs twice gives all repeated windows in it at once.  Where
    the right end has none, the window at the left end is tried as well; it
    fails at a place that rules out all windows over it.
    """
    index = FmIndex(text, size)
    found = np.zeros(len(text) + 1, np.int32)
    left, right = starts.copy(), ends - 1  # windows start at left or later and end at right or earlier
    from_left = np.zeros(len(starts), bool)
    settled = np.zeros(len(starts), bool)  # the window at the left end is repeated
    lanes = np.flatnonzero(right - left + 1 >= window)
    at = right.copy()
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.n)
    while len(lanes):
        new_low, new_high = index.extend(low[lanes], high[lanes], text[at[lanes]])
        more = new_high - new_low > 1
        low[lanes], high[lanes] = new_low, new_high
        at[lanes[more]] -= 1
        over = ~more | (at[lanes] < left[lanes])
        ended = lanes[over]
        if not len(ended):
            continue
        stop = at[ended]  # matches reach from the next position on
        by_left = from_left[ended]
        # Left trial: all windows over the place of failure are ruled out.
        a, fails = ended[by_left], stop[by_left] >= left[ended[by_left]]
        left[a[fails]] = stop[by_left][fails] + 1
        settled[a[~fails]] = True
        # Right trial.
        b, stop = ended[~by_left], stop[~by_left]
        enough = right[b] - stop >= window
        good, begin = b[enough], stop[enough] + 1
        np.add.at(found, begin, 1)
        np.add.at(found, right[good] - window + 2, -1)
        right[good] = begin + window - 2
        right[b[~enough]] -= 1
        from_left[a] = False
        from_left[b] = ~enough & ~settled[b]
        at[ended] = np.where(from_left[ended], left[ended] + window - 1, right[ended])
        low[ended], high[ended] = 0, index.n
        lanes = np.concatenate([lanes[~over], ended[right[ended] - left[ended] + 1 >= window]])
    return np.cumsum(found[:-1]) > 0
