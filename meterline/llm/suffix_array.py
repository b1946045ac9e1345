"""Suffix arrays by induced sorting, and repeated windows by common prefixes.

Everything is written for whole arrays: suffixes are induced bucket by
bucket, and neighbouring buckets that don't depend on each other in one step.
"""

from __future__ import annotations

import numpy as np

from meterline.llm.sequences import ranges, span_hashes


def _induce(text: np.ndarray, size: int, seeds: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Sort the suffixes marked in ``open_``, and ``seeds``, which come in order.

    A marked suffix has no smaller first symbol than the suffix after it, and
    takes its place when that one is reached.  ``text`` has symbols below ``size``.
    """
    counts = np.bincount(text, minlength=size)
    starts = np.append(0, np.cumsum(counts))
    order = np.full(len(text), -1, np.int32)
    of_seeds = np.bincount(text[seeds], minlength=size)
    order[ranges(starts[1:] - of_seeds, of_seeds)] = seeds
    head = starts[:-1].copy()
    marked = np.flatnonzero(open_[:-1])
    # The largest symbol from which suffixes of a bucket are induced.
    source = np.full(size, -1, np.int64)
    if size <= 512:
        seen = np.bincount(text[marked].astype(np.int64) * size + text[marked + 1], minlength=size * size).reshape(size, size) > 0
        source = np.where(seen.any(1), size - 1 - seen[:, ::-1].argmax(1), -1)
    else:
        np.maximum.at(source, text[marked], text[marked + 1])

    def place(found: np.ndarray) -> None:
        symbols = text[found]
        by = np.argsort(symbols, kind="stable")
        symbols = symbols[by]
        new = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        sizes = np.diff(np.append(new, len(symbols)))
        order[ranges(head[symbols[new]], sizes)] = found[by]
        head[symbols[new]] += sizes

    def before(entries: np.ndarray) -> np.ndarray:
        entries = entries[entries > 0] - 1
        return entries[open_[entries]]

    low = 0
    while low < size:
        high = low + 1
        if source[low] == low:  # a bucket that fills itself, wave by wave
            wave = order[starts[low] : head[low]]
            while len(wave):
                wave = before(wave)
                wave = wave[text[wave] == low]
                order[head[low] : head[low] + len(wave)] = wave
                head[low] += len(wave)
        else:
            step = 32
            while high < size:
                depends = source[high : high + step] >= low
                if depends.any():
                    high += int(depends.argmax())
                    break
                high, step = min(high + step, size), step * 2
        found = before(order[starts[low] : starts[high]])
        found = found[text[found] >= high]
        if len(found):
            place(found)
        low = high
    return order[order >= 0]


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """The order of all suffixes of ``text``, whose last symbol is 0 and its only 0; symbols are below ``size``."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.uint16 if size <= 1 << 16 else np.int32)  # short numbers sort much faster
    # A suffix is smaller than the next one if the first other symbol is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    next_change = change[np.searchsorted(change, np.arange(n - 1))]
    smaller = np.append(text[next_change + 1] > text[:-1], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    def induced(seeds: np.ndarray) -> np.ndarray:
        larger = _induce(text, size, seeds, ~smaller)
        larger = larger[~smaller[larger]]
        turned = _induce((size - 1 - text).astype(text.dtype), size, larger[::-1], np.append(smaller[:-1], False))
        return np.append(n - 1, turned[::-1])

    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    ordered = induced(by_symbol)
    ordered = ordered[is_leftmost[ordered]]
    # Name the substrings between leftmost smaller suffixes by their rank.
    at = np.searchsorted(leftmost, ordered)
    ends = np.append(leftmost[1:], n - 1) + 1
    hashes = span_hashes(text, leftmost, ends)[at]
    names = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    if names[-1] + 1 < len(names):
        reduced = np.empty(len(names), np.int64)
        reduced[at] = names
        ordered = leftmost[suffix_array(reduced, int(names[-1]) + 1)]
    return induced(ordered)


def common_prefixes(text: np.ndarray, order: np.ndarray, border: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, in text order: the one sorted before it and how long their common prefix is.

    Prefixes end at symbols up to ``border``.  Only suffixes whose left
    neighbours differ are compared; for the others the length follows from
    the suffix before.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n - 1
    compare = np.ones(n, bool)
    compare[1:] = (previous[1:] == 0) | (text[:-1] != text[previous[1:] - 1]) | (text[:-1] <= border)
    at = np.flatnonzero(compare)
    length = np.zeros(len(at), np.int64)
    left = np.arange(len(at))
    a, b, done = at, previous[at], 0
    while len(left):
        same = (a < n) & (b < n)
        same[same] = (text[a[same]] == text[b[same]]) & (text[a[same]] > border)
        length[left[~same]] = done
        left, a, b, done = left[same], a[same] + 1, b[same] + 1, done + 1
    nearest = np.cumsum(compare) - 1
    return previous, length[nearest] - (np.arange(n) - at[nearest])


def repeated_windows(text: np.ndarray, size: int, border: int, window: int) -> np.ndarray:
    """Which positions start a run of ``window`` symbols, free of borders, that starts elsewhere too."""
    previous, length = common_prefixes(text, suffix_array(text, size), border)
    found = length >= window
    found[previous[found]] = True
    return found
