"""Routing of repeated passages: equal windows of tokens meet in one place.

Tokens are bytes or words.  Every window (a run of so many tokens) is anchored
at the smallest hash of the short runs inside it.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so one anchor stands
for a stretch of windows.  Only stretches whose anchor occurs elsewhere too can
hold a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterline.llm.sequences import flat_bytes, rolling_hashes, sliding_minimum, word_hashes, word_spans


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes, anchored at runs of ``anchor`` tokens."""

    words: bool
    length: int
    anchor: int

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token values of all texts in a row, where each text's start, all bytes, and the tokens' starts and ends there."""
        data, offsets = flat_bytes(texts)
        if not self.words:
            at = np.arange(len(data) + 1)
            return data, offsets, data, at[:-1], at[1:]
        starts, ends, firsts = word_spans(data, offsets)
        return word_hashes(data, starts, ends), firsts, data, starts, ends

    def stretches(self, values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per stretch of the texts that start at ``firsts``: its text, its anchor, its first window and the number of windows."""
        if len(values) < self.length:
            return (np.zeros(0, np.int64),) * 4
        grams = rolling_hashes(values, self.anchor)
        high, low = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
        least = sliding_minimum(grams & high | np.arange(len(grams), dtype=np.uint64), self.length - self.anchor + 1)
        at = (least & low).astype(np.int64)
        inside = np.zeros(len(at) + 1, np.int8)  # windows within one text
        ends = np.maximum(firsts[1:] - self.length + 1, firsts[:-1])
        np.add.at(inside, np.minimum(firsts[:-1], len(at)), 1)
        np.add.at(inside, np.minimum(ends, len(at)), -1)
        valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
        new = valid.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
        starts = np.flatnonzero(new)
        total = np.append(0, np.cumsum(valid))
        n = np.diff(np.append(total[starts], total[-1]))
        text = np.searchsorted(firsts, starts, "right") - 1
        return text, grams[at[starts]].view(np.int64), starts - firsts[text], n
