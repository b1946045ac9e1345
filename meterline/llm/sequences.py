"""Texts as NumPy arrays, for operators that run on Arrow batches inside tasks.

Batches are cut into slices of bounded size, so the arrays of one step stay
small; only a single longer text makes a larger slice, and it stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LONG_WORD = 256

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15


def byte_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with up to ``most`` bytes in ``column``, one row at least."""
    if not batch.num_rows:
        return
    sizes = batch.column(column).cast(pa.binary()).fill_null(b"")
    ends = np.cumsum(np.diff(flat_bytes(sizes)[1]))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in a row, and where each value starts, with the end; NULL is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words start in these arrays, with the end."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(BLANK[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = hashes.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept, as every slice of texts needs them."""
    if base not in _kept or len(_kept[base]) < n:
        powers = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        powers[0] = 1
        _kept[base] = np.multiply.accumulate(powers)
    return _kept[base][:n]


_kept: dict[int, np.ndarray] = {}


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, equal for equal content wherever it lies."""
    spread = _BYTES[values] if values.dtype == np.uint8 else mixed(values)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(spread * _powers(_BASE, len(values)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


_BYTES = mixed(np.arange(1, 257))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word.

    Long words of a regular build can share their :func:`span_hashes`, so
    those are hashed by a cryptographic function.
    """
    hashes = span_hashes(data, starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest())
    return hashes


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One span of each content, and for every span the place of its content among them.

    Hashes bring equal spans together; their bytes decide whether they are equal.
    """
    _, first, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes, of = ends - starts, first[where]
    if np.array_equal(sizes, sizes[of]) and np.array_equal(data[ranges(starts, sizes)], data[ranges(starts[of], sizes)]):
        return first, where
    raw, places = data.tobytes(), {}
    where = np.array([places.setdefault(raw[a:b], len(places)) for a, b in zip(starts.tolist(), ends.tolist())])
    return np.unique(where, return_index=True)[1], where


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hashes of all runs of ``width`` values, as :func:`span_hashes` gives them."""
    spread = _BYTES[values] if values.dtype == np.uint8 else mixed(values)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(spread * _powers(_BASE, len(values)), out=sums[1:])
    n = max(len(values) - width + 1, 0)
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    return mixed((sums[width:] - sums[: len(sums) - width])[:n] * inverse + np.uint64(width))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from minima over blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])
