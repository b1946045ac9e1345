r"""Byte-level BPE: texts to token ids and back.

Texts are first cut into pieces the way the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

would cut them, but without running it: every character gets a class, every
class is a function from the state before it to the state after it, and as
such functions can be joined in any grouping, whole blocks of characters are
scanned side by side.  A piece starts where the state says so.

Each piece is then merged pair by pair, lowest rank first.  Pieces repeat a
lot, so a task keeps what it has merged.  The byte offsets of the tokens are
kept with the ids.  NULL texts count as empty and give no tokens.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.sequences import binary_array, byte_slices, distinct_spans, flat_bytes, ranges

# Character classes.  QUOTE1 and QUOTE2 are apostrophes before a contraction's
# one or two letters; GAP is white space before white space or the text's end;
# JOIN is a blank before something else, which belongs to what follows it, and
# ALONE any other white space there.
LETTER, NUMBER, OTHER, QUOTE1, QUOTE2, GAP, JOIN, ALONE = range(8)
# The same classes on a text's first character, where no piece is open.
FIRST = 8
# States: what the open piece consists of.
NOTHING, LETTERS, NUMBERS, OTHERS, GAPS, JOINED, ONE_LEFT, TWO_LEFT = range(8)

WHITE_SPACE = (0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, *range(0x09, 0x0E), 0x20, *range(0x2000, 0x200B))

BLOCK = 128
LONG_PIECE = 256
CACHED_PIECES = 500_000
NO_PAIR = 1 << 60


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if kind >= FIRST:
        state, kind = NOTHING, kind - FIRST
    if state in (ONE_LEFT, TWO_LEFT):
        return (NOTHING if state == ONE_LEFT else ONE_LEFT), False
    if kind in (QUOTE1, QUOTE2):
        if state in (OTHERS, JOINED):
            return OTHERS, False
        return (ONE_LEFT if kind == QUOTE1 else TWO_LEFT), True
    if kind in (JOIN, ALONE):
        return (JOINED if kind == JOIN else NOTHING), True
    after = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, GAP: GAPS}[kind]
    return after, not (state == after or state == JOINED and kind != GAP)


AFTER = np.array([[_step(s, k)[0] for s in range(8)] for k in range(16)], np.uint8)
STARTS = np.array([[_step(s, k)[1] for s in range(8)] for k in range(16)], bool)


@cache
def _code_point_classes() -> np.ndarray:
    letters = {"L": LETTER, "N": NUMBER}
    kinds = np.array([letters.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[list(WHITE_SPACE)] = GAP
    return kinds


def classes(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The class of every character of texts in a row; ``firsts`` are the texts' first characters."""
    kinds = _code_point_classes()[points]
    following = np.zeros((2, len(points) + 2), points.dtype)
    following[0, : len(points)] = points
    following[0, firsts] = 0
    one = following[0, 1 : len(points) + 1]
    two = np.where(one == 0, 0, following[0, 2 : len(points) + 2])
    quote = points == ord("'")
    kinds[quote & np.isin(one, [ord(c) for c in "stmd"])] = QUOTE1
    for a, b in ("re", "ve", "ll"):
        kinds[quote & (one == ord(a)) & (two == ord(b))] = QUOTE2
    filled = np.append(kinds[1:] != GAP, False)
    filled[firsts[firsts > 0] - 1] = False
    last = (kinds == GAP) & filled
    kinds[last] = np.where(points[last] == 0x20, JOIN, ALONE)
    kinds[firsts] += FIRST
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces start, by a scan over blocks of transition functions."""
    n = len(kinds)
    rows = -(-n // BLOCK)
    blocks = np.full(rows * BLOCK, ALONE, np.uint8)
    blocks[:n] = kinds
    columns = np.ascontiguousarray(blocks.reshape(rows, BLOCK).T).astype(np.intp)
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:  # each block as one function
        whole = AFTER[column[:, None], whole]
    step = 1
    while step < rows:  # join each with all before it
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].astype(np.intp), 1)
        step *= 2
    state = np.append(np.uint8(NOTHING), whole[:-1, NOTHING])
    starts = np.empty((BLOCK, rows), bool)
    for at, column in enumerate(columns):
        starts[at] = STARTS[column, state]
        state = AFTER[column, state]
    return np.flatnonzero(starts.T.reshape(-1)[:n])


class Vocabulary:
    """Ranks of a vocabulary file, pair merging and the pieces merged so far."""

    def __init__(self, lines: list[str]) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        self.ranks = tokens
        self.singles = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {
            (tokens[t[:i]] << 32) | tokens[t[i:]]: rank
            for t, rank in tokens.items()
            for i in range(1, len(t))
            if t[:i] in tokens and t[i:] in tokens
        }
        self.pair_keys = np.array(sorted(self.pairs))
        self.pair_values = np.array([self.pairs[k] for k in self.pair_keys.tolist()])
        ordered = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            ordered[rank] = token
        self.lengths = np.array([len(t) for t in ordered])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.known: dict[bytes, np.ndarray] = {}

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, NO_PAIR where they don't merge."""
        keys = (a.astype(np.int64) << 32) | b
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, self.pair_values[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece.  All pieces take their next merge at once."""
        whole = [self.ranks.get(p, -1) for p in pieces]
        merged = [np.array([i], np.int32) for i in whole]
        left = [n for n, i in enumerate(whole) if i < 0 and len(pieces[n]) <= LONG_PIECE]
        for n in range(len(pieces)):
            if whole[n] < 0 and len(pieces[n]) > LONG_PIECE:
                merged[n] = self.merge_long(pieces[n])
        if not left:
            return merged
        ids = self.singles[np.frombuffer(b"".join(pieces[n] for n in left), np.uint8)]
        owner = np.repeat(np.array(left), [len(pieces[n]) for n in left])
        near = np.full(len(ids), NO_PAIR)
        same = owner[:-1] == owner[1:]
        near[:-1][same] = self.pair_ranks(ids[:-1][same], ids[1:][same])
        while len(ids):
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(firsts, len(ids)))
            least = np.minimum.reduceat(near, firsts)
            at = np.flatnonzero(near == np.repeat(least, sizes))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]  # the first of each piece
            done = least == NO_PAIR
            for first, size in zip(firsts[done].tolist(), sizes[done].tolist()):
                merged[owner[first]] = ids[first : first + size].copy()
            at = at[~done]
            ids[at] = least[~done]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            ids, owner, near = ids[keep], owner[keep], near[keep]
            for i in (moved, moved[moved > 0] - 1):
                follows = i + 1 < len(ids)
                follows[follows] = owner[i[follows]] == owner[i[follows] + 1]
                near[i] = NO_PAIR
                near[i[follows]] = self.pair_ranks(ids[i[follows]], ids[i[follows] + 1])
        return merged

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of a long piece, by a heap of pairs, so that time stays near linear."""

        def pair(a: int, b: int) -> int:
            return self.pairs.get((a << 32) | b, NO_PAIR)

        ids = self.singles[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [-1, *range(len(ids) - 1)]
        heap = [(pair(a, b), i) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if rank == NO_PAIR:
                break
            j = after[i]
            if ids[i] < 0 or j < 0 or pair(ids[i], ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                heapq.heappush(heap, (pair(rank, ids[after[i]]), i))
            if before[i] >= 0:
                heapq.heappush(heap, (pair(ids[before[i]], rank), before[i]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts in a row, and where each text's ids start, with the end."""
        data, offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begins = np.append((data & 0xC0) != 0x80, True)  # characters by their first byte
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(begins)
        firsts = np.searchsorted(at, np.unique(offsets[offsets < len(data)]))
        starts = at[piece_starts(classes(points, firsts))]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        ends = np.append(starts[1:], len(data))
        first, where = distinct_spans(data, starts, ends)
        raw, known = data.tobytes(), self.known
        pieces = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        new = [p for p in pieces if p not in known]
        known.update(zip(new, self.merge(new)))
        lists = [known[p] for p in pieces]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.concatenate(lists)[ranges((np.cumsum(sizes) - sizes)[where], sizes[where])]
        ends = np.append(0, np.cumsum(sizes[where]))
        return ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes behind ids in a row, and where each text starts, with the end."""
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        return self.bytes[ranges(self.firsts[ids], lengths)], ends[offsets]


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(lines) -> Vocabulary:
    """The vocabulary of a broadcast rank file, built once per worker process."""
    if lines.value[0] not in _loaded:
        _loaded.clear()
        _loaded[lines.value[0]] = Vocabulary(lines.value[1].splitlines())
    return _loaded[lines.value[0]]


def _ranks(df: DataFrame, path: str):
    """The rank file as a broadcast; its size is that of the vocabulary, whatever the input."""
    text = df.sparkSession.read.text(path, wholetext=True).first()[0]
    return df.sparkSession.sparkContext.broadcast((hash(text), text))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids`` and ``offsets``, two arrays of int.

    ``offsets`` are the bytes at which the tokens end.  Rows and other columns
    stay; existing columns ``ids`` and ``offsets`` are replaced.
    """
    docs = docs.select("text", *[c for c in docs.columns if c not in ("text", "ids", "offsets")])
    ranks = _ranks(docs, ranks_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, starts = vocabulary.encode(part.column("text"))
                ends = np.cumsum(vocabulary.lengths[ids])
                sizes = np.diff(starts)
                before = np.append(0, ends)[starts[:-1]]
                at = pa.array(starts.astype(np.int32))
                ends = (ends - np.repeat(before, sizes)).astype(np.int32)
                arrays = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *arrays], names=[*part.schema.names[1:], "ids", "offsets"])

    kept = docs.drop("text").withColumns({c: F.array().cast("array<int>") for c in ("ids", "offsets")})
    return docs.mapInArrow(encoded, kept.schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes that its ``ids`` stand for; NULL ids give none."""
    encoded = encoded.drop("decoded")
    ranks = _ranks(encoded, ranks_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids")
                sizes = np.array(lists.value_lengths().fill_null(0), np.int64)
                ids = np.asarray(lists.flatten())
                data = binary_array(*vocabulary.decode(ids, np.append(0, np.cumsum(sizes))))
                yield pa.RecordBatch.from_arrays([*part.columns, data], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, encoded.withColumn("decoded", F.lit(b"")).schema)
