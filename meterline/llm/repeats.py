"""Removal of passages that stand in several places of a text collection.

Every token (byte or word) covered by a repeated window is removed, its first
occurrence included.  Windows are judged on the input and never cross texts.

Stretches of windows with equal anchors are brought together (see
:mod:`meterline.llm.anchors`).  Most anchors occur once.  A first pass counts
them and marks the others in a bitmap of fixed size, so that the second one
writes and shuffles only stretches that may be repeated.  Equal stretches are merged first and are
repeated as a whole; so a group of copies, however large, weighs as much as
one.  Stretches that differ are put into shards of bounded size, which hold
all that share an anchor, and an index of the shard finds the repeated
windows: a suffix array for bytes, an FM-index for words.

An anchor may have more differing stretches than fit a shard, as at the edges
of a passage that very many texts share.  Their windows are dealt out singly, by
a hash of the whole window, and two places of each that has several are indexed.

NULL and short texts have no windows and stay as they are; repeated rows count
as repeated texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm import fm_index, suffix_array
from meterline.llm.anchors import Windows
from meterline.llm.sequences import SLICE_BYTES, binary_array, byte_slices, flat_bytes, ranges, span_hashes, word_hashes, word_spans
from meterline.llm.text import checkpointed, free_name, sized_broadcast

BYTE_WINDOWS = Windows(words=False, length=200, anchor=24)
WORD_WINDOWS = Windows(words=True, length=35, anchor=4)
SHARD_BYTES = 2 << 20

# Slots of the bitmap, 32 MB, and how many Spark puts into one value.  With very
# many anchors more of them share a slot; then more stretches are looked at in vain.
MARKS, PART_MARKS = 1 << 28, 1 << 15


def _repeated_anchors(docs: DataFrame, windows: Windows) -> DataFrame:
    """The anchors that more than one stretch has."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                values, firsts, *_ = windows.tokens(part.column("text"))
                anchors, times = np.unique(windows.stretches(values, firsts)[1], return_counts=True)
                columns = [pa.array(anchors), pa.array(times.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "times"])

    counts = docs.select("text").mapInArrow(counted, "anchor long, times long")
    return counts.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")


def _marked(anchors: DataFrame) -> Broadcast[np.ndarray]:
    """A bit for each of ``MARKS`` slots: whether one of ``anchors`` falls there.  Its size is fixed."""
    slot = F.pmod("anchor", F.lit(MARKS)) + 1
    bits = anchors.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    marks = np.zeros((MARKS // PART_MARKS, PART_MARKS // 8), np.uint8)
    for row in bits.toLocalIterator():
        marks[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return anchors.sparkSession.sparkContext.broadcast(marks.reshape(-1))


def _stretches(keyed: DataFrame, windows: Windows, marked: Broadcast[np.ndarray]) -> DataFrame:
    """The stretches whose anchor is marked: anchor, content (a hash of its tokens), text_hash, first window, number of windows and bytes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = marked.value
        for batch in batches:
            for part in byte_slices(batch, "text"):
                values, firsts, data, starts, ends = windows.tokens(part.column("text"))
                text, anchor, first, n = windows.stretches(values, firsts)
                slot = anchor % MARKS
                kept = np.flatnonzero(marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                text, anchor, first, n = text[kept], anchor[kept], first[kept], n[kept]
                at = firsts[text] + first
                content = span_hashes(values, at, at + n + windows.length - 1).view(np.int64)
                begin, end = starts[at], ends[at + n + windows.length - 2]
                passages = binary_array(data[ranges(begin, end - begin)], np.append(0, np.cumsum(end - begin)))
                columns = [pa.array(anchor), pa.array(content), part.column("text_hash").take(pa.array(text))]
                columns += [pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), passages]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "text_hash", "first", "n", "passage"])

    return keyed.mapInArrow(found, "anchor long, content long, text_hash long, first int, n int, passage binary")


def _single_windows(contents: DataFrame, windows: Windows) -> DataFrame:
    """Every window of the passages: its hash, its content, its place there and its bytes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "passage", SLICE_BYTES // windows.length):
                values, firsts, data, starts, ends = windows.tokens(part.column("passage"))
                n = np.asarray(part.column("n")).astype(np.int64)
                at = ranges(firsts[:-1], n)
                begin, end = starts[at], ends[at + windows.length - 1]
                window = span_hashes(values, at, at + windows.length).view(np.int64)
                passages = binary_array(data[ranges(begin, end - begin)], np.append(0, np.cumsum(end - begin)))
                content = part.column("content").take(pa.array(np.repeat(np.arange(len(n)), n)))
                columns = [pa.array(window), content, pa.array(ranges(np.zeros(len(n), np.int64), n).astype(np.int32)), passages]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "content", "begin", "passage"])

    return contents.select("content", "n", "passage").mapInArrow(found, "window long, content long, begin int, passage binary")


def _repeated_in_shard(windows: Windows):
    """A function from the passages of a shard to runs of repeated windows: content, begin and length.

    A passage that is alone in its group shares no window with another and isn't indexed.
    """

    def search(shard: pa.Table) -> pa.Table:
        _, group, members = np.unique(shard.column("group").to_numpy(), return_inverse=True, return_counts=True)
        shard = shard.take(pa.array(np.flatnonzero(members[group] > 1)))
        passages = shard.column("passage").combine_chunks()
        passages = pa.concat_arrays(passages.chunks) if isinstance(passages, pa.ChunkedArray) else passages
        data, offsets = flat_bytes(passages)
        if windows.words:
            starts, ends, offsets = word_spans(data, offsets)
            known, values = np.unique(word_hashes(data, starts, ends), return_inverse=True)
            size = len(known) + 2
        else:
            values, size = data, 258
        # 0 ends the text, 1 stands between passages.
        sizes = np.diff(offsets)
        begin = offsets[:-1] + np.arange(len(sizes))
        text = np.ones(len(values) + len(sizes) + 1, np.int64)
        text[ranges(begin, sizes)] = values.astype(np.int64) + 2
        text[-1] = 0
        if windows.words:
            repeated = fm_index.repeated_windows(text, size, begin, begin + sizes, windows.length)
        else:
            repeated = suffix_array.repeated_windows(text, size, 1, windows.length)
        edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = np.searchsorted(begin, first, "right") - 1
        content = shard.column("content").take(pa.array(owner))
        runs = [pa.array((first - begin[owner]).astype(np.int32)), pa.array((last - first).astype(np.int32))]
        return pa.table([content, *runs], names=["content", "begin", "length"])

    return search


def _in_shards(parts: DataFrame) -> DataFrame:
    """The passages dealt out by their group to so many shards that each gets about ``SHARD_BYTES``."""
    n_bytes = parts.agg(F.sum(F.length("passage"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("group"), F.lit(n_bytes // SHARD_BYTES + 1)).alias("shard")
    return parts.select(shard, "group", "content", "passage")


def repeated_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """Runs of repeated windows per text: text_hash and ``runs``, an array of (first, n)."""
    keyed = docs.select("text", F.xxhash64("text").alias("text_hash"))
    stretches = checkpointed(_stretches(keyed, windows, _marked(_repeated_anchors(docs, windows))))
    # Copies are merged where they lie, so no anchor brings them all to one task.
    one = (F.first("n").alias("n"), F.first("passage").alias("passage"))
    contents = checkpointed(stretches.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), *one))
    whole = contents.where("copies > 1").select("content", F.lit(0).alias("begin"), F.col("n").alias("length"))
    sizes = contents.groupBy("anchor").agg(F.sum(F.length("passage")).alias("size"))
    crowded = checkpointed(sizes.where(F.col("size") > SHARD_BYTES).select("anchor"))
    parts = contents.select(F.col("anchor").alias("group"), "content", "passage")
    single = None
    if not crowded.isEmpty():
        crowded = sized_broadcast(crowded)
        parts = parts.join(crowded, F.col("group") == F.col("anchor"), "left_anti")
        single = _single_windows(contents.join(crowded, "anchor", "left_semi"), windows)
        place = F.struct("content", "begin", "passage")
        pairs = single.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
        pairs = pairs.select("window", F.inline(F.array("low", "high")))
        pairs = pairs.select(F.col("window").alias("group"), F.col("window").alias("content"), "passage")
        parts = checkpointed(parts.union(pairs))
    searched = _in_shards(parts).groupBy("shard").applyInArrow(
        _repeated_in_shard(windows), "content long, begin int, length int"
    )
    if single is not None:
        searched = checkpointed(searched)
        repeated = searched.select(F.col("content").alias("window")).distinct()
        again = single.join(repeated, "window").select("content", "begin", F.lit(1).alias("length"))
        searched = searched.union(again)
    runs = stretches.select("content", "text_hash", "first").join(checkpointed(whole.union(searched)), "content")
    run = F.struct((F.col("first") + F.col("begin")).alias("first"), F.col("length").alias("n"))
    return runs.groupBy("text_hash").agg(F.collect_set(run).alias("runs"))


def without_repeats(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` with ``text`` replaced by what is left of it and counts of what was removed.

    ``kept`` (binary) holds the remaining bytes, or the remaining words with one
    blank between them.  ``n_tokens``, ``n_removed`` and ``n_spans`` (long) count
    bytes or words, removed ones, and the unbroken runs of removed ones.  All
    rows and other columns stay; existing columns of these names are replaced.
    """
    new = ("n_tokens", "n_removed", "n_spans", "kept")
    docs = docs.drop(*new)
    key, found = free_name(docs, "_text_hash"), free_name(docs, "_runs")
    runs = repeated_runs(docs, windows).select(F.col("text_hash").alias(key), F.col("runs").alias(found))
    joined = docs.join(runs, F.xxhash64("text") == F.col(key), "left").drop(key)
    others = [c for c in docs.columns if c != "text"]

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                values, firsts, data, starts, ends = windows.tokens(part.column("text"))
                lists = part.column(found)
                runs = lists.flatten()
                text = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths().fill_null(0)))
                begin = firsts[text] + np.asarray(runs.field("first"))
                edges = np.zeros(len(values) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + np.asarray(runs.field("n")) + windows.length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                borders = firsts[:-1][firsts[:-1] < len(values)]
                opens[borders] = gone[borders]
                left = np.flatnonzero(~gone)
                sizes = ends[left] - starts[left]
                at = np.searchsorted(left, firsts)
                if windows.words:  # with the blank after each word but a text's last
                    sizes += 1
                    data = np.append(data, np.uint8(0x20))
                    where = ranges(starts[left], sizes)
                    where[np.cumsum(sizes) - 1] = len(data) - 1
                    filled = at[1:] > at[:-1]
                    last = (np.cumsum(sizes) - 1)[at[1:][filled] - 1]
                    where = np.delete(where, last)
                    sizes[at[1:][filled] - 1] -= 1
                else:
                    where = left
                kept = binary_array(data[where], np.append(0, np.cumsum(sizes))[at])
                sums = [np.append(0, np.cumsum(x)) for x in (gone, opens)]
                counts = [np.diff(firsts), *(np.diff(x[firsts]) for x in sums)]
                columns = [part.column(c) for c in others] + [pa.array(c.astype(np.int64)) for c in counts] + [kept]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, *new])

    empty = docs.drop("text").withColumns({c: F.lit(0).cast("long") for c in new[:3]}).withColumn("kept", F.lit(b""))
    return joined.mapInArrow(removed, empty.select(*others, *new).schema)
