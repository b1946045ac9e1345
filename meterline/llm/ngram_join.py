"""Similarity join of documents on their word n-grams, by vertical partitioning.

All distinct n-grams are put in one global order, which is cut into
fragments.  Every document's set is cut at the same places.

* Candidates: in the leading fragment n-grams are ordered by how many sets
  have them.  Sets that are similar enough share an n-gram among the first of
  their own, where such n-grams are rare.
* For candidate pairs, the overlap is counted in each fragment separately and
  summed per pair; the sums decide exactly.

Equal sets are joined before anything else.  Large groups of near copies are
not compared pair by pair: first every set meets one pivot of each rare n-gram
it has, the set with the fewest n-grams of its own; afterwards only sets that
are not yet connected are compared.

Letters A-Z are lower-cased.  A text with fewer words than an n-gram counts
as one n-gram; texts without words (NULL included) are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.sequences import byte_slices, flat_bytes, mixed, ranges, span_hashes, word_hashes, word_spans
from meterline.llm.text import checkpointed, join_by_document, sized_broadcast

WORDS = 3
MIN_PERCENT = 90
# The order is cut by the two highest bits of an n-gram's hash.
FRAGMENTS = 4
# Every set has a bit vector of as many 64-bit words: a bit is set where an odd
# number of n-grams fall on it.  Bits in which two sets differ stand for
# n-grams that only one of them has.
PARITY_WORDS = 8

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct n-gram hashes in order, one text after the other, and where each starts, with the end."""
    data, offsets = flat_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(LOWER[data], starts, ends)
    n_words = np.diff(firsts)
    n = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    begin = ranges(firsts[:-1], n)
    grams = span_hashes(words, begin, begin + np.repeat(np.minimum(n_words, width), n))
    borders = np.append(0, np.cumsum(n)).tolist()
    sets = [np.unique(grams[a:b]) for a, b in zip(borders, borders[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def _longest_prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first n-grams of a set of ``n`` must hold a shared one."""
    return n + (-percent * n) // 100 + 1


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_hash, a hash of the set, its size, and the n-grams that may be in its prefix.

    Those are all of the leading fragment and, if they are too few, the next in order.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                grams, starts = _sets(part.column("text"), width)
                n = np.diff(starts)
                sums = np.append(np.uint64(0), np.cumsum(mixed(grams)))
                key = mixed(np.diff(sums[starts]) + n.astype(np.uint64)).view(np.int64)
                leading = np.append(0, np.cumsum(grams < np.uint64(1 << 64 - 2)))
                n_leading = np.diff(leading[starts])
                n_sent = np.minimum(np.maximum(n_leading, _longest_prefix(n, percent)), n)
                sent = grams[ranges(starts[:-1], n_sent)].view(np.int64)
                at = pa.array(np.append(0, np.cumsum(n_sent)).astype(np.int32))
                columns = [pa.array(key), pa.array(n), pa.array(n_leading), pa.ListArray.from_arrays(at, pa.array(sent))]
                names = ["doc_id", "text_hash", "set", "n", "n_leading", "grams"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), *columns], names=names)

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    empty = rows.drop("text").withColumns({c: F.lit(0).cast("long") for c in ("set", "n", "n_leading")})
    return rows.mapInArrow(signed, empty.withColumn("grams", F.array().cast("array<long>")).schema)


def _prefixes(signatures: DataFrame, percent: int) -> DataFrame:
    """N-grams that may link sets: gram, set, n and the n-gram's place in the set's own order.

    N-grams of the leading fragment come first, rare before frequent.  Those
    of one set only are counted but not returned.
    """
    sets = signatures.where("n > 0").select("set", "n", "n_leading", "grams").dropDuplicates(["set"])
    rows = sets.select("set", "n", "n_leading", F.posexplode_outer("grams").alias("at", "gram"))
    often = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    later = F.col("at") >= F.col("n_leading")
    order = F.struct(later.alias("later"), F.when(later, F.col("at")).otherwise(F.col("sets")).alias("by"), "gram")
    shared = (
        rows.join(often, "gram")
        .groupBy("set", "n", "n_leading")
        .agg(F.sort_array(F.collect_list(order)).alias("grams"))
        .withColumn("alone", F.col("n_leading") - F.size(F.filter("grams", lambda g: ~g["later"])))
    )
    place = F.when(F.col("g.later"), F.col("g.by")).otherwise(F.col("alone") + F.col("i"))
    return (
        shared.select("set", "n", "alone", F.posexplode_outer("grams").alias("i", "g"))
        .select(F.col("g.gram").alias("gram"), "set", "n", place.cast("long").alias("place"))
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100))
    )


def _may_link(percent: int) -> Column:
    """Whether two sets can share enough, given what each can't share with the other (columns of aliases x and y)."""
    both = F.col("x.n") + F.col("y.n")
    most = F.least(F.col("x.n") - F.col("x.alone"), F.col("y.n") - F.col("y.alone"))
    words = [(F.get("x.parity", F.lit(i)), F.get("y.parity", F.lit(i))) for i in range(PARITY_WORDS)]
    differ = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in words)
    return ((100 + percent) * most >= percent * both) & ((100 + percent) * differ <= (100 - percent) * both)


def _fragments(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The sets of ``wanted`` (text_hash, set), one array of n-grams per fragment: set, parity and fragments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                grams, starts = _sets(part.column("text"), width)
                owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
                place = owner * FRAGMENTS + (grams >> np.uint64(62)).astype(np.int64)
                at = np.searchsorted(place, np.arange(part.num_rows * FRAGMENTS + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(grams.view(np.int64)))
                every = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * FRAGMENTS)
                size = PARITY_WORDS * 64
                on_bit = np.bincount(owner * size + (grams % np.uint64(size)).astype(np.int64), minlength=part.num_rows * size)
                parity = np.packbits((on_bit & 1).astype(bool), bitorder="little").view(np.int64)
                words = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * PARITY_WORDS)
                columns = [part.column("set"), pa.ListArray.from_arrays(words, pa.array(parity))]
                columns.append(pa.ListArray.from_arrays(every, lists))
                yield pa.RecordBatch.from_arrays(columns, names=["set", "parity", "fragments"])

    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(sized_broadcast(wanted), "text_hash")
    found = texts.select("text", "set").mapInArrow(cut, "set long, parity array<long>, fragments array<array<long>>")
    return found.dropDuplicates(["set"])


def _with_alone(rows: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Add ``parity`` and ``alone``: how many n-grams of a set no partner can have; sets with too many go.

    These are n-grams that only this set has, or those that stand before the
    first shared one in its order.
    """
    owners = fragments.select("set", F.explode_outer(F.flatten("fragments")).alias("gram")).groupBy("gram")
    single = owners.agg(F.count(F.lit(1)).alias("sets"), F.min("set").alias("set")).where("sets = 1")
    counts = single.groupBy("set").agg(F.count(F.lit(1)).alias("own"))
    alone = F.greatest("place", F.coalesce("own", F.lit(0)))
    found = rows.join(counts, "set", "left").select("gram", "set", "n", alone.alias("alone"))
    found = found.where(100 * (F.col("n") - F.col("alone")) >= percent * F.col("n"))
    return found.join(fragments.select("set", "parity"), "set")


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, with sizes n_a and n_b) whose overlaps, summed over the fragments, are large enough."""
    of_a = fragments.select(F.col("set").alias("a"), F.col("fragments").alias("in_a"))
    of_b = fragments.select(F.col("set").alias("b"), F.col("fragments").alias("in_b"))
    shared = sum(F.size(F.array_intersect(F.get("in_a", F.lit(i)), F.get("in_b", F.lit(i)))) for i in range(FRAGMENTS))
    return (
        pairs.join(of_a, "a")
        .join(of_b, "b")
        .select("a", "b", "n_a", "n_b", shared.alias("shared"))
        .where((100 + percent) * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b", "shared")
    )


def linked_sets(docs: DataFrame, signatures: DataFrame, width: int, percent: int) -> DataFrame:
    """Components of different sets that are linked: node (a set) and component."""
    rows = checkpointed(_prefixes(signatures, percent))
    found = rows.select("set").distinct()
    wanted = signatures.join(found, "set").groupBy("set").agg(F.min("text_hash").alias("text_hash"))
    fragments = checkpointed(_fragments(docs, checkpointed(wanted), width))
    rows = checkpointed(_with_alone(rows, fragments, percent))
    columns = [F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")]

    pivots = rows.groupBy("gram").agg(F.min(F.struct("alone", "set", "n", "parity")).alias("p")).select("gram", "p.*")
    near = rows.alias("x").join(pivots.alias("y"), "gram").where((F.col("x.set") != F.col("y.set")) & _may_link(percent))
    first = checkpointed(_links(near.select(*columns).distinct(), fragments, percent))
    known = checkpointed(components(first))

    own = F.coalesce("component", "set").alias("component")
    placed = rows.join(known.withColumnRenamed("node", "set"), "set", "left").select("gram", "set", "n", "alone", "parity", own)
    open_grams = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = checkpointed(placed.join(open_grams.where("low <> high").select("gram"), "gram"))
    apart = (F.col("x.set") < F.col("y.set")) & (F.col("x.component") != F.col("y.component")) & _may_link(percent)
    rest = placed.alias("x").join(placed.alias("y"), (F.col("x.gram") == F.col("y.gram")) & apart)
    second = _links(rest.select(*columns).distinct(), fragments, percent)
    return components(first.union(second))


def _members(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n (n-grams of its set) and component, which linked sets share."""
    signatures = checkpointed(_signatures(docs, width, percent))
    linked = linked_sets(docs, signatures, width, percent)
    members = signatures.select("doc_id", "text_hash", "set", "n").join(linked.withColumnRenamed("node", "set"), "set", "left")
    return members.withColumn("component", F.coalesce("component", "set"))


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the row's own included; NULL ids count only where there is no other.
    """
    members = _members(docs, width, percent)
    smallest = members.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), component_id.alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Groups are told by their texts alone, so different texts stay even if they
    share an id or have none.  Documents without words all stay.
    """
    found = checkpointed(_members(docs, width, percent).where("n > 0").select("doc_id", "text_hash", "component"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    groups = found.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.min(order).alias("one")).where("rows > 1")
    first = F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.col("text_hash") == F.col("one.text_hash"))
    grouped = found.join(groups, "component").groupBy("doc_id", "text_hash", first.alias("first"))
    grouped = checkpointed(grouped.agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 OR NOT first"))
    keys = ("doc_id", "text_hash")
    # Of rows that repeat the first one, one comes back.
    repeated = join_by_document(docs, grouped.where("first").select(*keys), "left_semi").dropDuplicates(["doc_id", "text"])
    return join_by_document(docs, grouped.select(*keys), "left_anti").union(repeated)
