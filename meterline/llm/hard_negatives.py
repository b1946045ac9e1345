"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

A row's score is its exact inner product with the anchor.  Anchors are taken
in blocks of bounded size, which are sent to every task; each task scores its
rows against a block and keeps only pairs that can still be among the first.
What is left is shuffled by anchor and sorted within partitions by (anchor,
falling score, id).  One pass over that order opens a window at each positive
and hands the negatives that follow to all open windows, so an anchor's pairs
are never held together.

A block takes two rounds, as a window's bounds are known only once the
anchor's first positives are.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.vectors import inner_products, is_usable, whole_components
from meterline.sources.storage import run_folder

RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)
PAIRS = "anchor_id long, score long, vec_id long"

# Rows and anchors that are multiplied at once, to bound a task's memory.
TILE_ROWS, TILE_ANCHORS = 4096, 256
NO_SCORE = -(1 << 62)


@dataclass(frozen=True)
class Mining:
    """What is mined: numbers of positives and negatives, and the least score of a negative in percent of the positive's."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    size: int = 64
    scale: int = 256
    anchors_per_block: int = 16_384


@dataclass(frozen=True)
class Anchors:
    """One block of anchors, and once it is known the highest and the lowest score of each anchor's windows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    highest: np.ndarray | None = None
    lowest: np.ndarray | None = None


def leading(scores: np.ndarray, n: int) -> np.ndarray:
    """Per row of ``scores`` the columns of its ``n`` highest values; of equal values the first columns."""
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n, None]
    above, ties = scores > least, scores == least
    ties &= np.cumsum(ties, axis=1) <= n - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | ties)[1].reshape(-1, n)


class Leaders:
    """The first ``n`` rows seen for each of ``m`` searches: by falling score, then by id."""

    def __init__(self, m: int, n: int):
        self.scores = np.full((m, n), NO_SCORE)
        self.ids = np.zeros((m, n), np.int64)

    def update(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of rows with rising ``ids`` for the searches ``at``."""
        n = self.scores.shape[1]
        columns = leading(scores, n)
        both = np.hstack([self.scores[at], np.take_along_axis(scores, columns, 1)])
        names = np.hstack([self.ids[at], ids[columns]])
        first = np.lexsort((names, -both), axis=1)[:, :n]
        self.scores[at] = np.take_along_axis(both, first, 1)
        self.ids[at] = np.take_along_axis(names, first, 1)


def _positives_of(anchors: Anchors, at: slice, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    same = (anchors.labels[at, None] == labels) & (anchors.ids[at, None] != ids)
    return [np.where(same, scores, NO_SCORE)]


def _negatives_of(anchors: Anchors, at: slice, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    other = (anchors.labels[at, None] != labels) & (anchors.ids[at, None] != ids)
    bounds = zip(anchors.lowest[at].T, anchors.highest[at].T)
    return [np.where(other & (scores >= low[:, None]) & (scores <= high[:, None]), scores, NO_SCORE) for low, high in bounds]


def _distinct(found: list[Leaders]) -> np.ndarray:
    """(anchor, score, id) of the rows that the searches found, each row once; rows that truly repeat stay apart."""
    rows = []
    for leaders in found:
        times = np.zeros_like(leaders.ids)
        for j in range(1, times.shape[1]):
            again = (leaders.scores[:, j] == leaders.scores[:, j - 1]) & (leaders.ids[:, j] == leaders.ids[:, j - 1])
            times[:, j] = np.where(again, times[:, j - 1] + 1, 0)
        anchor, place = np.nonzero(leaders.scores != NO_SCORE)
        rows.append(np.stack([anchor, *(x[anchor, place] for x in (leaders.scores, leaders.ids, times))], axis=1))
    return np.unique(np.concatenate(rows), axis=0)[:, :3]


def _best_pairs(rows: DataFrame, anchors: Anchors, mining: Mining, searches: Callable, n_searches: int, n: int) -> DataFrame:
    """Each task's first ``n`` rows of every search of every anchor, as pairs."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        found = [Leaders(len(block.ids), n) for _ in range(n_searches)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                part = part.take(pa.array(np.argsort(np.asarray(part.column("vec_id")), kind="stable")))
                ids, labels = np.asarray(part.column("vec_id")), np.asarray(part.column("label"))
                vectors = whole_components(part.column("embedding"), mining.size, mining.scale)
                for first in range(0, len(block.ids), TILE_ANCHORS):
                    at = slice(first, first + TILE_ANCHORS)
                    scores = inner_products(block.vectors[at], vectors)
                    for leaders, wanted in zip(found, searches(block, at, scores, ids, labels)):
                        leaders.update(at, wanted, ids)
        anchor, score, vec_id = _distinct(found).T
        columns = [pa.array(np.ascontiguousarray(c)) for c in (block.ids[anchor], score, vec_id)]
        yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "score", "vec_id"])

    return rows.mapInArrow(scored, PAIRS)


def _by_anchor(key: tuple) -> int:
    return zlib.crc32(b"%d" % key[0])


def in_order(pairs: DataFrame) -> RDD:
    """(anchor, falling score, whether a negative, id) of every pair, an anchor's pairs in a row and in this order."""
    keys = pairs.rdd.map(lambda p: ((p.anchor_id, -p.score, p.negative, p.vec_id), None))
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionAndSortWithinPartitions(n, _by_anchor).keys()


def _first_positives(n: int) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    def taken(keys: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_anchor in groupby(keys, key=lambda key: key[0]):
            yield from islice(of_anchor, n)

    return taken


def windows(mining: Mining) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    """Turns ordered pairs into result rows; at an equal score positives come first, so their windows are open."""

    def mined(keys: Iterator[tuple]) -> Iterator[tuple]:
        for anchor, of_anchor in groupby(keys, key=lambda key: key[0]):
            opened: list[list[int]] = []  # positive, its score, negatives so far
            for _, falling, negative, vec_id in of_anchor:
                if not negative:
                    opened.append([vec_id, -falling, 0])
                    continue
                opened = [w for w in opened if w[2] < mining.negatives and mining.least_percent * w[1] <= -100 * falling]
                for window in opened:
                    window[2] += 1
                    yield anchor, window[0], window[2], vec_id, window[1], -falling

    return mined


def _blocks(anchors: DataFrame, mining: Mining) -> Iterator[Anchors]:
    """The anchors in blocks of about ``anchors_per_block``; of rows with one id the smallest counts."""
    spark, path = anchors.sparkSession, run_folder(anchors.sparkSession, "anchors")
    one = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    n = math.ceil(anchors.count() / mining.anchors_per_block)
    dealt = one.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int"))
    dealt.repartition("block").write.partitionBy("block").parquet(path)
    stored = spark.read.schema(dealt.schema).parquet(path)
    for block in range(n):
        rows = stored.where(F.col("block") == block).toArrow()
        if rows.num_rows:
            vectors = whole_components(rows.column("embedding"), mining.size, mining.scale)
            yield Anchors(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors)


def _with_windows(block: Anchors, positives: list[tuple], mining: Mining) -> Anchors:
    """``block`` with the windows below the scores of its anchors' ``positives``; places without one stay empty."""
    place = {anchor: i for i, anchor in enumerate(block.ids.tolist())}
    highest = np.full((len(place), mining.positives), NO_SCORE)
    lowest = np.zeros_like(highest)
    for anchor, of_anchor in groupby(positives, key=lambda key: key[0]):
        for k, (_, falling, _, _) in enumerate(of_anchor):
            highest[place[anchor], k] = -falling
            lowest[place[anchor], k] = -(mining.least_percent * falling // 100)
    return replace(block, highest=highest, lowest=lowest)


def mine(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """The first hard negatives for every anchor and each of its first positives.

    ``vectors`` has the columns vec_id, label and embedding; others are ignored.
    ``is_anchor`` marks the anchors among them.

    * A row with a NULL id, label or vector, another number of components than
      ``size``, or a component that is NULL, NaN, infinite or too large for
      exact scores takes no part.
    * Higher scores come first, equal ones by the smaller id.
    * Rows with an anchor's id are no partners of it.  Of several rows with one
      anchor id the smallest by label and vector is the anchor.  Any other row
      that repeats counts each time, as a positive and as a negative.
    * An anchor without positives, or without negatives close to them, gives no
      row; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    usable = vectors.where(known & is_usable(F.col("embedding"), mining.size, mining.scale))
    columns = (F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding"))
    rows = usable.select(*columns)
    path = run_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in _blocks(usable.where(is_anchor).select(*columns), mining):
        near = _best_pairs(rows, block, mining, _positives_of, 1, mining.positives).withColumn("negative", F.lit(False))
        first = in_order(near).mapPartitions(_first_positives(mining.positives)).collect()  # a few per anchor of the block
        bounded = _with_windows(block, first, mining)
        far = _best_pairs(rows, bounded, mining, _negatives_of, mining.positives, mining.negatives)
        positives = spark.createDataFrame([(a, -s, v, False) for a, s, _, v in first], f"{PAIRS}, negative boolean")
        found = in_order(far.withColumn("negative", F.lit(True)).unionByName(positives)).mapPartitions(windows(mining))
        spark.createDataFrame(found, RESULT, verifySchema=False).write.mode("append").parquet(path)
    return spark.read.schema(spark.createDataFrame([], RESULT).schema).parquet(path)
