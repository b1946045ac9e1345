"""k-means over embeddings that rescans only the vectors whose cluster may have changed.

For each vector, the distance to the nearest other centroid less that to its
own is the gap by which its assignment is safe.  When centroids move, no gap of a cluster
shrinks by more than its own centroid's drift plus the largest drift of another one.
So a gap is stored with the drift its cluster had accumulated by then, and
expires when the cluster's drift has caught up with it.  Each block of vectors
keeps the gaps of each cluster in a heap: the expired ones form its top and
are found without a look at the others.  Only these vectors are popped,
compared with all centroids and pushed again.

Vectors are stored once, in packed blocks.  The heaps and the sums of the
clusters change from round to round; they are small, stay with their block's
partition and are checkpointed, so a lost executor costs one round at most.
Centroids and sums are whole numbers, so the result doesn't depend on how rows
are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.llm.text import checkpointed
from meterline.llm.vectors import inner_products, is_usable, whole_components
from meterline.sources.storage import checkpoint_root

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
BLOCK_ROWS = 4096
# Gaps are stored smaller by this share of the distances, which covers rounding.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Number of clusters and rounds, the seed of the first centroids, and the scale at which components are floored."""

    clusters: int = 8
    rounds: int = 10
    seed: int = 3
    size: int = 64
    scale: int = 1024


@dataclass
class Heap:
    """Gaps in heap order, each no larger than the two below it, and the vectors they belong to."""

    gaps: np.ndarray
    members: np.ndarray

    def pop_expired(self, drift: float) -> np.ndarray:
        """Take out and return the members whose gap is at most ``drift``."""
        level = np.flatnonzero(self.gaps[:1] <= drift)
        expired = [level]
        while len(level):
            below = np.concatenate([2 * level + 1, 2 * level + 2])
            below = below[below < len(self.gaps)]
            level = below[self.gaps[below] <= drift]
            expired.append(level)
        top = np.concatenate(expired)
        popped = self.members[top]
        if len(top):
            self.gaps, self.members = np.delete(self.gaps, top), np.delete(self.members, top)
        return popped

    def push(self, gaps: np.ndarray, members: np.ndarray) -> None:
        """Add members and restore the heap order, level by level from the bottom."""
        self.gaps, self.members = np.append(self.gaps, gaps), np.append(self.members, members)
        n = len(self.gaps)
        for level in reversed(range(n.bit_length())):
            at = np.arange((1 << level) - 1, min((2 << level) - 1, n))
            while len(at := at[2 * at + 1 < n]):
                child = 2 * at + 1
                child += (child + 1 < n) & (self.gaps[np.minimum(child + 1, n - 1)] < self.gaps[child])
                sinks = self.gaps[child] < self.gaps[at]
                at, child = at[sinks], child[sinks]
                for values in (self.gaps, self.members):
                    values[at], values[child] = values[child], values[at]
                at = child


@dataclass
class Assigned:
    """One block's state: cluster of every vector (-1 before the first round), heaps, sums and counts of the clusters."""

    cluster: np.ndarray
    heaps: list[Heap]
    sums: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Centroids:
    """The centroids of a round, and how far each cluster's gaps may have shrunk since the first."""

    at: np.ndarray
    drift: np.ndarray

    def moved(self, sums: np.ndarray, counts: np.ndarray) -> Centroids:
        """The floored means of the clusters' vectors; a cluster without any keeps its centroid."""
        means = sums // np.maximum(counts, 1)[:, None]
        at = np.where(counts[:, None] > 0, means, self.at).astype(np.int64)
        steps = np.sqrt(((at - self.at).astype(np.float64) ** 2).sum(axis=1))
        others = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        return Centroids(at, self.drift + steps + others)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    own = (vectors * vectors).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
    return own - 2 * inner_products(vectors, centroids)


def _components(block: Row, size: int) -> np.ndarray:
    return np.frombuffer(block.components, np.int32).reshape(-1, size).astype(np.int64)


def _unassigned(block: Row, k: int, size: int) -> Assigned:
    """The state before the first round: every gap has expired."""
    n = len(block.ids) // 8
    none = Heap(np.zeros(0), np.zeros(0, np.int32))
    heaps = [Heap(np.full(n, -np.inf), np.arange(n, dtype=np.int32)), *[none] * (k - 1)]
    return Assigned(np.full(n, -1, np.int32), heaps, np.zeros((k, size), np.int64), np.zeros(k, np.int64))


def reassigned(vectors: np.ndarray, state: Assigned, centroids: Centroids) -> Assigned:
    """``state`` after a round: expired vectors are compared with all centroids, ties go to the smaller number."""
    heaps = [Heap(h.gaps, h.members) for h in state.heaps]
    popped = np.concatenate([h.pop_expired(d) for h, d in zip(heaps, centroids.drift)])
    if not len(popped):
        return state
    again = vectors[popped]
    distances = squared_distances(again, centroids.at)
    nearest = distances.argmin(axis=1)
    own = np.sqrt(distances[np.arange(len(popped)), nearest])
    distances = distances.astype(np.float64)
    distances[np.arange(len(popped)), nearest] = np.inf
    other = np.sqrt(distances.min(axis=1))
    drift = centroids.drift[nearest]
    gaps = np.where(np.isinf(other), np.inf, other - own - ROUNDING * (1 + np.minimum(other, 1e300) + own + drift) + drift)
    before, sums, counts = state.cluster[popped], state.sums.copy(), state.counts.copy()
    for c, heap in enumerate(heaps):
        here = nearest == c
        if here.any():
            heap.push(gaps[here], popped[here])
        elif len(heap.gaps) != len(state.heaps[c].gaps):
            heap.push(np.zeros(0), np.zeros(0, np.int32))
        came, left = here & (before != c), (before == c) & ~here
        sums[c] += again[came].sum(axis=0) - again[left].sum(axis=0)
        counts[c] += came.sum() - left.sum()
    cluster = state.cluster.copy()
    cluster[popped] = nearest
    return Assigned(cluster, heaps, sums, counts)


def _packed(vectors: DataFrame, shape: Clustering) -> DataFrame:
    """The vectors in blocks: ids as 64-bit and components as 32-bit numbers, one after the other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = np.asarray(part.column("vec_id")).astype(np.int64)
                components = whole_components(part.column("embedding"), shape.size, shape.scale).astype(np.int32)
                row = [pa.array([x.tobytes()]) for x in (ids, components)]
                yield pa.RecordBatch.from_arrays(row, names=["ids", "components"])

    return vectors.mapInArrow(pack, "ids binary, components binary")


def first_centroids(vectors: DataFrame, shape: Clustering) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, by rising hash; of equal ids the smaller vector first."""
    order = F.sha2(F.concat(F.lit(f"{shape.seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "embedding").limit(shape.clusters).select("embedding").toArrow()
    return whole_components(first.column("embedding"), shape.size, shape.scale)


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def _kept(spark: SparkSession, state: RDD) -> RDD:
    """``state`` held by the executors, and in the shared checkpoint folder once it is computed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    state.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return state


def cluster(vectors: DataFrame, shape: Clustering = Clustering()) -> DataFrame:
    """Cluster and distance of every usable vector, and per cluster its inertia and the digest of its centroid.

    ``vectors`` has the columns vec_id and embedding; others are ignored.  The
    result has vec_id, cluster, distance (squared, of whole components),
    cluster_inertia, inertia and centroid_sha256.

    * A row with a NULL id or vector, another number of components than
      ``size``, or a component that is NULL, NaN, infinite or too large for
      exact distances is left out.
    * Repeated rows count each time.  With fewer vectors than clusters there are
      as many clusters as vectors; an empty table gives an empty result.
    * A sum of distances that doesn't fit a long is NULL.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & is_usable(F.col("embedding"), shape.size, shape.scale)
    rows = vectors.where(usable).select("vec_id", "embedding")
    start = first_centroids(rows, shape)
    k, size = start.shape
    if not k:
        return spark.createDataFrame([], RESULT)
    centroids = Centroids(start, np.zeros(k))
    blocks = checkpointed(_packed(rows, shape)).rdd
    state = blocks.map(lambda block: _unassigned(block, k, size))
    for last in [False] * shape.rounds + [True]:

        def advance(pair: tuple[Row, Assigned], centroids: Centroids = centroids) -> Assigned:
            return reassigned(_components(pair[0], size), pair[1], centroids)

        before, state = state, _kept(spark, blocks.zip(state).map(advance))
        none = (np.zeros((k, size), object), np.zeros(k, object))
        sums, counts = state.map(lambda s: (s.sums.astype(object), s.counts)).treeAggregate(
            none, lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        before.unpersist()
        if not last:
            centroids = centroids.moved(sums, counts)

    def measured(pair: tuple[Row, Assigned]) -> tuple[list[int], list[int], list[int]]:
        block, assigned = pair
        apart = _components(block, size) - centroids.at[assigned.cluster]
        return np.frombuffer(block.ids, np.int64).tolist(), assigned.cluster.tolist(), (apart * apart).sum(axis=1).tolist()

    lists = "vec_id array<long>, cluster array<int>, distance array<long>"
    found = spark.createDataFrame(blocks.zip(state).map(measured), lists, verifySchema=False)
    found = checkpointed(found.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance"))))
    inertia = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())  # one row per cluster
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    about = [(c, inertia[c], total, _digest(centroids.at[c])) for c in inertia]
    per_cluster = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", *per_cluster.columns[:1], "distance", *per_cluster.columns[1:])
