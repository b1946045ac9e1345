"""Operators on embeddings against brute force on small vectors that the tests build."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives, heap_clusters
from meterline.llm.hard_negatives import Mining, leading
from meterline.llm.heap_clusters import Clustering, Heap

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, score string, block int"
ODD = [
    (1000, None, 1), (1001, [0.5, math.nan, 0.1], 1), (1002, [0.5, math.inf, 0.1], 1), (1003, [0.5, None, 0.1], 2),
    (1004, [0.5, 0.1], 2), (1005, [], 2), (1006, [1e30, 0.1, 0.1], 2), (None, [0.1, 0.1, 0.1], 2),
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """300 vectors, many of them equal, with steps coarse enough for ties; then some that can't be used."""
    rng = random.Random(5)
    usable = [(i, [rng.randint(-3, 6) / 8 for _ in range(3)], rng.randint(0, 3)) for i in range(240)]
    usable += [(i, [0.25, 0.25, 0.5], i % 4) for i in range(240, 300)]
    return usable + ODD


@pytest.fixture(scope="module")
def vectors(spark, rows):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 7, "x", 1) for r in rows], SCHEMA).repartition(5)


def whole(rows: list[tuple], scale: int) -> tuple[np.ndarray, np.ndarray]:
    usable = rows[: -len(ODD)]
    return np.array([r[0] for r in usable]), np.floor(np.array([r[1] for r in usable], np.float32).astype(float) * scale).astype(int)


def test_clusters_are_those_of_plain_rounds_over_all_vectors(vectors, rows):
    shape = Clustering(clusters=6, rounds=7, seed=3, size=3, scale=1024)
    ids, x = whole(rows, shape.scale)
    centroids = x[sorted(range(len(ids)), key=lambda i: hashlib.sha256(b"3:%d" % ids[i]).hexdigest())[:6]].copy()
    for left in range(shape.rounds, -1, -1):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for c in range(6):
            if left and (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance = apart.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = {
        (i, c, d, distance[nearest == c].sum(), distance.sum(), digests[c])
        for i, c, d in zip(ids.tolist(), nearest.tolist(), distance.tolist())
    }
    assert {tuple(r) for r in heap_clusters.cluster(vectors, shape).collect()} == expected


def test_repeated_rows_few_vectors_and_none(spark):
    shape = Clustering(size=2)
    few = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = heap_clusters.cluster(few, shape).collect()
    assert [r.vec_id for r in sorted(found)] == [1, 1, 2] and {r.inertia for r in found} == {0}
    assert heap_clusters.cluster(few.limit(0), shape).collect() == []


def test_a_heap_gives_back_what_has_expired():
    rng = np.random.default_rng(1)
    heap, left = Heap(np.zeros(0), np.zeros(0, int)), {}
    for i in range(60):
        gaps = rng.integers(0, 50, rng.integers(0, 30)) + i
        members = np.arange(len(gaps)) + 1000 * i
        heap.push(gaps, members)
        left |= dict(zip(members.tolist(), gaps.tolist()))
        expired = heap.pop_expired(i + 5)
        assert sorted(expired.tolist()) == sorted(m for m, gap in left.items() if gap <= i + 5)
        heap.push(np.zeros(0), np.zeros(0, int))
        left = {m: gap for m, gap in left.items() if gap > i + 5}


def expected_negatives(rows: list[tuple], is_anchor, mining: Mining) -> list[tuple]:
    ids, x = whole(rows, mining.scale)
    label = np.array([r[2] for r in rows[: len(ids)]])
    found = []
    for i in (i for i in range(len(ids)) if is_anchor(ids[i])):
        scores = (x @ x[i]).tolist()
        order = sorted((j for j in range(len(ids)) if ids[j] != ids[i]), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if label[j] == label[i]][: mining.positives]:
            near = [j for j in order if label[j] != label[i] and mining.least_percent * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(ids[i], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(near[: mining.negatives])]
    return sorted(found)


@pytest.mark.parametrize("per_block", [1000, 7])
def test_hard_negatives_match_all_pairs(vectors, rows, per_block):
    mining = Mining(positives=4, negatives=3, least_percent=80, size=3, scale=256, anchors_per_block=per_block)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, mining)
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(rows, lambda i: i % 10 == 0, mining)


def test_rows_that_repeat_count_each_time_but_never_for_themselves(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [0.9], 1), (3, [-1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine(df, F.col("vec_id") == 0, Mining(positives=3, size=1, scale=10))
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found.collect()) == sorted([(1, 1, 2), (1, 2, 2)] * 2)
    assert hard_negatives.mine(df, F.lit(False), Mining(size=1)).collect() == []


def test_first_columns_win_ties():
    scores = np.array([[5, 7, 7, 7, 1], [2, 2, 2, 2, 2]])
    assert leading(scores, 2).tolist() == [[1, 2], [0, 1]]
