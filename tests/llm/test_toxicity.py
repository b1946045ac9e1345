"""Toxicity scores on made-up texts, and the label model on votes drawn from known rates."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import label_model, toxicity

WORDS = ["river", "stone", "garden", "letter", "morning", "window", "table", "bridge", "signal", "paper", "winter", "market"]
RUDE = ["blorgface", "zankhead", "grumplet", "wozzler"]  # made-up insults, so that only learning can find them


def text(rng: random.Random, toxic: bool) -> str:
    words = rng.choices(WORDS, k=rng.randint(5, 60))
    for _ in range(rng.randint(1, 3) if toxic else 0):
        words.insert(rng.randint(0, len(words)), rng.choice(RUDE) + rng.choice(["", ",", "s"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, int]]:
    rng = random.Random(3)
    return [(i, text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def scored(spark, labelled):
    odd = [(1000, None), (1001, ""), (1002, "you idiot " + "river " * 50_000), (1003, labelled[0][1]), (None, "river"), (1, labelled[1][1])]
    docs = spark.createDataFrame([r[:2] for r in labelled] + odd, "doc_id long, text string")
    docs = docs.withColumns({c: F.lit(1) for c in ("votes", "toxic", "features", "_id", "label", "score")})  # names used inside
    reviews = [(i, y) for i, _, y in labelled if i % 3] + [(None, 1), (7, None), (9999, 1)]
    return toxicity.scores(docs, spark.createDataFrame(reviews, "doc_id long, toxic int"), "doc_id").collect()


def test_held_out_documents_are_told_apart(scored, labelled):
    score = {r.doc_id: r.score for r in scored}
    held_out = [(score[i] >= 0.7, bool(y)) for i, _, y in labelled if i % 3 == 0]
    assert sum(p == y for p, y in held_out) >= 0.98 * len(held_out)


def test_odd_texts_get_defined_scores(scored, labelled):
    assert len(scored) == len(labelled) + 6 and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    assert score[1000] == score[1001] < 0.7 and score[None] < 0.7
    assert score[1002] > score[1001]  # one known insult at the start of a very long text
    assert score[1003] == score[labelled[0][0]]


def test_no_reviews_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "What a stupid idiot"), (2, "A river"), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.scores(docs, none, "doc_id").collect()}
    assert score[1] > score[2] == score[3]
    assert toxicity.scores(docs.limit(0), none, "doc_id").collect() == []


def test_voters_that_repeat_each_other_do_not_count_twice():
    rng = np.random.default_rng(2)
    truth = rng.random(40_000) < 0.2
    fires = [rng.random(len(truth)) < np.where(truth, hit, miss) for hit, miss in ((0.6, 0.15), (0.5, 0.05), (0.7, 0.1))]
    votes = np.stack([fires[0], fires[0], fires[0], *fires[1:]], axis=1).astype(int)
    reviewed = np.where(rng.random(len(truth)) < 0.1, truth, label_model.UNREVIEWED).astype(int)
    patterns, at, counts = np.unique(np.column_stack([votes, reviewed]), axis=0, return_inverse=True, return_counts=True)
    votes, reviewed = patterns[:, :-1], patterns[:, -1]
    model = label_model.fit(votes, reviewed, counts.astype(float), np.where(votes.sum(axis=1) > 1, 0.7, 0.1))
    belief = model.posterior(votes, np.full(len(votes), label_model.UNREVIEWED))[at.reshape(-1)]
    only_copies = belief[fires[0] & ~fires[1] & ~fires[2]].mean()
    assert only_copies < 0.5  # three independent voters would make it almost certain
    assert belief[fires[1] & fires[2]].mean() > only_copies + 0.1
