"""A quality score learned from trusted good documents and unlabelled ones.

Only documents marked as good are trusted; all others are unlabelled, a
mixture of good and bad.  The share of good ones is estimated first: where the
scores of a first model are highest, unlabelled text is as dense as its good
part, which bounds that share.  The final model then minimises the unbiased
risk of the positive and the unlabelled documents.  Its part for bad documents
can't truly be negative; a step that makes it so is shortened until it doesn't,
and learning stops there, since more would only fit noise.

The features are shares and counts of the text alone, from all of it.  Both
models are linear in them and fitted by Newton steps; every step sums over all
documents in Spark, and only sums of fixed size reach the driver.

Texts that are NULL or empty have all features at zero and get a score too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.sequences import byte_slices, flat_bytes, rolling_hashes, span_hashes, word_spans
from meterline.llm.text import checkpointed

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5


def _flags(chars: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


KINDS = {
    "capitals": _flags(range(ord("A"), ord("Z") + 1)),
    "symbols": _flags(SYMBOLS),
    "digits": _flags(range(ord("0"), ord("9") + 1)),
    "sentence_ends": _flags(b".?"),
    "exclamations": _flags(b"!"),
    "other_marks": _flags(b"()[]{}/\\@=_+~^`\"';:"),
    "lines": _flags(b"\n"),
}
FEATURES = (*KINDS, "repeats", "word_length", "words")


@dataclass(frozen=True)
class Fit:
    """How the models are fitted: most Newton steps, and how strongly weights are held near zero."""

    steps: int = 12
    ridge: float = 1e-3
    least_tail: float = 0.5


def _text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text, each between 0 and about 1; square roots spread small shares."""
    data, offsets = flat_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    n_words = np.diff(firsts)
    chars = np.append(0, np.cumsum(ends - starts))
    n_chars = np.diff(chars[firsts])
    columns = []
    for table in KINDS.values():
        total = np.append(0, np.cumsum(table[data]))
        columns.append(np.sqrt(np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)))
    runs = rolling_hashes(span_hashes(data, starts, ends), REPEAT_WORDS) if len(starts) >= REPEAT_WORDS else np.zeros(0, np.uint64)
    repeats = np.zeros(len(texts))
    for i, (a, n) in enumerate(zip(firsts[:-1].tolist(), (n_words - REPEAT_WORDS + 1).tolist())):
        if n > 1:
            repeats[i] = 1 - len(np.unique(runs[a : a + n])) / n
    columns += [np.sqrt(repeats), np.minimum(n_chars / np.maximum(n_words, 1) / 20, 2), np.log1p(n_words) / 10]
    return np.stack(columns, 1)


def with_features(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``x``, the features of ``text`` as an array of double."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                x = _text_features(part.column("text"))
                at = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                lists = pa.ListArray.from_arrays(at, pa.array(x.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), lists], names=[*keep, "x"])

    schema = docs.select(*keep).withColumn("x", F.array().cast("array<double>")).schema
    return docs.select(*keep, "text").mapInArrow(measured, schema)


def _design(x: pa.Array) -> np.ndarray:
    values = np.asarray(x.flatten()).reshape(len(x), len(FEATURES))
    return np.hstack([values, np.ones((len(x), 1))])


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over all rows, and over trusted ones, that a Newton step for ``weights`` needs."""
    d = len(weights)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 + 3 * d + d * d + 1)
        for batch in batches:
            x, good = _design(batch.column("x")), np.asarray(batch.column("good").cast(pa.int8())).astype(bool)
            z = x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            risk = np.logaddexp(0, z)
            parts = [[len(x), good.sum(), risk.sum(), risk[good].sum()], x[good].sum(0), p @ x, p[good] @ x[good]]
            total += np.concatenate([*parts, (x.T * (p * (1 - p))) @ x], axis=None)
        at = pa.array(np.arange(len(total), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([at, pa.array(total)], names=["at", "value"])

    found = rows.select("x", "good").mapInArrow(summed, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(4 + 3 * d + d * d)
    for row in found.collect():
        total[row.at] = row.value
    cut = np.split(total, [4, 4 + d, 4 + 2 * d, 4 + 3 * d])
    return {"counts": cut[0], "x_good": cut[1], "p_all": cut[2], "p_good": cut[3], "curve": cut[4].reshape(d, d)}


def _fitted(rows: DataFrame, prior: float | None, fit: Fit) -> np.ndarray:
    """Weights that minimise the unbiased risk for ``prior``; without one, those that tell trusted from all rows."""
    d = len(FEATURES) + 1
    weights = np.zeros(d)
    held = np.eye(d) * fit.ridge
    held[-1, -1] = fit.ridge / 100
    before, shortened = weights, False
    for _ in range(fit.steps):
        sums = _sums(rows, weights)
        n, n_good, risk, risk_good = sums["counts"]
        if not n_good:
            return weights
        share = 0.5 if prior is None else prior
        if prior is not None and risk / n < prior * risk_good / n_good:
            weights, shortened = (before + weights) / 2, True  # the bad documents' risk is negative
            continue
        if shortened:
            return weights
        step = np.linalg.solve(
            sums["curve"] / n + held, share * sums["x_good"] / n_good - sums["p_all"] / n - held @ weights
        )
        before, weights = weights, weights + step * min(1, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return before if shortened else weights


def _score(weights: np.ndarray) -> Column:
    """The score between 0 and 1 of the features ``x``."""
    terms = [F.col("x")[i] * float(w) for i, w in enumerate(weights[:-1])]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(weights[-1])))))


def good_share(rows: DataFrame, weights: np.ndarray, least_tail: float) -> float:
    """The estimated share of good documents among all.

    Above any score, the share of all rows is at least the good documents'
    share times that of the trusted ones; the tightest such bound is taken
    over tails that hold at least ``least_tail`` of the trusted rows.
    """
    bins = rows.select("good", F.floor(_score(weights) * 1000).alias("bin"))
    counts = bins.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good")).collect()
    if not any(r.good for r in counts):
        return 0.5
    table = np.array(sorted(((r.bin, r.n, r.good) for r in counts), reverse=True), float)
    n, good = np.cumsum(table[:, 1]), np.cumsum(table[:, 2])
    tail = good / good[-1]
    bound = (n / n[-1] + 1 / np.sqrt(n[-1])) / np.maximum(tail, 1e-9)
    return float(np.clip(bound[tail >= least_tail].min(), 0.05, 0.99))


def scores(docs: DataFrame, trusted: DataFrame, *keep: str, fit: Fit = Fit()) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``score``, higher for likely good texts.

    ``docs`` needs doc_id and text.  ``trusted`` has the doc_id of documents
    known to be good; ids that repeat or aren't in ``docs`` do no harm.
    """
    features = with_features(docs, *dict.fromkeys(("doc_id", *keep)))
    known = trusted.select(F.col("doc_id").alias("_doc_id")).distinct().withColumn("_good", F.lit(True))
    rows = features.join(known, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    rows = checkpointed(rows.withColumn("good", F.coalesce("_good", F.lit(False))).drop("_good"))
    prior = good_share(rows, _fitted(rows, None, fit), fit.least_tail)
    return rows.select(*keep, _score(_fitted(rows, prior, fit)).alias("score"))
