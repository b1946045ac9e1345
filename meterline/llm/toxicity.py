"""A toxicity score learned from many weak voters instead of reviewed texts alone.

Lexicon voters look for words that begin with certain letters.  Their lexicons
are learned from reviewed documents, where toxic texts use words that others
don't, and a few general insults are given.  Pattern voters look for shouting,
runs of exclamation marks and masked letters.  A generative label model
(:mod:`meterline.llm.label_model`) turns all votes into a probability per
document, and a linear classifier learns these from what the voters found.

Letters are compared without regard to the case of a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm import label_model
from meterline.llm.sequences import binary_array, byte_slices, flat_bytes, mixed, ranges, span_hashes, word_spans
from meterline.llm.text import checkpointed, joined_hashes, let, words

# Beginnings of general insults in English, German, French and Spanish.
INSULTS = (
    "idiot", "moron", "stupid", "scum", "trottel", "dummko", "arschl", "connar", "crétin", "imbéci", "estúpi", "idiota",
)
STEM_LETTERS = (4, 5, 6)
PATTERNS = ("shouting", "exclamations", "masked letters")

# Letters a-z in lower case and all bytes beyond ASCII; anything else parts words.
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[0x80:] = np.arange(0x80, 0x100)
LETTERS[[*b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = [*b"abcdefghijklmnopqrstuvwxyz"] * 2


@dataclass(frozen=True)
class Learning:
    """Bounds of what is learned: reviewed documents of either label that are read, terms and lexicons.

    A term is at least ``least_lift`` times as frequent in toxic texts as in
    others, and as many toxic ones by ``chance`` are less likely than that.
    """

    reviewed: int = 8192
    terms: int = 1024
    lexicons: int = 8
    least_lift: float = 25.0
    chance: float = 1e-6


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The beginnings of all words: letters, starts, ends, and the text each belongs to."""
    data, offsets = flat_bytes(texts)
    data = LETTERS[data]
    starts, ends, firsts = word_spans(data, offsets)
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.append(letters, np.full(max(STEM_LETTERS), len(data)))
    place = np.searchsorted(letters, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    cut = [np.minimum(after[place + n], ends) for n in STEM_LETTERS]
    return data, np.tile(starts, len(cut)), np.concatenate(cut), np.tile(owner, len(cut))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term the reviewed texts that have it, all and toxic ones."""
    for batch in batches:
        for part in byte_slices(batch, "text"):
            data, starts, ends, owner = _stems(part.column("text"))
            hashes = span_hashes(data, starts, ends)
            once = np.unique(hashes ^ mixed(owner + 1), return_index=True)[1]
            _, first, term = np.unique(hashes[once], return_index=True, return_inverse=True)
            toxic = np.asarray(part.column("toxic"))[owner[once]]
            starts, lengths = starts[once][first], (ends - starts)[once][first]
            spelled = binary_array(data[ranges(starts, lengths)], np.append(0, np.cumsum(lengths)))
            counts = (np.bincount(term), np.bincount(term, weights=toxic).astype(np.int64))
            yield pa.RecordBatch.from_arrays([spelled.cast(pa.string()), *map(pa.array, counts)], names=["term", "n", "toxic"])


def learned_terms(docs: DataFrame, reviewed: DataFrame, learning: Learning = Learning()) -> list[str]:
    """Beginnings of words that reviewed toxic texts have and others don't, the most telling ones first.

    Up to ``learning.reviewed`` documents of either label are read, chosen by a
    hash of their id.  Near copies of a text count once, or else the words of
    one text with many copies would seem telling.
    """
    order = F.xxhash64("doc_id")
    sides = [reviewed.where(F.col("toxic") == side).orderBy(order, "doc_id").limit(learning.reviewed) for side in (0, 1)]
    chosen = sides[0].unionByName(sides[1]).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic")
    hashes = F.transform(words(F.col("text")), lambda word: F.xxhash64(word))
    least_run = let(hashes, lambda h: F.array_min(joined_hashes(h, 5)))  # most near copies share it
    texts = checkpointed(texts.withColumn("copy", F.coalesce(least_run, F.xxhash64("text"))).dropDuplicates(["copy", "toxic"]).select("text", "toxic"))
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    counts = texts.mapInArrow(_counted, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    in_toxic = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)
    lift = in_toxic / ((F.col("n") - F.col("toxic") + 0.5) / (sizes.get(0, 0) + 1))
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    telling = counts.where((F.pow(F.lit(share), F.col("toxic")) <= learning.chance) & (lift >= learning.least_lift))
    best = telling.orderBy((F.log(lift) * F.col("toxic")).desc(), "term").limit(learning.terms)
    return [row.term for row in best.select("term").collect()]


def voters(terms: list[str], lexicons: int) -> dict[str, int]:
    """The voter of every term; terms that begin alike stay together, and the given insults make a lexicon of their own."""
    families = {begin: i for i, begin in enumerate(dict.fromkeys(term[: min(STEM_LETTERS)] for term in terms))}
    return {term: lexicons for term in INSULTS} | {term: families[term[: min(STEM_LETTERS)]] % lexicons for term in terms}


def _patterns(texts: pa.Array) -> np.ndarray:
    """Which pattern voters fire on each text."""
    data, offsets = flat_bytes(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.append(flags, np.zeros(len(data) - len(flags), bool))))
        return np.diff(total[offsets])

    capital = (data >= ord("A")) & (data <= ord("Z"))
    letter = LETTERS[data] != 0x20
    runs = (data[:-1] == ord("!")) & (data[1:] == ord("!"))
    masked = letter[:-2] & (data[1:-1] == ord("*")) & (data[2:] == ord("*"))
    return np.stack([per_text(capital) * 2 > per_text(letter), per_text(runs) > 0, per_text(masked) > 0], axis=1)


def with_votes(docs: DataFrame, voter_of: dict[str, int], *keep: str) -> DataFrame:
    """The columns ``keep`` of every row, ``found`` (terms and voters, by name) and ``votes`` (a bit per voter)."""
    terms = np.array(sorted(voter_of), dtype=object)
    spelled, offsets = flat_bytes(pa.array(terms.tolist(), pa.string()))
    hashes = span_hashes(spelled, offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    terms, hashes = terms[order], hashes[order]
    voter = np.array([voter_of[t] for t in terms])
    n_lexicons = int(voter.max()) + 1
    names = np.array([f"lexicon {i}" for i in range(n_lexicons)] + list(PATTERNS), dtype=object)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                data, starts, ends, owner = _stems(part.column("text"))
                seen = span_hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
                hit = hashes[at] == seen
                pairs = np.unique(np.stack([owner[hit], at[hit]], axis=1), axis=0)
                fires = np.zeros((part.num_rows, len(names)), bool)
                fires[pairs[:, 0], voter[pairs[:, 1]]] = True
                fires[:, n_lexicons:] = _patterns(part.column("text"))
                found = [names[row].tolist() for row in fires]
                for i, term in pairs.tolist():
                    found[i].append(terms[term])
                votes = fires @ (1 << np.arange(len(names)))
                columns = [*(part.column(c) for c in keep), pa.array(found, pa.list_(pa.string())), pa.array(votes)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "found", "votes"])

    schema = docs.select(*keep).withColumns({"found": F.array().cast("array<string>"), "votes": F.lit(0).cast("long")}).schema
    return docs.select(*keep, "text").mapInArrow(voted, schema)


def _believed(groups: DataFrame, n_voters: int) -> DataFrame:
    """The label model's probability for every pattern of votes and reviews; at most 3 * 2^voters rows."""
    rows = groups.groupBy("votes", "reviewed").agg(F.sum("n").alias("n")).toPandas()
    votes = (rows["votes"].to_numpy()[:, None] >> np.arange(n_voters)) & 1
    lexicon_votes = votes[:, : n_voters - len(PATTERNS)].sum(axis=1)
    start = np.where(lexicon_votes > 0, 1 - 0.2**lexicon_votes, 0.02)
    reviewed, counts = rows["reviewed"].to_numpy(), rows["n"].to_numpy().astype(float)
    model = label_model.fit(votes, reviewed, counts, start)
    rows["belief"] = model.posterior(votes, reviewed)
    return groups.sparkSession.createDataFrame(rows[["votes", "reviewed", "belief"]])


def scores(docs: DataFrame, reviewed: DataFrame, *keep: str, learning: Learning = Learning()) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, its toxicity ``score`` (0 to 1), and what the voters ``found`` in it.

    ``docs`` needs doc_id and text.  ``reviewed`` has doc_id and toxic (1 or 0)
    of some documents.

    * Every row gets a score: NULL and empty texts that of a text in which no
      voter finds anything.  Very long texts are read whole.
    * Equal texts get equal scores; repeated rows stay.
    * Reviews with a NULL id or label are ignored; of several for one document a
      toxic one counts.  Without any, the given insults and patterns decide.
    * An empty table gives an empty result.
    """
    known = reviewed.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    voter_of = voters(learned_terms(docs, known, learning), learning.lexicons)
    n_voters = learning.lexicons + 1 + len(PATTERNS)
    rows = checkpointed(with_votes(docs, voter_of, *dict.fromkeys(("doc_id", *keep))))
    label = known.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    judged = rows.select("doc_id", "found", "votes").join(label, F.col("doc_id") == F.col("_id"), "left")
    judged = judged.withColumn("reviewed", F.coalesce("_toxic", F.lit(label_model.UNREVIEWED)))
    groups = checkpointed(judged.groupBy("found", "votes", "reviewed").agg(F.count(F.lit(1)).alias("n")))
    if groups.isEmpty():
        return rows.select(*keep, F.lit(0.0).alias("score"), "found")

    believed = groups.join(F.broadcast(_believed(groups, n_voters)), ["votes", "reviewed"])
    sides = F.array(*[F.struct(F.lit(y).alias("label"), (p * F.col("n")).alias("weight")) for y, p in ((1.0, F.col("belief")), (0.0, 1 - F.col("belief")))])
    names = sorted(voter_of) + [f"lexicon {i}" for i in range(learning.lexicons + 1)] + list(PATTERNS)
    counted = CountVectorizerModel.from_vocabulary(names, "found", "features")
    examples = counted.transform(believed.select("found", F.inline(sides)))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(examples)
    scored = fitted.transform(counted.transform(rows))
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"), "found")
