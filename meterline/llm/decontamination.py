r"""Search for benchmark items inside documents.

An item is contained in a document when at least a given share of its
distinct word shingles occur there.  Items are short and documents long, so
the search uses sketches made for containment:

* Items are partitioned by their number of shingles.  An item's MinHash
  sketch holds its smallest shingle hashes, one more than an item of its
  partition may lack.  A document that contains the item has at least one of
  them, so no item is missed.
* Documents only look up hashes up to the largest one in any sketch.
* Candidates are verified by counting the item's shingles in the document.

Letters are lower-cased and punctuation is left out.  NULL texts contain
nothing.  A text with fewer words than a shingle is one shingle as a whole, so
such short items are found in documents that consist of nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import checkpointed, join_by_document, joined_hashes, sized_broadcast, words

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8

PUNCTUATION = r"[!-/:-@\[-`{-~]+"


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Add ``shingles``: the distinct hashes of the text's word shingles, or that of a shorter text as a whole."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col("text"), F.lit(""))), PUNCTUATION, "")
    short = F.size("_hashes").between(1, width - 1)
    whole = F.array(F.xxhash64(F.size("_hashes"), "_hashes"))
    return (
        texts.withColumn("_hashes", F.transform(words(plain), lambda w: F.xxhash64(w)))
        .withColumn("shingles", F.when(short, whole).otherwise(F.array_distinct(joined_hashes(F.col("_hashes"), width))))
        .drop("_hashes")
    )


def item_sketches(items: DataFrame, min_contained: float, width: int) -> DataFrame:
    """Per distinct item and text: item_id, its shingles, their number and its sketch.

    Partitions hold items of up to 1, 2, 4, 8, ... shingles.
    """
    sized = (
        with_shingles(items.select("item_id", "text"), width)
        .select("item_id", F.sort_array("shingles").alias("shingles"))
        .distinct()
        .withColumn("n_shingles", F.size("shingles"))
        .where("n_shingles > 0")
    )
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    may_lack = F.floor(largest * (1 - min_contained) + 1e-9).cast("int")
    return sized.withColumn("sketch", F.slice("shingles", F.lit(1), may_lack + 1))


def find_items(
    docs: DataFrame, items: DataFrame, min_contained: float = MIN_CONTAINED, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs columns doc_id and text, ``items`` item_id and text.
    Returns doc_id, text_hash (``xxhash64`` of the document's text), item_id,
    n_shared and n_shingles, one row per pair; repeated rows count once.
    """
    known = checkpointed(item_sketches(items, min_contained, width))
    sketch = sized_broadcast(checkpointed(known.select("item_id", F.explode("sketch").alias("hash"))))
    highest = known.agg(F.max(F.element_at("sketch", -1))).first()[0]
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    # Outer explodes: for inner ones Spark infers a filter on the array's size
    # and computes the shingles once more for it, for every word.
    low = F.filter("shingles", lambda h: h <= F.lit(highest).cast("long"))
    candidates = checkpointed(
        with_shingles(docs.select(*key, "text"), width)
        .select("doc_id", "text_hash", F.explode_outer(low).alias("hash"))
        .join(sketch, "hash")
        .select("doc_id", "text_hash", "item_id")
        .distinct()
    )
    suspected = candidates.select("doc_id", "text_hash").distinct()
    suspects = join_by_document(docs.select("doc_id", "text"), suspected, "left_semi").distinct()
    every = sized_broadcast(checkpointed(known.select("item_id", "n_shingles", F.explode("shingles").alias("hash"))))
    return (
        with_shingles(suspects.select(*key, "text"), width)
        .select("doc_id", "text_hash", F.explode_outer("shingles").alias("hash"))
        .join(every, "hash")
        .groupBy("doc_id", "text_hash", "item_id", "n_shingles")
        .agg(F.count(F.lit(1)).alias("n_shared"))
        .where(F.col("n_shared") >= min_contained * F.col("n_shingles") - 1e-9)
        .select("doc_id", "text_hash", "item_id", "n_shared", "n_shingles")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    return join_by_document(
        docs, find_items(docs, items, min_contained).select("doc_id", "text_hash").distinct(), "left_anti"
    )
