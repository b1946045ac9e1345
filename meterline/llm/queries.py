"""The text operators as queries over a folder of input tables.

Each function takes a Spark session and the folder that holds
``documents.parquet`` (and ``benchmark.parquet``, ``labels.parquet`` or
``embeddings.parquet`` where named), works on every row and whole text, and
returns the full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    byte_bpe,
    decontamination,
    heap_clusters,
    line_templates,
    ngram_join,
    pseudonyms,
    pu_quality,
    quality_rules,
    repeats,
    sharding,
    toxicity,
)
from meterline.llm.text import read_table

PSEUDONYM_SETTING = "spark.meterline.pseudonym.secret"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def tokenizer_ranks() -> str:
    """The path of the rank file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.meterline.pseudonym.secret``.

    Where it is unset the session gets a random key: equal values are linked
    within the session, and nobody can trace them back later.
    """
    if not spark.conf.get(PSEUDONYM_SETTING, ""):
        spark.conf.set(PSEUDONYM_SETTING, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_SETTING)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, those within repeated 200-byte strings, their spans, and a digest of the rest."""
    found = repeats.without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), repeats.BYTE_WINDOWS)
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return found.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", digest)


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, those within repeated runs of 35 words, and a digest of the rest."""
    found = repeats.without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), repeats.WORD_WINDOWS)
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return found.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", digest)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the bytes decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, tokenizer_ranks()).drop("offsets")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_bpe.decode(encoded, tokenizer_ranks()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the size of its set of 3-word shingles and the smallest id among its near duplicates."""
    return ngram_join.near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether its label is held out, its quality score, and 1 where that is 0.5 or more."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    good = read_table(spark, sf_dir, "labels").where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return pu_quality.scores(docs, good, "doc_id").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether its label is held out, its toxicity score, 1 where that is 0.7 or more, and what was found."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    reviewed = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    found = toxicity.scores(docs, reviewed, "doc_id")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "found")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per usable vector of ``embeddings``: its cluster and distance, with the clusters' inertia and centroid digests."""
    return heap_clusters.cluster(read_table(spark, sf_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: base counts, whether a fixed minimum fails and whether it is kept."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    docs = read_table(spark, sf_dir, "documents")
    return quality_rules.assess(docs).select("doc_id", *[f"quality.{name}" for name in counts])


def boilerplate_free_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without boilerplate lines, and how many lines each lost."""
    return line_templates.drop_boilerplate(read_table(spark, sf_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they contain, with the shared shingles."""
    found = decontamination.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_shared", "n_shingles")


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its slot and training shard."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"), TRAINING_SHARDS)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by linked pseudonyms, and how many values were found."""
    return pseudonyms.pseudonymise(read_table(spark, sf_dir, "documents"), pseudonym_key(spark))
