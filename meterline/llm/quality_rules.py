"""Quality rules whose limits adapt to each language and source.

Each document gets a few counts and ratios.  Quantile sketches of the ratios
are built per language and source, and the limits follow from them: a value
is an outlier when it lies further above the group's third quartile (or below
the first) than a multiple of the spread between them.  Groups with few
documents use the merged sketches of their language, and languages with few
documents those of the whole collection.  The limits are then joined back and
outliers rejected.

NULL and blank texts have no words and are rejected by the minimum length.  A
NULL language or source is a group like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import checkpointed, free_name, join_by_document, joined_hashes, let, sized_broadcast, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Fixed minimums, and how the adaptive limits follow from the quartiles.

    A ratio may exceed the third quartile by ``spreads`` times the distance
    between the quartiles or by its own entry in ``least_margin``, whichever
    is more; so a group in which nearly all values are equal keeps some room.
    """

    min_words: int = 10
    max_repeat_pct: int = 20
    spreads: float = 4.0
    min_group: int = 200
    least_margin: tuple[tuple[str, float], ...] = (
        ("symbols_per_char", 0.05),
        ("capitals_per_char", 0.25),
        ("repeated_lines_per_line", 0.3),
        ("repeats_per_word", 0.2),
        ("chars_per_word", 3.0),
    )


RATIOS = tuple(name for name, _ in QualityLimits().least_margin)


def covered_words(hashes: Column) -> Column:
    """How many words lie in a 5-word window whose hash occurs twice or more in ``hashes``.

    The windows' hashes are sorted, so equal ones become neighbours, whatever
    the text's length.
    """

    def covered(order: Column) -> Column:
        def same(i: Column) -> Column:
            this = F.get(order, i)["hash"]
            before, after = F.get(order, i - 1)["hash"], F.get(order, i + 1)["hash"]
            return F.coalesce(this == before, F.lit(False)) | F.coalesce(this == after, F.lit(False))

        starts = F.transform(F.filter(order, lambda _, i: same(i)), lambda w: w["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + WINDOW - 1)))))

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), covered))


def measured(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """``docs`` with a struct ``quality``: base counts, ratios and whether a fixed minimum fails.

    Each step is a column of its own: what several later columns use is then
    computed once per row, in generated code.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]"))
    word, line, hashed, window, count = (free_name(docs, n) for n in ("_words", "_lines", "_hashes", "_windows", "_c"))
    steps = (
        docs.withColumns({word: words(text), line: filled})
        .withColumn(hashed, F.transform(word, lambda w: F.xxhash64(w)))
        .withColumn(window, joined_hashes(F.col(hashed), WINDOW))
    )
    counts = {
        "n_words": F.size(word),
        "word_chars": F.length(F.array_join(word, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(line) - F.size(F.array_distinct(line)),
        "n_repeat_words": covered_words(F.col(window)),
        "n_lines": F.size(line),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    counted = steps.withColumn(count, F.struct(*[n.cast("long").alias(name) for name, n in counts.items()]))
    c = F.col(count)

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(c[part].cast("double"), c[whole]), F.lit(0.0))

    failed = (c["n_words"] < limits.min_words) | (100 * c["n_repeat_words"] > limits.max_repeat_pct * c["n_words"])
    quality = F.struct(
        f"{count}.*",
        failed.alias("base_failed"),
        ratio("n_symbols", "word_chars").alias("symbols_per_char"),
        ratio("n_capitals", "word_chars").alias("capitals_per_char"),
        ratio("n_dup_lines", "n_lines").alias("repeated_lines_per_line"),
        ratio("n_repeat_words", "n_words").alias("repeats_per_word"),
        ratio("word_chars", "n_words").alias("chars_per_word"),
    )
    return counted.select(*docs.columns, quality.alias("quality"))


def adaptive_limits(counted: DataFrame, limits: QualityLimits) -> DataFrame:
    """Lowest and highest accepted ratios per language and source.

    ``counted`` has columns lang, source and the ratios.  Rows are sketched
    where they lie; only sketches move, so a group with most of the rows is
    no heavier than another.
    """
    sketches = checkpointed(
        counted.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS]
        )
    )

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS]
        )

    by_lang = merged("lang").select(F.col("lang").alias("of_lang"), F.struct("n", *RATIOS).alias("by_lang"))
    overall = merged().select(F.struct("n", *RATIOS).alias("overall"))
    own = sketches.select("lang", "source", F.struct("n", *RATIOS).alias("own"))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(overall))
    used = (
        F.when(F.col("own.n") >= limits.min_group, F.col("own"))
        .when(F.col("by_lang.n") >= limits.min_group, F.col("by_lang"))
        .otherwise(F.col("overall"))
    )
    bounds = []
    for name, margin in limits.least_margin:
        low, high = (F.kll_sketch_get_quantile_double(F.col("used")[name], F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest((high - low) * limits.spreads, F.lit(margin))
        bounds += [(low - room).alias(f"least_{name}"), (high + room).alias(f"most_{name}")]
    return joined.select("lang", "source", used.alias("used")).select("lang", "source", *bounds)


def assess(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, ratios, ``base_failed`` and ``kept``.

    ``docs`` needs columns text, lang and source; all its rows stay, repeated
    rows included, and all its columns but the text.  An existing column
    ``quality`` is replaced.
    """
    counted = checkpointed(measured(docs.drop("quality"), limits).drop("text"))
    found = checkpointed(adaptive_limits(counted.select("lang", "source", "quality.*"), limits))
    lang, source, bound = (free_name(counted, name) for name in ("_lang", "_source", "_bounds"))
    bounds = found.select(
        F.col("lang").alias(lang), F.col("source").alias(source), F.struct(*found.columns[2:]).alias(bound)
    )
    same = F.col("lang").eqNullSafe(F.col(lang)) & F.col("source").eqNullSafe(F.col(source))
    kept = ~F.col("quality.base_failed")
    for name in RATIOS:
        kept &= F.col("quality")[name].between(F.col(bound)[f"least_{name}"], F.col(bound)[f"most_{name}"])
    return (
        counted.join(sized_broadcast(bounds), same, "left")
        .withColumn("quality", F.struct("quality.*", kept.alias("kept")))
        .select(*counted.columns)
    )


def drop_rejected(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, unchanged.  Rejected ones are joined out by id and text."""
    keyed = docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_hash"))
    rejected = assess(keyed, limits).where("NOT quality.kept").select("doc_id", "text_hash", "lang", "source").distinct()
    return join_by_document(docs, rejected, "left_anti", "lang", "source")
