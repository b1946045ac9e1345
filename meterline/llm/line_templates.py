r"""Removal of boilerplate lines through a tree of line templates.

Lines are parsed like log messages.  Words with digits are variable fields.
A line descends a tree of fixed depth by its number of words and its leading
words; the leaf it reaches holds lines of like build.  Within a leaf, lines
that agree in most places share a template whose other places are variable
fields too: one for the whole leaf, and one for each combination of words that
are frequent at their places, as a leaf may hold several kinds of lines.  Every
line is also a template of its own.

A template is boilerplate when it stands in many different texts and in many
different surroundings.  Surroundings are told by the leading words of the
nearest lines above and below that don't recur themselves, so all lines of a
fixed header or footer have those of the whole block.  A line recurs when one
of its halves stands in many texts: in copies of a document with a few changed
words everything recurs, and copying a document does not make its lines
boilerplate; removing such copies is another job.  Texts of nothing but
recurring lines are told apart by the lines next to each other.

Boilerplate lines are removed from every document.  NULL texts stay NULL, blank
lines stay, and a document may end up with an empty text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.text import checkpointed, free_name, join_by_document, let, sized_broadcast, words

FIELD = "<*>"
# A word with a digit, tried from its first character only.
VARIABLE = r"(?<![^ \t\x0B\f\r])[^ \t\x0B\f\r0-9]*+[0-9][^ \t\x0B\f\r]*+"
LEADING = 3
# Shorter lines are not halved: a few words recur by chance.
HALVED = 8


@dataclass(frozen=True)
class TemplateLimits:
    """When lines share a template and when a template is boilerplate.

    ``min_documents``: fewest different texts with a boilerplate line.
    ``min_surroundings``: fewest different surroundings of boilerplate.
    ``min_spread``: fewest pairs of adjoining lines per different text, where
    these pairs are to tell surroundings apart.  ``min_lines``: fewest different
    lines of a leaf that have a frequent word.  ``same_share``: share of a
    leaf's lines that must agree in a place for it to be constant.
    ``constant_share``: share of constant places, after the leading words, that
    makes a template.
    """

    min_documents: int = 10
    min_surroundings: int = 10
    min_spread: float = 0.1
    min_lines: int = 10
    same_share: float = 0.8
    constant_share: float = 0.6


def _masked_lines(text: Column) -> Column:
    """The lines of a text with a field for each variable word; texts without digits have none."""
    return F.split(F.when(text.rlike("[0-9]"), F.regexp_replace(text, VARIABLE, FIELD)).otherwise(text), "\n")


def _tidy(line: Column) -> Column:
    """The words of a line joined by single blanks.

    Most lines are so already; telling that is far cheaper than taking them apart.
    """
    blanks = F.contains(line, F.lit("  ")) | F.startswith(line, F.lit(" ")) | F.endswith(line, F.lit(" "))
    return F.when(blanks | line.rlike(r"[\t\x0B\f\r]"), F.array_join(words(line), " ")).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: the document's key, place, leaf, template, halves and adjoining lines."""

    def half(line: Column, n_words: Column, first: bool) -> Column:
        # The same length for lines of about the same length, as copies may have a word more or less.
        n = (F.floor(n_words / 4) * 2).cast("int")
        part = F.call_function("substring_index", line, F.lit(" "), n if first else -n)
        return F.when(n_words >= HALVED, F.xxhash64(F.lit(first), part)).otherwise(F.xxhash64(line))

    def hashed(line: Column, n_words: Column) -> Column:
        leading = F.substring_index(line, " ", LEADING)
        return F.struct(
            F.xxhash64(n_words, leading).alias("leaf"),
            F.xxhash64(line).alias("template"),
            F.xxhash64(leading).alias("leading"),
            half(line, n_words, True).alias("first"),
            half(line, n_words, False).alias("second"),
            n_words.alias("n_words"),
        )

    def n_words(line: Column) -> Column:
        n_blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
        return F.when(line == "", 0).otherwise(n_blanks + 1)

    def parsed(lines: Column) -> Column:
        return F.transform(lines, lambda x: let(_tidy(x), lambda line: let(n_words(line), lambda n: hashed(line, n))))

    def around(lines: Column) -> Column:
        return F.filter(
            F.transform(
                lines,
                lambda x, i: F.struct(
                    i.alias("line"),
                    x["leaf"].alias("leaf"),
                    x["template"].alias("template"),
                    x["leading"].alias("leading"),
                    x["first"].alias("first"),
                    x["second"].alias("second"),
                    F.xxhash64(F.get(lines, i - 1)["leading"], F.get(lines, i + 1)["leading"]).alias("around"),
                    x["n_words"].alias("n_words"),
                ),
            ),
            lambda x: x["n_words"] > 0,
        )

    found = let(let(_masked_lines(F.col("text")), parsed), around)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(found))


def _recurring_halves(lines: DataFrame, limits: TemplateLimits) -> DataFrame:
    """Halves of lines that stand in enough different texts."""
    halves = lines.select("text_hash", F.explode(F.array_distinct(F.array("first", "second"))).alias("half"))
    often = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limits.min_documents)
    texts = halves.join(sized_broadcast(checkpointed(often.select("half"))), "half").distinct()
    return texts.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limits.min_documents).select("half")


def _general_templates(docs: DataFrame, lines: DataFrame, limits: TemplateLimits) -> DataFrame:
    """Templates with variable words: leaf, template (of a line as it is) and ``general``, an array of those it has.

    Only leaves with many different lines are looked at word by word.
    """
    busy = (
        lines.groupBy("leaf", "template")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("different"))
        .where(F.col("different") >= limits.min_lines)
        .select("leaf")
    )
    one = lines.join(sized_broadcast(checkpointed(busy)), "leaf").groupBy("leaf", "template")
    one = one.agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("one")).select("one.*", "leaf", "template")
    places = one.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("line", "leaf", "template")).alias("places"))
    later = let(
        _masked_lines(F.col("text")),
        lambda m: F.transform(
            "places",
            lambda p: F.struct(
                p["leaf"].alias("leaf"),
                p["template"].alias("template"),
                let(words(F.get(m, p["line"])), lambda w: F.slice(w, LEADING + 1, F.size(w))).alias("w"),
            ),
        ),
    )
    places = sized_broadcast(checkpointed(places))  # mostly few, and then the texts stay where they are
    texts = join_by_document(docs.select("doc_id", "text"), places, "inner").select(F.inline(later))
    texts = checkpointed(texts.where(F.size("w") > 0).dropDuplicates(["leaf", "template"]))
    at_places = texts.select("leaf", "template", F.size("w").alias("n_places"), F.posexplode("w").alias("place", "word"))
    counts = checkpointed(at_places.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n")))

    constant = F.when(F.col("top.n") >= limits.same_share * F.col("n"), F.struct("place", "top.word"))
    whole = (
        counts.groupBy("leaf", "place")
        .agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("n"))
        .groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("n_places"), F.collect_list(constant).alias("constant"))
        .where(F.size("constant") >= limits.constant_share * F.col("n_places"))
    )
    fits = F.forall("constant", lambda c: F.get(F.col("w"), c["place"]) == c["word"])
    whole = texts.join(whole, "leaf").where(fits).select("leaf", "template", F.col("leaf").alias("general"))

    frequent = counts.where(F.col("n") >= limits.min_lines).select("leaf", "place", "word")
    kinds = (
        at_places.join(frequent, ["leaf", "place", "word"])
        .groupBy("leaf", "template", "n_places")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("place", "word")).alias("kind"))
        .where((F.col("n") < F.col("n_places")) & (F.col("n") >= limits.constant_share * F.col("n_places")))
        .select("leaf", "template", F.xxhash64("leaf", "kind").alias("general"))
    )
    return whole.union(kinds).groupBy("leaf", "template").agg(F.collect_set("general").alias("general"))


def _recurring_lines(lines: DataFrame, halves: DataFrame, general: DataFrame) -> DataFrame:
    """The lines that recur, with all their templates, adjoining lines and the surroundings of their block."""
    first, second = (halves.select(F.col("half").alias(name), F.lit(True).alias(f"{name}_recurs")) for name in ("first", "second"))
    found = lines.join(first, "first", "left").join(second, "second", "left").join(general, ["leaf", "template"], "left")
    recurs = F.coalesce("first_recurs", "second_recurs", F.col("general").isNotNull())
    found = found.select("doc_id", "text_hash", "line", "template", "general", "around", "leading", recurs.alias("recurs"))
    document = Window.partitionBy("doc_id", "text_hash")
    outside = F.when(~F.col("recurs"), F.col("leading"))
    # Both windows grow from one end of the text, which takes one pass each.
    above, below = (
        F.coalesce(F.last(outside, True).over(document.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        for order in (F.asc("line"), F.desc("line"))
    )
    templates = F.concat(F.array("template"), F.coalesce("general", F.array().cast("array<long>")))
    found = found.withColumns({"above": above, "below": below}).where("recurs")
    block = F.xxhash64("above", "below").alias("block")
    return found.select("doc_id", "text_hash", "line", "around", block, F.explode(templates).alias("template"))


def _boilerplate(lines: DataFrame, limits: TemplateLimits) -> DataFrame:
    """The templates that stand in enough different texts and surroundings."""
    kinds = ("text_hash", "block", "around")
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in kinds])
    different = lines.select("template", F.inline(values)).distinct().groupBy("template")
    counts = different.agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    spread = (F.col("around") >= limits.min_surroundings) & (F.col("around") >= limits.min_spread * F.col("text_hash"))
    enough = (F.col("block") >= limits.min_surroundings) | spread
    return counts.where((F.col("text_hash") >= limits.min_documents) & enough).select("template")


def drop_boilerplate(docs: DataFrame, limits: TemplateLimits = TemplateLimits(), count: str = "n_dropped") -> DataFrame:
    """``docs`` without boilerplate lines, and with the number of removed lines.

    ``docs`` needs columns doc_id and text.  All rows and other columns stay; an
    existing column named like ``count`` is replaced.
    """
    docs = docs.drop(count)
    lines = checkpointed(_lines(docs))
    halves = sized_broadcast(checkpointed(_recurring_halves(lines, limits)))
    general = sized_broadcast(checkpointed(_general_templates(docs, lines, limits)))
    lines = checkpointed(_recurring_lines(lines, halves, general))
    dropped = lines.join(sized_broadcast(checkpointed(_boilerplate(lines, limits))), "template")
    gone = free_name(docs, "_dropped")
    dropped = dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias(gone))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = join_by_document(docs, dropped, "left")
    n = F.coalesce(F.size(gone), F.lit(0))
    return joined.withColumns({"text": text, count: F.when(F.col(gone).isNull(), 0).otherwise(n)}).select(
        *docs.columns, count
    )
