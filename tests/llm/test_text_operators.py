"""Text operators against brute force on small rows that the tests build.

All texts, ids, card numbers and mail addresses here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import (
    byte_bpe,
    decontamination,
    line_templates,
    ngram_join,
    pseudonyms,
    pu_quality,
    quality_rules,
    repeats,
    sharding,
)
from meterline.llm.components import components
from meterline.llm.queries import RANKS_FILE
from meterline.llm.suffix_array import suffix_array

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_removed string, hash string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorstlé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def alike_words() -> list[str]:
    """Two words whose polynomial hashes modulo powers of two are equal: the Thue-Morse sequence and its inverse."""
    bits = [i.bit_count() % 2 for i in range(2048)]
    return ["".join("ab"[bit ^ turn] for bit in bits) for turn in (0, 1)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Ordinary texts with shared passages, copies and near copies, and odd rows."""
    passage = prose(1, 50)
    rows = [(i, prose(100 + i, 20 + 7 * i) + "\n" + (passage if i % 3 == 0 else "") + " " + prose(200 + i, 30)) for i in range(24)]
    base = prose(7, 120).split(" ")
    for i in range(6):  # near copies, each with another word changed
        rows.append((50 + i, " ".join([*base[: 9 * i], f"w{i}", *base[9 * i + 1 :]])))
    rows += [(70, rows[3][1]), (71, rows[3][1]), (72, passage * 3), (73, prose(9, 20_000))]
    rows += [(74 + i, word + " " + prose(15, 40)) for i, word in enumerate(alike_words())]
    rows += [(76 + i, word) for i, word in enumerate(alike_words())]
    return rows + [(80, None), (81, ""), (82, " \n\t "), (83, "one"), (84, "ONE"), (85, "a b"), (85, "a b")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if (i or 0) % 2 else None, "web", "x", "y") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def expected_repeats(texts, window: int, words: bool) -> list[tuple]:
    tokens = [(i, WORD.findall((t or "").encode()) if words else (t or "").encode()) for i, t in texts]
    seen: dict = {}
    for _, w in tokens:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window]) if words else w[k : k + window]
            seen[key] = seen.get(key, 0) + 1
    out = []
    for i, w in tokens:
        gone = bytearray(len(w))
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k : k + window]) if words else w[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        left = [x for x, g in zip(w, gone) if not g]
        kept = b" ".join(left) if words else bytes(left)
        out.append((i, len(w), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("windows", [repeats.BYTE_WINDOWS, repeats.WORD_WINDOWS], ids=["bytes", "words"])
def test_repeated_windows_are_removed_and_nothing_else(docs, texts, windows):
    found = repeats.without_repeats(docs, windows)
    assert found.columns[:5] == ["doc_id", "lang", "source", "hash", "n_tokens"]
    rows = found.select("doc_id", "n_tokens", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, rows)) == expected_repeats(texts, windows.length, windows.words)


@pytest.mark.parametrize("windows", [repeats.BYTE_WINDOWS, repeats.WORD_WINDOWS])
def test_a_passage_of_very_many_texts_is_spread_over_shards(spark, monkeypatch, windows):
    passage = prose(1, 60)
    rows = [(i, f"{prose(100 + i, 50)} {'so ' * (i % 2)}{passage} {prose(1000 + i, 50)}") for i in range(150)]
    indexed, in_shards = [], repeats._in_shards
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(repeats, "_in_shards", lambda parts: indexed.append(in_shards(parts)) or indexed[-1])
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), windows)
    found = found.select("doc_id", "n_tokens", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == expected_repeats(rows, windows.length, windows.words)
    sizes = indexed[0].groupBy("shard").agg(F.sum(F.length("passage")).alias("n")).agg(F.max("n")).first()[0]
    assert sizes < 3 * 10_000


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for size in (2, 3, 5, 700):
        for n in (0, 1, 2, 50, 300):
            text = np.append(rng.integers(1, size, n), 0)
            assert suffix_array(text, size).tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())


def expected_groups(texts, width: int, percent: int) -> set[tuple]:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for i, t in texts:
        w = WORD.findall((t or "").encode().translate(lower))
        sets.append((i, frozenset(tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))) if w else frozenset()))
    group = [i for i, _ in sets]
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if group[a] < group[b] and x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[b], changed = group[a], True
    return {(i, len(x), g) for (i, x), g in zip(sets, group)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, width, percent):
    found = ngram_join.near_duplicates(docs, width, percent).drop("text_hash")
    assert set(map(tuple, found.collect())) == expected_groups(texts, width, percent)
    kept = ngram_join.keep_one_of_each(docs, width, percent)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == sorted({g for _, _, g in expected_groups(texts, width, percent)})


def test_unrelated_texts_stay_without_ids_or_with_equal_ones(spark):
    rows = [(None, prose(i, 40)) for i in range(5)] + [(7, prose(10, 40)), (7, prose(11, 40)), (8, prose(11, 40)), (None, prose(10, 40))]
    rows += [(None, prose(0, 40)), (None, None), (None, "")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [*rows[:7], (None, None), (None, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


def test_ids_match_the_reference_tokenizer_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["'s", "'", "re", "'ll", " ", "  ", "\n", "\t", "　", "a", "é", "1", "²", "!", "日", "\U0001f600", "Ab", "\x00"]
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(500)]
    rows += [(900, None), (901, ""), (902, "ab" * 3000), (903, " " * 400), (904, "<|endoftext|>"), (905, " ".join(alike_words()))]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), path)
    found = {r.doc_id: r for r in byte_bpe.decode(encoded, path).collect()}
    for i, text in rows:
        assert found[i].ids == encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
        assert not found[i].offsets or found[i].offsets[-1] == len(text.encode())


def test_base_counts_and_verdicts(docs, texts):
    found = {r.doc_id: r.quality for r in quality_rules.assess(docs).collect()}
    for i, text in texts:
        w = WORD.findall((text or "").encode())
        at: dict = {}
        for k in range(len(w) - 4):
            at.setdefault(tuple(w[k : k + 5]), []).append(k)
        covered = {j for v in at.values() if len(v) > 1 for k in v for j in range(k, k + 5)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(covered))
        assert found[i].base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (found[i].base_failed and found[i].kept)
    assert quality_rules.drop_rejected(docs).columns == docs.columns


def test_recurring_lines_go_and_others_stay(spark):
    line = "Page {} of the printed edition is licensed to all readers"
    rows = [(i, f"{prose(i, 9)}\n{line.format(i)}\n{prose(500 + i, 9)}") for i in range(60)] + [(90, None), (91, ""), (92, "x\n\nx")]
    found = line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in found}
    assert all(text[i] == f"{prose(i, 9)}\n{prose(500 + i, 9)}" for i in range(60))
    assert (text[90], text[91], text[92]) == (None, "", "x\n\nx")


def left_after_boilerplate(spark, rows) -> dict:
    found = line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string"))
    return {r.doc_id: r.text for r in found.collect()}


def test_blanks_do_not_tell_lines_apart(spark):
    line = "Printed from the second edition"
    spaced = [line, f"  {line}", line.replace(" ", "\t"), f"{line} \r", line.replace(" ", "  ")]
    rows = [(i, f"{prose(i, 9)}\n{spaced[i % 5]}\n{prose(500 + i, 9)}") for i in range(15)]
    text = left_after_boilerplate(spark, rows)
    assert all(text[i] == f"{prose(i, 9)}\n{prose(500 + i, 9)}" for i in range(15))


def test_copies_of_a_document_do_not_protect_its_boilerplate(spark):
    line = "All rights to this text are reserved"
    rows = [(i, f"{prose(i, 9)}\n{line}\n{prose(500 + i, 9)}") for i in range(20)]
    rows += [(100 + i, rows[0][1]) for i in range(400)]
    long = "\n".join(f"{prose(700 + i, 9)}\nA refrain of one long text only" for i in range(15))
    base = [prose(900 + i, 12) for i in range(12)]  # near copies, each with another word changed
    near = []
    for i in range(600):
        lines = [text.split(" ") for text in base]
        lines[i % 12][i // 12 % 12] = prose(3000 + i, 1) + "x" * (i % 7)
        near.append("\n".join(map(" ".join, lines)))
    rows += [(1000, long)] + [(2000 + i, text) for i, text in enumerate(near)]
    text = left_after_boilerplate(spark, rows)
    assert all(line not in text[i] for i, _ in rows)
    assert text[1000] == long and all(text[2000 + i] == t for i, t in enumerate(near))


def test_all_lines_of_a_fixed_header_and_footer_go(spark):
    header, footer = [prose(i, 6) for i in range(1, 5)], [prose(i, 10) for i in range(5, 8)]
    rows = [(i, "\n".join([*header, prose(100 + i, 9), prose(500 + i, 9), *footer])) for i in range(30)]
    assert left_after_boilerplate(spark, rows) == {i: f"{prose(100 + i, 9)}\n{prose(500 + i, 9)}" for i in range(30)}


def test_kinds_of_boilerplate_with_equal_leading_words_are_told_apart(spark):
    lines = ["Click here to read more about {}", "Click here to buy tickets for {}"]
    rows = [(i, f"{prose(i, 9)}\n{lines[i % 2].format(prose(300 + i, 1) + 'x' * (i // 2))}\n{prose(500 + i, 9)}") for i in range(60)]
    assert left_after_boilerplate(spark, rows) == {i: f"{prose(i, 9)}\n{prose(500 + i, 9)}" for i in range(60)}


def test_documents_with_benchmark_items_are_found(spark, docs):
    items = [(1, prose(11, 30)), (2, prose(12, 12)), (3, None), (4, "two words")]
    leaks = [(502, "Two words!"), (503, "two words more"), (500, prose(13, 3000) + " " + prose(11, 30).upper() + ", " + prose(14, 50)), (501, prose(12, 12))]
    items = spark.createDataFrame(items, "item_id long, text string")
    all_docs = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = decontamination.find_items(all_docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(500, 1), (501, 2), (502, 4)}
    assert decontamination.drop_contaminated(all_docs, items).count() == docs.count() + 1


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(7)]
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before = {r.doc_id: r.shard for r in sharding.assign_shards(ids, shards).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(ids, shards[:-1]).collect()}
    sizes = np.unique(list(before.values()), return_counts=True)[1]
    assert len(sizes) == 7 and sizes.max() < 1.1 * sizes.min()
    stayed = np.mean([before[i] == after[i] for i in before if before[i] != "s6"])
    assert stayed > 0.85


def test_pseudonyms_keep_format_and_links(spark):
    text = "Mail ann.lee@example.org, card 4111 1111 1111 1111, born 1984-02-29, from 10.0.0.7 or 999.1.1.1."
    rows = [(1, text), (2, "again ann.lee@example.org"), (3, None), (4, ""), (5, "nothing here")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert "ann.lee" not in found[1] and "4111 1111" not in found[1] and "999.1.1.1" in found[1]
    assert re.search(r"\S+@example\.org", found[1])[0] == re.search(r"\S+@example\.org", found[2])[0]
    assert re.search(r"card (\d{4} ){3}\d{4}, born \d{4}-\d\d-\d\d, from (\d+\.){3}\d+ or", found[1])
    assert (found[3], found[4], found[5]) == (None, "", "nothing here")


def test_names_in_any_script_are_replaced(spark):
    names = ["иван.петров", "łż", "李小龙", "josé", "jose\u0301", "Ωμέγα", "דוד", "ann.łuk"]
    rows = [(i, f"to {name}@example.org, or {name}@example.org") for i, name in enumerate(names)]
    found = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    for row in found:
        old, new = names[row.doc_id], re.findall(r"(\S+)@example\.org", row.text)
        assert len(new) == 2 and new[0] == new[1] and len(new[0]) == len(old) and row.n_values == 2
        assert all(part not in new[0] for part in re.split(r"\.", old))
    cyrillic = re.search(r"to (\S+)@", {r.doc_id: r.text for r in found}[0])[1]
    assert re.fullmatch(r"[а-џ]{4}\.[а-џ]{6}", cyrillic)


def test_pseudonyms_are_one_to_one_within_a_format(spark):
    rows = spark.range(900).selectExpr("id AS doc_id", "concat('жя', char(97 + id % 26), id, '@example.org') AS text")
    assert pseudonyms.pseudonymise(rows, "k").select("text").distinct().count() == 900
    ranges = [(ord(a), ord(b)) for a, b in pseudonyms.letter_ranges()]
    assert all(a <= b < c for (a, b), (c, _) in zip(ranges, ranges[1:]))


def test_values_after_a_telephone_number_are_replaced_whole(spark):
    phone = "+1 (826) 555-4081"
    others = ["190.137.223.204", "2024-01-02", "4111 1111 1111 1111", "12ann@example.org", "1234" + "ab" * 16]
    rows = [(-1, phone), *((i, other) for i, other in enumerate(others)), *((10 + i, f"{phone} {other}") for i, other in enumerate(others))]
    rows += [(20, f"{phone}.5 more")]
    found = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    text = {r.doc_id: r.text for r in found}
    assert all(text[i] != other and text[10 + i] == f"{text[-1]} {text[i]}" for i, other in enumerate(others))
    assert text[20] == f"{text[-1]}.5 more" and text[-1] != phone


def test_quality_scores_tell_held_out_documents_apart(spark):
    good = [(i, prose(i, 60)) for i in range(300)]
    bad = [(1000 + i, prose(2000 + i, 60).replace(" ", "*** ").upper()) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    found = {r.doc_id: r.score for r in pu_quality.scores(rows, trusted, "doc_id").collect()}
    assert len(found) == 362 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([found[i] >= 0.5 for i in range(1, 300, 2)]) > 0.95
    assert np.mean([found[1000 + i] < 0.5 for i in range(60)]) > 0.95


def test_columns_with_clashing_names_stay_as_they_are(spark):
    extra = ["_doc_id", "_text_hash", "_words", "_c", "_lang", "_bounds", "_dropped", "_DROPPED_", "_found", "_runs", "_n_dropped"]
    line = "The same line stands in every text"
    rows = [(i, f"{prose(i, 20)}\n{line}\n{prose(500 + i, 20)}", "en", "web", *[f"{c}{i}" for c in extra]) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    items = spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string")
    expected = {row[0]: row[4:] for row in rows}
    for found, n in (
        (quality_rules.assess(docs), 20),
        (quality_rules.drop_rejected(docs), 20),
        (line_templates.drop_boilerplate(docs), 20),
        (corpus_pipeline.drop_boilerplate_lines(spark, docs, ""), 20),
        (ngram_join.keep_one_of_each(docs), 20),
        (decontamination.drop_contaminated(docs, items), 19),
        (pseudonyms.pseudonymise(docs, "k"), 20),
        (repeats.without_repeats(docs, repeats.WORD_WINDOWS), 20),
    ):
        kept = {r[0]: tuple(r[1:]) for r in found.select("doc_id", *extra).collect()}
        assert len(kept) == n and all(expected[i] == values for i, values in kept.items())


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < -1")
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    for found in (
        repeats.without_repeats(none, repeats.WORD_WINDOWS),
        repeats.without_repeats(none, repeats.BYTE_WINDOWS),
        ngram_join.keep_one_of_each(none),
        quality_rules.assess(none),
        line_templates.drop_boilerplate(none),
        decontamination.find_items(docs, none.withColumnRenamed("doc_id", "item_id")),
        byte_bpe.encode(none, path),
        pu_quality.scores(none, docs.select("doc_id"), "doc_id"),
    ):
        assert found.count() == 0
