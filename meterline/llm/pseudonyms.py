r"""Format-preserving pseudonyms for personal data in texts.

Card numbers, telephone numbers, network addresses, dates, mail addresses and
long hexadecimal secrets are replaced by values of the same format.  The
replacement is a keyed permutation (a Feistel network) of all values of that
format, so equal values stay equal across documents, different values stay
different, and the texts keep their shape.

Only validated values change: card numbers must pass their check digit (their
pseudonyms pass it too), dates must exist in the calendar and the parts of a
network address must be at most 255.  Other digits stay as they are.

Each text is handled on its own, in one pass without a shuffle.  NULL texts
stay NULL; texts without such values come back unchanged.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import free_name, let

ROUNDS = 8

# What is looked for.  A run of characters is tried from its start only, so
# a very long word costs one pass.
MAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?: [0-9]{4} [0-9]{4} |-[0-9]{4}-[0-9]{4}-)[0-9]{1,7})(?![0-9])"
# A telephone number ends before the next value, whose first digits could be one more group of its own.
GROUP = rf"(?!{MAIL}|{SECRET}|{ADDRESS})[0-9]{{2,4}}"
PHONE = (
    r"(?<![0-9+])\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?"
    rf"(?:[ -]?{GROUP}){{2}}(?:[ -]?(?!{DATE}|{CARD}){GROUP})?(?![0-9])"
)
ANY_VALUE = "|".join((MAIL, SECRET, DATE, ADDRESS, PHONE, CARD))
# Every such value has one of these characters; texts without them are not searched.
HINT = "[0-9@]"

# Characters that change, as (first, last); each stays within its range.
DIGITS = ("0", "9")
LATIN = (("A", "Z"), ("a", "z"))
HEX_RANGES = (("A", "F"), ("a", "f"))

# Letters of one kind, such as small ones, have a range of their own from this many neighbours on.
OWN_RANGE = 16

# The Gregorian calendar repeats after 146,097 days, which is 627 * 233: a
# date is permuted as two numbers below these bounds.
FIRST_DAY, LAST_DAY = "1800-01-01", "2199-12-31"
DAY_BOUNDS = (627, 233)


@cache
def letter_ranges() -> tuple[tuple[str, str], ...]:
    """Ranges of neighbouring letters and numbers of all scripts but plain Latin.

    Capitals and small letters stay apart where the code table keeps them
    apart; where it has them in turn they share a range.
    """
    kinds = ((point, unicodedata.category(chr(point))) for point in range(0x80, 0x110000))
    ranges: list[tuple[str, str]] = []
    for named, run in groupby(kinds, lambda kind: kind[1][0] in "LN"):
        if not named:
            continue
        same = [[point for point, _ in part] for _, part in groupby(run, lambda kind: kind[1])]
        for own, parts in groupby(same, lambda part: len(part) >= OWN_RANGE):
            points = list(parts)
            ranges += [(chr(p[0]), chr(p[-1])) for p in (points if own else [[points[0][0], points[-1][-1]]])]
    return tuple(ranges)


def permuted(codes: Column, bounds: Column, key: str) -> Column:
    """Permute arrays of numbers, each number staying below its own bound.

    In every round one half is shifted by a keyed hash of the other half,
    which can be undone; the whole is thus one-to-one for given bounds.
    """
    half = F.floor(F.size(codes) / 2).cast("int")

    def one_round(state: Column, turn: Column) -> Column:
        left = turn % 2 == 0
        other = F.when(left, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        digest = F.sha2(F.concat_ws(",", F.lit(key), turn.cast("string"), other.cast("array<string>")), 512)
        return let(
            digest,
            lambda d: F.transform(
                state,
                lambda x, i: F.when(
                    (i < half) == left,
                    F.pmod(x + F.conv(F.substr(d, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.get(bounds, i)),
                ).otherwise(x),
            ),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), codes, one_round)


def _permuted_text(value: Column, key: str, ranges: tuple[tuple[str, str], ...]) -> Column:
    """Permute the characters of ``value`` that lie in ``ranges``; the others stay.  Ranges come in ascending order."""
    firsts, lasts = (F.lit([ord(r[end]) for r in ranges]) for end in (0, 1))

    def placed(char: Column) -> Column:
        """The first character of the range around ``char``, and how many it has."""
        at = F.size(F.filter(firsts, lambda first: first <= char)) - 1
        inside = char <= F.get(lasts, at)
        return F.struct(
            F.when(inside, F.get(firsts, at)).otherwise(char).alias("first"),
            F.when(inside, F.get(lasts, at) - F.get(firsts, at) + 1).otherwise(1).alias("n"),
        )

    def rebuilt(points: Column, around: Column) -> Column:
        codes = F.zip_with(points, around, lambda c, r: c - r["first"])
        new = let(codes, lambda x: let(around["n"], lambda n: permuted(x, n, key)))
        return F.array_join(F.zip_with(around, new, lambda r, x: _character(r["first"] + x)), "")

    points = F.transform(F.split(value, ""), _code_point)
    return let(points, lambda p: let(F.transform(p, lambda c: let(c, placed)), lambda around: rebuilt(p, around)))


def _code_point(char: Column) -> Column:
    """The code point of a one-character string."""
    return F.conv(F.hex(F.encode(char, "UTF-32")), 16, 10).cast("int")


def _character(point: Column) -> Column:
    """The one-character string of a code point."""
    return F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32")


def check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a valid card number."""
    total = F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
                d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
            ),
        ),
        F.lit(0),
        lambda a, x: a + x,
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which is computed anew; groups stay groups."""
    digits = F.regexp_replace(value, "[ -]", "")
    between = F.regexp_extract(value, "[ -]", 0)

    def changed(number: Column) -> Column:
        body = F.substr(number, F.lit(1), F.length(number) - 1)
        new = let(_permuted_text(body, key, (DIGITS,)), lambda v: F.concat(v, check_digit(v)))
        grouped = F.regexp_replace(
            new, F.lit("^(....)(....)(....)"), F.concat(F.lit("$1"), between, F.lit("$2"), between, F.lit("$3"), between)
        )
        valid = check_digit(body) == F.right(number, F.lit(1))
        return F.when(valid, F.when(between == "", new).otherwise(grouped)).otherwise(value)

    return let(digits, changed)


def _date(value: Column, key: str) -> Column:
    first, second = DAY_BOUNDS
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    bounds = F.array(F.lit(first), F.lit(second))

    def moved(d: Column) -> Column:
        codes = F.array(F.floor(d / second).cast("int"), d % second)
        new = let(permuted(codes, bounds, key), lambda c: F.get(c, F.lit(0)) * second + F.get(c, F.lit(1)))
        inside = d.between(0, first * second - 1)
        return F.when(inside, F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new), "yyyy-MM-dd"))

    return F.coalesce(let(day, moved), value)


def _address(value: Column, key: str) -> Column:
    def changed(parts: Column) -> Column:
        new = permuted(parts, F.array_repeat(F.lit(256), 4), key)
        return F.when(F.array_max(parts) <= 255, F.array_join(new.cast("array<string>"), ".")).otherwise(value)

    return let(F.split(value, r"\.").cast("array<int>"), changed)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by its format."""
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[^0-9])", 0)
    phone = F.concat(country, _permuted_text(F.substr(value, F.length(country) + 1), key, (DIGITS,)))
    name = F.substring_index(value, "@", 1)
    plain = F.length(name) == F.octet_length(name)
    new_name = F.when(plain, _permuted_text(name, key, (DIGITS, *LATIN))).otherwise(
        _permuted_text(name, key, (DIGITS, *LATIN, *letter_ranges()))
    )
    mail = F.concat(new_name, F.substr(value, F.length(name) + 1))
    return (
        F.when(value.contains("@"), mail)
        .when(value.startswith("+"), phone)
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.contains("."), _address(value, key))
        .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), _permuted_text(value, key, (DIGITS, *HEX_RANGES)))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text", count: str = "n_values") -> DataFrame:
    """Replace the personal data in ``column`` and add how many values were found.

    ``key`` decides the permutation: the same key links values across runs,
    and without it they can't be traced back.  ``count`` (int) includes found
    values that failed validation and stayed; an existing column of that name
    is replaced.  All other columns pass through.
    """
    text = F.col(f"`{column}`")

    def rebuilt(values: Column) -> Column:
        pieces = F.zip_with(
            F.split(text, ANY_VALUE, -1),
            F.transform(values, lambda v: pseudonym(v, key)),
            lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))),
        )
        return F.struct(
            F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text).alias("text"),
            F.size(values).alias("n"),
        )

    values = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)))
    found = let(F.coalesce(values, F.array().cast("array<string>")), rebuilt)
    # The explode keeps the found values computed once per row.
    new = free_name(docs, "_found")
    out = docs.withColumn(new, F.explode(F.array(found)))
    return out.withColumn(column, F.col(new)["text"]).withColumn(count, F.col(new)["n"]).drop(new)
