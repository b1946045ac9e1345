"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they compile into whole-stage generated code and never leave
the JVM.

Exactness
---------
Reports round sums and means of money, distances and stored minutes.  A sum
of doubles depends on the order of addition, which on a cluster depends on
partitioning, so a mean that lands on a rounding tie could flip between runs.
``exact_sum`` and ``exact_avg`` therefore split every stored double into whole
numbers of fixed size, which add up without error in any order, and round
once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are cut into parts of so many bits: 2^40 rows can't overflow a long.
PART_BITS = 22
PART = 1 << PART_BITS

# Larger values, infinities and NaN don't fit the parts and are added as doubles.
LARGEST_SPLIT = 2.0**84


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled by ``10**places`` in double arithmetic, rounded to a
    whole number and scaled back, so 0.145 (stored as 0.14499999...) rounds
    to 0.14 to two places.  Spark's ``round`` on a double rounds its shortest
    decimal form half-up, which for a whole-number target agrees with
    rounding the binary value, hence the scale step.
    """
    c = _col(c)
    if places == 0:
        return F.round(c.cast("double"), 0)
    factor = float(10**places)
    return F.round(c.cast("double") * F.lit(factor), 0) / F.lit(factor)


def _exact_parts(c: Column) -> tuple[Column, Column, Column]:
    """The sum of a double column as (whole number, fraction below 1, sum of the values that can't be split)."""
    fits = F.abs(c) < F.lit(LARGEST_SPLIT)
    # Two parts before the point, three behind it.  Each is cut from the value itself, not
    # from what the part before left over: plans stay small.
    value = F.when(fits, c)
    parts = [value / F.lit(float(PART)), *(value * F.lit(float(PART**i)) % F.lit(float(PART)) for i in range(4))]
    sums = [F.coalesce(F.sum(part.cast("long")), F.lit(0)) for part in parts]
    fraction = F.lit(0.0)
    carry = F.lit(0)
    for behind, total in ((3, sums[4]), (2, sums[3]), (1, sums[2])):
        total += carry
        fraction += total.bitwiseAND(F.lit(PART - 1)) / F.lit(float(PART**behind))
        carry = F.shiftright(total, PART_BITS)
    high, low = sums[0].cast("decimal(20,0)"), (sums[1] + carry).cast("decimal(20,0)")
    return high * F.lit(PART).cast("decimal(8,0)") + low, fraction, F.coalesce(F.sum(F.when(~fits, c)), F.lit(0.0))


def exact_sum(c: Column | str) -> Column:
    """Order-independent exact sum of doubles, as a double; NULL when all values are NULL."""
    c = _col(c).cast("double")
    whole, fraction, rest = _exact_parts(c)
    return F.when(F.count(c) > 0, whole.cast("double") + fraction + rest)


def exact_avg(c: Column | str) -> Column:
    """Order-independent exact mean of the non-NULL doubles; NULL when there are none."""
    c = _col(c).cast("double")
    whole, fraction, rest = _exact_parts(c)
    n = F.nullif(F.count(c), F.lit(0))
    over = F.pmod(whole, n.cast("decimal(20,0)"))
    mean = ((whole - over).cast("double") + rest) / n
    return mean + (over.cast("double") + fraction) / n


def share_pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` on a zone-less clock.

    Counts second boundaries crossed: the floor of each time's seconds is
    taken before subtracting, so 10:00:00.9 to 10:01:00.1 is 60.  On
    ``TIMESTAMP_NTZ`` columns ``unix_timestamp`` reads the wall clock as is,
    with no daylight-saving shift.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on a zone-less clock."""

    def micros(ts: Column) -> Column:
        fraction = F.date_part(F.lit("SECOND"), ts) % 1
        return F.unix_timestamp(ts) * 1_000_000 + (fraction * 1_000_000).cast("long")

    return micros(_col(end)) - micros(_col(start))


def day_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_col(ts), "EEEE")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("long")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(ts), "MMMM")


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp; used as the storage partition of the fact."""
    return F.date_format(_col(ts), "yyyy-MM")
