"""Column expressions against brute-force Python arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from meterline.functions.expressions import (
    day_name,
    exact_avg,
    exact_sum,
    iso_weekday,
    month_name,
    round_half_away,
    seconds_between,
)


def _values(seed: int, n: int) -> list:
    """Made-up amounts: whole cents, finer fractions, negatives, zeros and NULLs."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        kind = i % 6
        if kind == 0:
            out.append(None)
        elif kind == 1:
            out.append(round(rnd.uniform(-50, 500), 2))
        elif kind == 2:
            out.append(round(rnd.uniform(0, 30), 3))
        elif kind == 3:
            out.append(rnd.uniform(0, 1e6))
        elif kind == 4:
            out.append(0.0 if rnd.random() < 0.5 else -0.0)
        else:
            out.append(float(rnd.randint(-10**9, 10**9)) / 100.0)
    return out


def test_exact_sum_and_mean_are_those_of_the_stored_doubles(spark):
    for seed in range(3):
        values = _values(seed, 997)
        df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, x double")
        got = {r["g"]: r for r in df.groupBy("g").agg(
            exact_sum("x").alias("s"), exact_avg("x").alias("m")).collect()}
        for g in range(7):
            xs = [Fraction(v) for i, v in enumerate(values) if i % 7 == g and v is not None]
            total = sum(xs)
            assert got[g]["s"] == float(total)
            assert abs(got[g]["m"] - float(total / len(xs))) <= 1e-12 * max(1.0, abs(float(total / len(xs))))


def test_exact_means_keep_plans_small(spark):
    """Reports hold many of them; were the column repeated in hundreds of places, plans would fill the memory."""
    assert str(exact_avg("fare")).count("fare") < 100


def test_exact_sum_is_null_when_all_values_are_null(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g int, x double")
    r = df.groupBy("g").agg(exact_sum("x").alias("s"), exact_avg("x").alias("m")).first()
    assert r["s"] is None and r["m"] is None


def test_round_half_away_scales_in_double_arithmetic(spark):
    df = spark.createDataFrame([(0.145,), (2.5,), (-2.5,), (0.125,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    # 0.145 * 100 is 14.499999999999998 in double arithmetic, so it rounds down.
    expected = [0.14, 2.5, -2.5, 0.13, 1.0, None]
    assert got == expected
    whole = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert whole[1:3] == [3.0, -3.0]


def test_calendar_parts_of_new_year_2023(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 13, 5),)], "t timestamp_ntz")
    r = df.select(day_name("t"), iso_weekday("t"), month_name("t"), F.hour("t")).first()
    assert tuple(r) == ("Sunday", 7, "January", 13)


def test_seconds_between_counts_boundaries_crossed(spark):
    a = dt.datetime(2023, 3, 12, 1, 59, 59, 900000)
    b = dt.datetime(2023, 3, 12, 3, 0, 0, 100000)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 3601
