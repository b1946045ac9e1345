"""The five cleaning rules and the reports built on them.

A rule is a named boolean ``Column``.  A NULL tested value fails a rule.
Filters use the bare predicates: ``WHERE`` drops a NULL result anyway, and
bare range tests on stored columns are pushed into the Parquet reader, where
they skip row groups.  Counts and labels use ``passes``, the predicate
wrapped in ``coalesce(..., false)``, which is never NULL, so
``removed = raw - kept`` holds row for row.  Rules test the
unrounded duration and speed of :func:`with_motion`; rounding happens only
when the fact is built.

All reports here take one pass over the raw trips: per-rule results are
boolean columns, and the counts are conditional aggregates that Spark
combines map-side before a single tiny shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, TripRules
from meterline.functions.expressions import round_half_away, seconds_between, share_pct


@dataclass(frozen=True)
class Rule:
    code: str
    description: str
    test: Column

    @property
    def passes(self) -> Column:
        """The rule as a never-NULL boolean: NULL counts as failing."""
        return F.coalesce(self.test, F.lit(False))


def _ntz(value) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def rules(rules: TripRules = DEFAULT_RULES) -> list[Rule]:
    """The five rules F1..F5 over raw trips carrying the motion columns."""
    pickup = F.col("tpep_pickup_datetime")
    dist = F.col("trip_distance")
    minutes = F.col("duration_min")
    mph = F.col("mph")
    return [
        Rule(
            "F1",
            f"pickup in [{rules.period_start:%Y-%m-%d %H:%M:%S}, {rules.period_end:%Y-%m-%d %H:%M:%S})",
            (pickup >= _ntz(rules.period_start)) & (pickup < _ntz(rules.period_end)),
        ),
        Rule(
            "F2",
            f"0 < trip_distance < {rules.max_miles:g} miles",
            (dist > F.lit(0.0)) & (dist < F.lit(rules.max_miles)),
        ),
        Rule(
            "F3",
            "fare_amount > 0 and total_amount > 0",
            (F.col("fare_amount") > F.lit(0.0)) & (F.col("total_amount") > F.lit(0.0)),
        ),
        Rule(
            "F4",
            f"{rules.min_minutes:g} <= duration_min <= {rules.max_minutes:g}",
            (minutes >= F.lit(rules.min_minutes)) & (minutes <= F.lit(rules.max_minutes)),
        ),
        Rule(
            "F5",
            f"0 < mph <= {rules.max_mph:g}",
            (mph > F.lit(0.0)) & (mph <= F.lit(rules.max_mph)),
        ),
    ]


def rule_by_code(code: str, trip_rules: TripRules = DEFAULT_RULES) -> Rule:
    for r in rules(trip_rules):
        if r.code == code:
            return r
    raise KeyError(code)


def keep_condition(trip_rules: TripRules = DEFAULT_RULES, strict: bool = True) -> Column:
    """AND of all five rules.

    ``strict`` gives a never-NULL result for counting; filters pass
    ``strict=False`` so the bare predicates can be pushed down.
    """
    out = None
    for r in rules(trip_rules):
        c = r.passes if strict else r.test
        out = c if out is None else (out & c)
    return out


def apply_rule(moving: DataFrame, code: str, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows of ``moving`` (raw trips with motion columns) passing one rule."""
    return moving.where(rule_by_code(code, trip_rules).test)


def filter_period(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Pickups in ``[period_start, period_end)``; the dropoff is not tested."""
    return apply_rule(moving, "F1", trip_rules)


def filter_distance(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Distances strictly between 0 and ``max_miles``."""
    return apply_rule(moving, "F2", trip_rules)


def filter_paid(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Fare and total both above zero."""
    return apply_rule(moving, "F3", trip_rules)


def filter_duration(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Unrounded minutes in ``[min_minutes, max_minutes]``."""
    return apply_rule(moving, "F4", trip_rules)


def filter_speed(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Unrounded speed in ``(0, max_mph]``."""
    return apply_rule(moving, "F5", trip_rules)


def clean_trips(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing all five rules at once, repeats kept."""
    return moving.where(keep_condition(trip_rules, strict=False))


def retention_report(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """One row: raw, kept and removed rows, with percentages of raw."""
    counted = moving.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep_condition(trip_rules)).alias("kept_rows"),
    )
    return counted.select(
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
        round_half_away(share_pct(F.col("kept_rows"), F.col("raw_rows")), 1).alias("kept_pct"),
        round_half_away(
            share_pct(F.col("raw_rows") - F.col("kept_rows"), F.col("raw_rows")), 1
        ).alias("removed_pct"),
    )


def rejections_per_rule(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per rule: rows failing it, and rows failing it and no other rule.

    One aggregation computes all ten counts; the result is then unpivoted
    into one row per rule with ``stack``.
    """
    rs = rules(trip_rules)
    failed = [~r.passes for r in rs]
    n_failed = sum((f.cast("int") for f in failed), F.lit(0))
    aggs = []
    for r, f in zip(rs, failed):
        aggs.append(F.count_if(f).alias(f"{r.code}_failed"))
        aggs.append(F.count_if(f & (n_failed == F.lit(1))).alias(f"{r.code}_only"))
    wide = moving.agg(*aggs)
    stack_args = ", ".join(
        f"'{r.code}', '{r.description}', `{r.code}_failed`, `{r.code}_only`" for r in rs
    )
    return wide.selectExpr(
        f"stack({len(rs)}, {stack_args}) as (rule, description, failed_rows, only_rule_rows)"
    )


def failed_rules(trip_rules: TripRules = DEFAULT_RULES) -> Column:
    """Ascending array of the codes of the rules a row fails."""
    codes = [F.when(~r.passes, F.lit(r.code)) for r in rules(trip_rules)]
    return F.filter(F.array(*codes), lambda x: x.isNotNull())


def quarantine_rows(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row removed by cleaning, with the rules it fails.

    ``moving`` carries the motion columns; they are used by the rules but not
    returned, so the output has the raw columns plus ``failed_rules``.
    """
    raw_cols = [c for c in moving.columns if c not in ("dur_sec", "duration_min", "mph")]
    return moving.where(~keep_condition(trip_rules)).select(
        *raw_cols, failed_rules(trip_rules).alias("failed_rules")
    )


def _tested_values(trip_rules: TripRules) -> list[tuple[str, str, Column]]:
    """(rule, tested column, value as double) for every value a rule tests.

    F1's value is the pickup's offset in days (whole seconds / 86400) from
    ``period_start``: negative before the period, at least the period's length after it.  F3 tests two
    columns and yields two entries.
    """
    pickup_days = seconds_between(_ntz(trip_rules.period_start), "tpep_pickup_datetime") / F.lit(
        86_400.0
    )
    return [
        ("F1", "pickup_days_from_period_start", pickup_days),
        ("F2", "trip_distance", F.col("trip_distance").cast("double")),
        ("F3", "fare_amount", F.col("fare_amount").cast("double")),
        ("F3", "total_amount", F.col("total_amount").cast("double")),
        ("F4", "duration_min", F.col("duration_min").cast("double")),
        ("F5", "mph", F.col("mph").cast("double")),
    ]


def rejected_value_ranges(moving: DataFrame, trip_rules: TripRules = DEFAULT_RULES,
                          accuracy: int = 10_000) -> DataFrame:
    """Per rule and tested column: how far the rows failing the rule stray.

    Gives rows failing the rule, how many of them have a NULL tested value,
    and min, 5th percentile, median, 95th percentile and max of the non-NULL
    values.  Each raw row is expanded only into the (rule, value) pairs of the
    rules it fails, so the expansion is as large as the rejections, and the
    six groups are aggregated map-side: ``percentile_approx`` merges
    fixed-size sketches, so no group's values are ever gathered in one task.
    Rank error of the percentiles is at most ``1 / accuracy`` of the group.
    """
    by_code = {r.code: r for r in rules(trip_rules)}
    entries = [
        F.when(~by_code[code].passes,
               F.struct(F.lit(code).alias("rule"), F.lit(name).alias("tested_column"),
                        value.alias("value")))
        for code, name, value in _tested_values(trip_rules)
    ]
    failing = moving.select(
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")
    ).select("e.*")
    qs = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    summary = failing.groupBy("rule", "tested_column").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        qs.alias("_q"),
        F.max("value").alias("max_value"),
    )
    # Every (rule, column) pair is listed, with zero counts when no row fails.
    spark = moving.sparkSession
    pairs = spark.createDataFrame(
        [(code, name) for code, name, _ in _tested_values(trip_rules)],
        "rule string, tested_column string",
    )
    return (
        pairs.join(summary, ["rule", "tested_column"], "left")
        .select(
            "rule",
            "tested_column",
            F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
            F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
            "min_value",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("p95"),
            "max_value",
        )
        .orderBy("rule", "tested_column")
    )
