"""Whether the values of a monthly file have moved away from those of the file before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.expressions import share_pct
from meterline.sources.storage import stored

WATCHED = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount", "airport_fee")
LAST_UNIT = (1 << 63) - 1


def monthly_file_drift(raw: DataFrame) -> DataFrame:
    """Per file but the first, and per watched column: NULL shares of both files and the drift between them.

    Drift is the largest gap between the files' cumulative distributions (the
    two-sample Kolmogorov-Smirnov statistic), over every value.  Rows shrink to
    counts per value first.  Running totals are then taken per whole unit and
    within each unit, so no task orders all values of a column.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in WATCHED])
    counts = raw.select("source_file", F.inline(values)).groupBy("source_file", "column_name", "value")
    counts = stored(counts.agg(F.count(F.lit(1)).alias("n")), "value-counts")
    totals = counts.groupBy("source_file", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled")
    )
    in_order = Window.partitionBy("column_name").orderBy("source_file")  # one row per file
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in ("rows", "filled")}
    files = totals.withColumns({"previous_file": F.lag("source_file").over(in_order), **before}).where("previous_file IS NOT NULL")
    files = stored(files, "file-pairs")

    pair = ["source_file", "column_name"]
    is_new = counts.join(files.select(*pair), pair).select(*pair, "value", F.col("n").alias("new"), F.lit(0).alias("old"))
    follower = files.select(F.col("previous_file").alias("source_file"), "column_name", F.col("source_file").alias("next_file"))
    is_old = counts.join(follower, pair).select(
        F.col("next_file").alias("source_file"), "column_name", "value", F.lit(0).alias("new"), F.col("n").alias("old")
    )
    unit = F.when(F.isnan("value"), F.lit(LAST_UNIT)).otherwise(F.floor("value"))
    both = is_new.unionByName(is_old).where("value IS NOT NULL").groupBy(*pair, "value")
    both = both.agg(F.sum("new").alias("new"), F.sum("old").alias("old")).withColumn("unit", unit)
    units = both.groupBy(*pair, "unit").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    below = Window.partitionBy(*pair).orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = units.select(*pair, "unit", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("new", "old")])
    up_to = Window.partitionBy(*pair, "unit").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    at_most = both.join(units, [*pair, "unit"]).select(
        *pair, *[(F.col(f"{c}_below") + F.sum(c).over(up_to)).alias(c) for c in ("new", "old")]
    )
    gap = F.abs(F.try_divide("new", "filled") - F.try_divide("old", "previous_filled"))
    drift = at_most.join(files, pair).groupBy(*pair).agg(F.max(gap).alias("drift"))
    return files.join(drift, pair, "left").select(
        *pair,
        "previous_file",
        share_pct(F.col("rows") - F.col("filled"), F.col("rows")).alias("null_pct"),
        share_pct(F.col("previous_rows") - F.col("previous_filled"), F.col("previous_rows")).alias("previous_null_pct"),
        "drift",
    )
