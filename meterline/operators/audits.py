"""Audits of raw trips: rides delivered more than once, and bills whose parts don't add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import round_half_away
from meterline.sources.schemas import BILL_PARTS, RAW_TRIP_COLUMNS

RIDE = [name for name, _ in RAW_TRIP_COLUMNS if name != "source_file"]


def ride_copies(raw: DataFrame) -> DataFrame:
    """Every ride once: its columns, ``source_file`` (the first by name), ``copies``, and ``files`` (rows per file).

    Rows record the same ride if all columns but the file are equal; NULL
    equals NULL and 0.0 equals -0.0.  Copies are counted where they lie before
    they are shuffled, so a ride that was delivered very often is no burden.
    """
    per_file = raw.groupBy(*RIDE, "source_file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*RIDE).agg(
        F.min("source_file").alias("source_file"),
        F.sum("rows").alias("copies"),
        F.collect_list(F.struct("source_file", "rows")).alias("files"),  # one entry per monthly file at most
    )


def surplus_copies(rides: DataFrame) -> DataFrame:
    """What :func:`ride_copies` leaves out: per ride and file the number of ``surplus`` rows."""
    files = rides.where(F.col("copies") > 1).select(*RIDE, F.col("source_file").alias("_first"), F.inline("files"))
    surplus = F.col("rows") - F.col("source_file").eqNullSafe(F.col("_first")).cast("long")
    return files.select(*RIDE, "source_file", surplus.alias("surplus")).where(F.col("surplus") > 0)


def whole_cents(amount: str) -> Column:
    """A dollar amount in cents, halves away from zero; NULL if it isn't a number."""
    return round_half_away(F.col(amount) * 100).try_cast("long")


def with_bill_gap(bills: DataFrame) -> DataFrame:
    """Adds ``gap_cents``: the total less the parts of the bill, or NULL if a part is missing."""
    return bills.withColumn("gap_cents", whole_cents("total_amount") - sum((whole_cents(p) for p in BILL_PARTS), F.lit(0)))


def charge_reconciliation(bills: DataFrame) -> DataFrame:
    """Per monthly file and meter vendor, how many bills add up, and by how much the others are off.

    ``bills`` comes from :func:`with_bill_gap`.
    """
    gap = F.col("gap_cents")
    return bills.groupBy("source_file", "VendorID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(gap.isNull()).alias("incomplete_rows"),
        F.count_if(gap == 0).alias("matching_rows"),
        F.count_if(gap > 0).alias("over_rows"),
        F.count_if(gap < 0).alias("under_rows"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("gap_cents"),
    )
