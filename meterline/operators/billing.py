"""What trips were billed: fares per vendor and rate, refunds, and charges set against what was due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, TripRules
from meterline.functions.expressions import count_where, exact_avg, exact_sum, year_month
from meterline.operators.audits import whole_cents
from meterline.operators.cleaning import clean_trips, keep_condition
from meterline.operators.features import airport_flag, with_motion

# What a refund has in common with the ride it pays back, besides the amount.
REFUNDED_RIDE = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance")

# The charges that are set by law, whatever the ride.
LEGAL_CHARGES = ("mta_tax", "improvement_surcharge", "airport_fee")


def fare_by_vendor_and_rate(raw: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Trips and fares of the plausible trips per meter vendor and rate code; a NULL code is a group of its own."""
    airport = airport_flag(F.col("PULocationID"), F.col("DOLocationID"), trip_rules.airport_ids)
    return clean_trips(with_motion(raw), trip_rules).groupBy("VendorID", "RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_avg("fare_amount").alias("avg_fare"),
        exact_avg("trip_distance").alias("avg_distance_mi"),
        count_where(airport).alias("airport_trips"),
    )


def net_revenue_after_refunds(raw: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Revenue per month without the trips that were paid back.

    Cleaning drops the negative record of a refund but keeps its ride.  A
    refund cancels one plausible trip of the same ride and amount, from
    whatever file.  Rides and refunds are counted per ride and amount, and the
    smaller count is the number cancelled, so nothing is matched row by row.
    """
    kept = keep_condition(trip_rules, strict=False)
    refund = F.col("total_amount") < 0
    rides = (
        with_motion(raw).where(kept | refund)
        .groupBy(*REFUNDED_RIDE, F.abs("total_amount").alias("amount"))
        .agg(count_where(~refund).alias("trips"), count_where(refund).alias("refunds"))
        .withColumn("refunded", F.least("trips", "refunds"))
    )
    months = rides.groupBy(year_month("tpep_pickup_datetime").alias("month")).agg(
        F.sum("trips").alias("trips"),
        exact_sum(F.col("amount") * F.col("trips")).alias("revenue"),
        F.sum("refunded").alias("refunded_trips"),
        exact_sum(F.col("amount") * F.col("refunded")).alias("refunded"),
        F.sum(F.col("refunds") - F.col("refunded")).alias("unmatched_refunds"),
    )
    net = (F.col("revenue") - F.col("refunded")).alias("net_revenue")
    return months.where("trips > 0").select("month", "trips", "revenue", "refunded_trips", "refunded", net, "unmatched_refunds")


def legal_charge_audit(raw: DataFrame, rates: DataFrame, trip_rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per legal charge, pickup zone and month: trips billed more or less than was due, and both sums in cents.

    ``rates`` lists amounts with the charge, the zone (NULL: everywhere) and
    the days on which they hold, the last one excluded.  Trips are counted per
    charge, zone, day and amount before rates are looked up, so the join's size
    depends on the calendar and not on the number of trips.
    """
    charges = F.array(*[F.struct(F.lit(c).alias("charge"), whole_cents(c).alias("billed")) for c in LEGAL_CHARGES])
    day = F.to_date("tpep_pickup_datetime").alias("day")
    counts = (
        clean_trips(with_motion(raw), trip_rules)
        .select("PULocationID", day, F.inline(charges))
        .groupBy("charge", "PULocationID", "day", "billed")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rates = rates.select("charge", F.col("LocationID").alias("zone"), "valid_from", "valid_to", whole_cents("amount").alias("cents"))
    holds = (
        (counts["charge"] == rates["charge"])
        & (F.col("zone").isNull() | (F.col("zone") == F.col("PULocationID")))
        & (F.col("valid_from") <= F.col("day"))
        & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    )
    due = counts.join(rates, holds, "left").groupBy(counts["charge"], "PULocationID", "day", "billed", "n")
    due = due.agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("due"))

    def trips(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    billed, judged = F.col("billed"), F.col("billed").isNotNull()
    return due.groupBy("charge", "PULocationID", year_month("day").alias("month")).agg(
        F.sum("n").alias("trips"),
        trips(~judged).alias("unrecorded_trips"),
        trips(billed > F.col("due")).alias("over_trips"),
        trips(billed < F.col("due")).alias("under_trips"),
        F.coalesce(F.sum(billed * F.col("n")), F.lit(0)).alias("billed_cents"),
        F.coalesce(F.sum(F.when(judged, F.col("due") * F.col("n"))), F.lit(0)).alias("due_cents"),
    )
