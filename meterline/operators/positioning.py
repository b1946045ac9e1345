"""Where cabs are, where they are wanted, and what a place is worth to a driver.

All views start from the trip fact.  Raw trips are only ever counted or summed
by keys with map-side combining; every window runs over counts whose number is
bounded by the zones, the hours of a week or the instants of one hour.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.expressions import iso_weekday, micros_between
from meterline.sources.storage import stored

HOURS_PER_WEEK = 7 * 24


def _day_parts(trips: DataFrame) -> DataFrame:
    """One row per trip and date on which it is under way: the date and the time within it, in microseconds."""
    dates = F.explode(F.sequence(F.to_date("pickup_ts"), F.to_date("dropoff_ts")))
    parts = trips.select("pickup_ts", "dropoff_ts", dates.alias("date"))
    midnight, next_midnight = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    inside = micros_between(F.greatest("pickup_ts", midnight), F.least("dropoff_ts", next_midnight))
    return parts.select("date", inside.alias("micros"))


def peak_cabs_in_use(trips: DataFrame, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Per date from ``first`` to ``last``: the most trips under way at once, the earliest such instant, and occupied hours.

    A trip is under way from its pickup up to its dropoff, that instant left
    out.  Starts and ends are netted per instant and then per hour.  Running
    totals over the hours, a few thousand rows, say how many trips each hour
    takes over, so that hours are swept on their own and in parallel, and
    trips past midnight need no care.  Dates without trips show 0 and a NULL instant.
    """
    spark = trips.sparkSession
    days = (last - first).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    ends = F.array(*[
        F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("pickup_ts", 1), ("dropoff_ts", -1))
    ])
    changes = trips.select(F.inline(ends)).unionByName(
        calendar.select(F.col("date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))  # what a day takes over
    )
    hour = F.floor(F.unix_timestamp("at") / 3600).alias("hour")
    instants = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour)
    hours = changes.groupBy(hour).agg(F.sum("change").alias("net"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    taken_over = hours.select("hour", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("taken_over"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.join(taken_over, "hour").select(
        "at", (F.col("taken_over") + F.sum("change").over(within)).alias("under_way")
    )
    peaks = running.groupBy(F.to_date("at").alias("date")).agg(F.min(F.struct((-F.col("under_way")).alias("free"), "at")).alias("peak"))
    occupied = _day_parts(trips).groupBy("date").agg(F.sum("micros").alias("micros"))
    peak = -F.col("peak.free")
    return (
        calendar.join(peaks, "date", "left").join(occupied, "date", "left")
        .select(
            "date",
            peak.alias("peak_trips"),
            F.when(peak > 0, F.col("peak.at")).alias("peak_at"),
            (F.coalesce("micros", F.lit(0)) / 3.6e9).alias("occupied_hours"),
        )
        .orderBy("date")
    )


def ride_chain_value(trips: DataFrame, rides: int = 5) -> DataFrame:
    """Per pickup zone the expected takings and minutes of ``rides`` rides in a row, counting where each leaves the cab.

    From a zone a cab takes any of its trips, all equally likely, and goes on
    from that trip's dropoff zone; where nobody is picked up the chain ends.
    Trips are summed once per pair of zones.  That small table is stored, and
    each further ride is one join of it with the values of the ride before.
    """
    pairs = trips.where(F.col("pickup_location_id").isNotNull()).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("takings"), F.sum("duration_min").alias("minutes")
    )
    pairs = stored(pairs, "zone-pairs")
    worth = None
    for _ in range(rides):
        ahead = pairs
        takings, minutes = F.col("takings"), F.col("minutes")
        if worth is not None:
            then = worth.select(F.col("pickup_location_id").alias("dropoff_location_id"), F.col("value").alias("next"), F.col("time").alias("next_time"))
            ahead = pairs.join(then, "dropoff_location_id", "left")
            takings += F.col("trips") * F.coalesce("next", F.lit(0.0))
            minutes += F.col("trips") * F.coalesce("next_time", F.lit(0.0))
        n = F.sum("trips")
        worth = ahead.groupBy("pickup_location_id").agg(
            n.alias("trips"),
            (F.sum("takings") / n).alias("first_ride"),
            (F.sum(takings) / n).alias("value"),
            (F.sum(minutes) / n).alias("time"),
        )
    return worth.select(
        "pickup_location_id",
        "trips",
        "first_ride",
        F.col("value").alias("five_rides"),
        F.col("time").alias("five_ride_minutes"),
        (60 * F.col("value") / F.col("time")).alias("per_hour"),
    )


def driver_allocation(trips: DataFrame, dim_zone: DataFrame, drivers: int = 1000) -> DataFrame:
    """Per weekday, hour and pickup zone, how many of ``drivers`` to place there, in proportion to its trips.

    Every zone gets the whole part of its share.  Drivers left over go one each
    to the largest remainders, which are whole numbers over the slot's common
    total and so compare exactly; ties go to the lower id.  Zones that the
    lookup doesn't place anywhere (service zone 'N/A') get none.
    """
    places = dim_zone.where(F.col("service_zone") != "N/A").select(F.col("LocationID").alias("pickup_location_id"), "zone_name")
    slot = ("pickup_dow_num", "pickup_hour")
    counts = trips.groupBy(*slot, "pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    of_slot = Window.partitionBy(*slot)  # one row per zone
    shares = counts.join(places, "pickup_location_id").withColumn("total", F.sum("trips").over(of_slot))
    whole = F.expr(f"{drivers} * trips div total")
    shares = shares.withColumns({"whole": whole, "remainder": drivers * F.col("trips") % F.col("total")})
    rank = F.row_number().over(of_slot.orderBy(F.col("remainder").desc(), "pickup_location_id"))
    extra = (rank <= drivers - F.sum("whole").over(of_slot)).cast("long")
    return shares.select(*slot, "pickup_location_id", "zone_name", "trips", (F.col("whole") + extra).alias("drivers"))


def _each_hour_of_week(dim_zone: DataFrame) -> DataFrame:
    slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot")
    return dim_zone.select("LocationID", slots).select(
        "LocationID", F.expr("slot div 24 + 1").alias("dow_num"), (F.col("slot") % 24).cast("long").alias("hour")
    )


def zone_cab_balance(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Per zone of the lookup, weekday and hour: pickups, dropoffs, and dropoffs less pickups since Monday midnight.

    The balance shows where empty cabs pile up and where they run short.
    """

    def end(name: str, pickups: int) -> Column:
        at = F.col(f"{name}_ts")
        fields = (F.col(f"{name}_location_id"), iso_weekday(at), F.hour(at).cast("long"), F.lit(pickups), F.lit(1 - pickups))
        return F.struct(*[c.alias(n) for c, n in zip(fields, ("LocationID", "dow_num", "hour", "pickups", "dropoffs"))])

    ends = trips.select(F.inline(F.array(end("pickup", 1), end("dropoff", 0))))
    counts = ends.groupBy("LocationID", "dow_num", "hour").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    grid = _each_hour_of_week(dim_zone).join(counts, ["LocationID", "dow_num", "hour"], "left").na.fill(0, ["pickups", "dropoffs"])
    so_far = Window.partitionBy("LocationID").orderBy("dow_num", "hour").rowsBetween(Window.unboundedPreceding, 0)
    return grid.withColumn("balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


@dataclass(frozen=True)
class Forecast:
    """The first day forecast, how many days, the weeks learned from, and the weight of the broader averages in weeks."""

    start: dt.date = dt.date(2023, 12, 25)
    days: int = 7
    weeks: int = 8
    prior_weeks: float = 8.0


def demand_forecast(trips: DataFrame, dim_zone: DataFrame, plan: Forecast = Forecast()) -> DataFrame:
    """Expected pickups per zone of the lookup, date and hour of the coming week, next to the actual ones.

    The mean of the same weekday and hour over the last ``weeks`` weeks says
    little for a quiet zone.  It is therefore mixed with what the zone's borough
    leads to expect: the zone's share of its borough's trips, spread over the
    week as they are.  That counts like ``prior_weeks`` more weeks
    of data, so busy zones keep their own pattern and sparse ones borrow it.
    Only trips before ``start`` are learned from.
    """
    learned_from = plan.start - dt.timedelta(weeks=plan.weeks)
    end = plan.start + dt.timedelta(days=plan.days)
    recent = trips.where((F.col("pickup_date") >= F.lit(learned_from)) & (F.col("pickup_date") < F.lit(end)))
    counts = recent.groupBy("pickup_location_id", "pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    counts = stored(counts.withColumnRenamed("pickup_location_id", "LocationID"), "hourly-pickups")
    slot = ("dow_num", "pickup_hour")
    past = counts.where(F.col("pickup_date") < F.lit(plan.start)).withColumn("dow_num", iso_weekday("pickup_date"))
    own = past.groupBy("LocationID", *slot).agg(F.sum("trips").alias("own"))
    zones = dim_zone.select("LocationID", F.coalesce("Borough", F.lit("")).alias("borough"))
    placed = own.join(zones, "LocationID")
    by_zone = placed.groupBy("LocationID").agg(F.sum("own").alias("zone_trips"))
    by_borough = placed.groupBy("borough").agg(F.sum("own").alias("borough_trips"))
    by_slot = placed.groupBy("borough", *slot).agg(F.sum("own").alias("slot_trips"))

    dates = F.explode(F.sequence(F.lit(plan.start), F.lit(end - dt.timedelta(days=1)))).alias("pickup_date")
    grid = zones.select("LocationID", "borough", dates).withColumn("dow_num", iso_weekday("pickup_date"))
    grid = grid.withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<long>")))
    grid = grid.join(own, ["LocationID", *slot], "left").join(by_zone, "LocationID", "left")
    grid = grid.join(by_borough, "borough", "left").join(by_slot, ["borough", *slot], "left")
    actual = counts.where(F.col("pickup_date") >= F.lit(plan.start))
    grid = grid.join(actual, ["LocationID", "pickup_date", "pickup_hour"], "left").na.fill(0)
    per_week = F.try_divide(F.col("zone_trips") * F.col("slot_trips"), F.col("borough_trips")) / plan.weeks
    expected = (F.col("own") + plan.prior_weeks * F.coalesce(per_week, F.lit(0.0))) / (plan.weeks + plan.prior_weeks)
    return grid.select("LocationID", "pickup_date", "pickup_hour", expected.alias("forecast_trips"), F.col("trips").alias("actual_trips"))
