"""What is usual on a route, and the trips that are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import MAX_BROADCAST_ROUTE_ROWS
from meterline.operators.zones import sized_broadcast
from meterline.sources.storage import stored

ROUTE = ("pickup_location_id", "dropoff_location_id")


def exact_medians(rows: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """Per group of ``keys`` the number of non-NULL ``value`` as ``n`` and their exact ``median``.

    The middle ranks are found in two steps, so that no task gets all values of
    a busy group.  Counts per whole unit of the value tell in which unit a
    middle rank lies; only the distinct values within it are then put in order.
    For an even count the median is the mean of the two middle values.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("times"))
    counts = counts.withColumn("unit", F.floor(value))
    below = Window.partitionBy(*keys).orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = counts.groupBy(*keys, "unit").agg(F.sum("times").alias("in_unit"))
    units = units.withColumns(
        {"below": F.coalesce(F.sum("in_unit").over(below), F.lit(0)), "n": F.sum("in_unit").over(Window.partitionBy(*keys))}
    )
    lower, upper = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = units.where((F.col("below") < upper) & (F.col("below") + F.col("in_unit") >= lower)).drop("in_unit")
    up_to = Window.partitionBy(*keys, "unit").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, [*keys, "unit"]).withColumn("last", F.col("below") + F.sum("times").over(up_to))

    def at(rank):
        return F.max(F.when((F.col("last") - F.col("times") < rank) & (F.col("last") >= rank), F.col(value)))

    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), ((at(lower) + at(upper)) / 2).alias("median"))


def detour_suspects(trips: DataFrame, times_usual: float = 2.0, least_trips: int = 10) -> DataFrame:
    """Trips driven more than ``times_usual`` as far as the median of their route, with what is usual there.

    A route leads from one zone to another, direction counts, and only routes
    of at least ``least_trips`` trips have a usual distance and fare.
    """
    routed = trips.where(F.col(ROUTE[0]) != F.col(ROUTE[1]))
    distances = exact_medians(routed, ROUTE, "trip_distance").where(F.col("n") >= least_trips)
    fares = exact_medians(routed, ROUTE, "fare_amount")
    usual = distances.withColumnsRenamed({"n": "route_trips", "median": "usual_distance"}).join(
        fares.select(*ROUTE, F.col("median").alias("usual_fare")), list(ROUTE)
    )
    usual = sized_broadcast(stored(usual, "usual-routes"), MAX_BROADCAST_ROUTE_ROWS)
    far = routed.join(usual, list(ROUTE)).where(F.col("trip_distance") > times_usual * F.col("usual_distance"))
    return far.select(
        "pickup_ts", "dropoff_ts", *ROUTE, "trip_distance", "fare_amount", "route_trips", "usual_distance", "usual_fare"
    )


def zone_travel_times(trips: DataFrame, dim_zone: DataFrame, least_trips: int = 10) -> DataFrame:
    """Usual minutes between any two zones of the lookup, also where few trips go directly.

    Pairs with at least ``least_trips`` trips take the exact median of their
    minutes.  Others, and those that are quicker by way of other zones, take
    the shortest chain of such pairs.  Every step joins the chains found so far
    with each other, which doubles their length, until none gets shorter.  The
    tables have one row per pair of zones, whatever the number of trips.
    """
    places = dim_zone.where(F.col("service_zone") != "N/A").select("LocationID")
    routed = trips.where(F.col(ROUTE[0]) != F.col(ROUTE[1]))
    for end in ROUTE:
        routed = routed.join(places.withColumnRenamed("LocationID", end), end, "left_semi")
    usual = exact_medians(routed, ROUTE, "duration_min").select(
        F.col(ROUTE[0]).alias("from_id"),
        F.col(ROUTE[1]).alias("to_id"),
        F.col("n").alias("trips"),
        F.when(F.col("n") >= least_trips, F.col("median")).alias("direct_minutes"),
    )
    usual = stored(usual, "direct-minutes")
    pair = ["from_id", "to_id"]
    chains = usual.where("direct_minutes IS NOT NULL").select(*pair, F.col("direct_minutes").alias("minutes"))
    shorter = 1
    while shorter:
        onward = chains.select(F.col("from_id").alias("via"), F.col("to_id").alias("end"), F.col("minutes").alias("more"))
        onward = sized_broadcast(onward, MAX_BROADCAST_ROUTE_ROWS)
        longer = chains.join(onward, F.col("to_id") == F.col("via")).where(F.col("from_id") != F.col("end"))
        longer = longer.select("from_id", F.col("end").alias("to_id"), (F.col("minutes") + F.col("more")).alias("minutes"), F.lit(None).alias("known"))
        found = chains.select(*pair, "minutes", F.col("minutes").alias("known")).unionByName(longer)
        found = stored(found.groupBy(*pair).agg(F.min("minutes").alias("minutes"), F.max("known").alias("known")), "chains")
        shorter = found.where("known IS NULL OR minutes < known").count()
        chains = found.drop("known")
    return chains.join(usual, pair, "left").select(*pair, F.coalesce("trips", F.lit(0)).alias("trips"), "direct_minutes", "minutes")
