"""How many rides could be saved if passengers shared them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.expressions import share_pct
from meterline.operators.routes import ROUTE
from meterline.sources.schemas import DERIVED_TRIP_COLUMNS


def joined_runs(parts: DataFrame, keys: tuple[str, ...], minutes: int) -> DataFrame:
    """Runs of ``n`` trips from ``first`` to ``last``, put together where the next of a group starts at most ``minutes`` later."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(minutes))
    begun = parts.withColumn("begins", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first")))
    runs = begun.withColumn("run", F.last("begins", True).over(in_order))
    return runs.groupBy(*keys, F.col("run").alias("first")).agg(F.max("last").alias("last"), F.sum("n").alias("n"))


def shared_ride_potential(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Per pickup zone the most pairs of trips that could share a cab, each trip in one pair at most.

    Two trips can share if they lead between the same zones and start at most
    ``minutes`` apart.  Repeated rows are one trip.  Trips of a route form runs
    without a longer gap; neighbours in a run can always share, so a run of n
    trips makes n / 2 pairs, rounded down, and no other choice makes more.

    Runs are found within each hour and then joined over the hours, so a busy
    route is spread over as many tasks as it has hours.  Trips are dealt out
    that way once, without the columns that follow from others, and sorted once:
    repeated rows then lie next to each other, and runs in their order.
    """
    hourly = (*ROUTE, "hour")
    rides = trips.drop(*DERIVED_TRIP_COLUMNS).dropna(subset=[*ROUTE, "pickup_ts"])
    rides = rides.withColumn("hour", F.floor(F.unix_timestamp("pickup_ts") / 3600)).repartition(*hourly)
    in_order = (*hourly, "pickup_ts")
    copies = Window.partitionBy(*in_order, *[c for c in rides.columns if c not in in_order]).orderBy("pickup_ts")
    rides = rides.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    parts = rides.select(*hourly, F.col("pickup_ts").alias("first"), F.col("pickup_ts").alias("last"), F.lit(1).alias("n"))
    runs = joined_runs(joined_runs(parts, hourly, minutes), ROUTE, minutes)
    zones = runs.groupBy(ROUTE[0]).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("shared_pairs"))
    return zones.withColumn("saved_pct", share_pct(F.col("shared_pairs"), F.col("trips")))
