"""Alerts for zones with far more pickups than usual, kept current while trips stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.streaming.ingest import keep_summary_current

WEEKS = 4  # before the hour, that tell what is usual
ZONE_HOUR = ("pickup_location_id", "hour_start")


def pickups_per_hour(trips: DataFrame) -> DataFrame:
    """Cleaned trips counted per pickup zone and clock hour; trips without a zone are left out."""
    located = trips.where(F.col("PULocationID").isNotNull())
    pickup = F.col("tpep_pickup_datetime")
    hour = pickup.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(pickup))
    return located.groupBy(F.col("PULocationID").alias(ZONE_HOUR[0]), hour.alias(ZONE_HOUR[1])).agg(F.count(F.lit(1)).alias("trips"))


def surges(
    pickups: DataFrame, first_day: dt.date = dt.date(2023, 1, 1), times_usual: int = 2, least_trips: int = 5
) -> DataFrame:
    """Zones and hours with at least ``least_trips`` trips and more than ``times_usual`` times their usual number.

    Usual is the mean of the same hour in the four weeks before, hours without
    trips counting as 0; the first four weeks after ``first_day`` have no such
    past and raise no alert.  Every count is handed on to the four hours that it
    is part of the past of, so one aggregation brings an hour and its past together.
    """
    hour, trips = F.col("hour_start"), F.col("trips")
    own = F.struct(hour.alias("hour_start"), trips.alias("trips"), F.lit(0).cast("long").alias("past"))
    later = [
        F.struct((hour + F.make_dt_interval(days=F.lit(7 * week))).alias("hour_start"), F.lit(0).cast("long").alias("trips"), trips.alias("past"))
        for week in range(1, WEEKS + 1)
    ]
    compared = pickups.select(ZONE_HOUR[0], F.inline(F.array(own, *later))).groupBy(*ZONE_HOUR).agg(
        F.sum("trips").alias("trips"), F.sum("past").alias("past")
    )
    begin = F.lit(first_day + dt.timedelta(weeks=WEEKS)).cast("timestamp_ntz")
    raised = (hour >= begin) & (trips >= least_trips) & (trips * WEEKS > F.col("past") * times_usual)
    return compared.where(raised).select(*ZONE_HOUR, "trips", (F.col("past") / WEEKS).alias("usual_trips"))


def keep_alerts_current(spark: SparkSession, raw_path: str, table_path: str, checkpoint_path: str) -> None:
    """Bring the alert table up to date with the raw trips that arrived since the last run.

    Every trigger works the alerts out anew from the counts per zone and hour, so
    a late trip can raise an alert in its own hour and withdraw one in a later week.
    """

    def publish(pickups: DataFrame) -> None:
        surges(pickups).write.mode("overwrite").parquet(table_path)

    keep_summary_current(spark, raw_path, checkpoint_path, pickups_per_hour, publish)
