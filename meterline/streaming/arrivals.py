"""Raw trips and the trip fact kept up to date as monthly files arrive.

Each run of :func:`take_in_arrivals` handles the files that have landed since
the last one and leaves everything stored before as it is: a file's trips are
cleaned, enriched and added to the months they were picked up in, and nothing
is computed again for earlier files.

Every table is a folder of batches.  A batch that was cut short is replayed by
the stream and overwrites its own folders, so a stop at any point neither loses
nor doubles a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, TripRules
from meterline.functions.expressions import year_month
from meterline.operators.fact import build_trips
from meterline.sources.schemas import PARTITION_COLUMN, TRIP_FACT_NAMES
from meterline.streaming.ingest import Landing, read_ingested, stream_new_files

SUMMARY = "source_file string, pickup_date date, raw_rows long, trips long, revenue double"

# The summary of a batch has a few hundred rows per monthly file.
SUMMARY_FILES = 1


def take_in_arrivals(
    spark: SparkSession,
    landing: Landing,
    dim_zone: DataFrame,
    root: str,
    trip_rules: TripRules = DEFAULT_RULES,
    files_per_batch: int = 16,
) -> None:
    """Bring the tables under ``root`` up to date with all files that have landed.

    ``root`` gets the raw trips (``raw``), the trip fact by pickup month
    (``trips``), and per file and pickup date the rows and takings (``days``).
    """

    def add(raw: DataFrame, batch: str) -> None:
        raw.write.mode("overwrite").parquet(f"{root}/raw/{batch}")
        arrived = spark.read.schema(raw.schema).parquet(f"{root}/raw/{batch}")
        trips = build_trips(arrived, dim_zone, trip_rules, "source_file").withColumn(PARTITION_COLUMN, year_month("pickup_ts"))
        by_month = trips.hint("rebalance", PARTITION_COLUMN)
        by_month.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{root}/trips/{batch}")
        new_trips = spark.read.schema(trips.schema).parquet(f"{root}/trips/{batch}")
        rows = arrived.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
        days = new_trips.groupBy("source_file", "pickup_date").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
        )
        summary = days.unionByName(rows, allowMissingColumns=True)
        summary.coalesce(SUMMARY_FILES).write.mode("overwrite").parquet(f"{root}/days/{batch}")

    stream_new_files(spark, landing, f"{root}/taken-in", add, files_per_batch)


def read_arrived_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact over all files taken in so far, in its 25 columns."""
    return spark.read.parquet(f"{root}/trips").select(*TRIP_FACT_NAMES)


def read_arrived_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw trips of all files taken in so far."""
    return read_ingested(spark, f"{root}/raw")


def arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per monthly file in the order they arrived: what it added, and the totals up to it.

    ``revised_days`` counts pickup dates for which an earlier file had already
    brought trips.  Only the stored daily figures are read.
    """
    days = spark.read.schema(f"{SUMMARY}, batch int").parquet(f"{root}/days").groupBy("source_file", "pickup_date").agg(
        F.min("batch").alias("batch"), *[F.sum(c).alias(c) for c in ("raw_rows", "trips", "revenue")]
    )
    files = days.groupBy("source_file").agg(
        F.min("batch").alias("batch"),
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("new_rows"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("new_trip_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("new_revenue"),
    )
    arrived = Window.orderBy("batch", "source_file")  # one row per monthly file
    so_far = arrived.rowsBetween(Window.unboundedPreceding, 0)
    files = files.withColumn("place", F.row_number().over(arrived))
    dates = days.where(F.col("pickup_date").isNotNull()).join(files.select("source_file", "place"), "source_file")
    first = F.min("place").over(Window.partitionBy("pickup_date"))
    revised = dates.withColumn("first", first).groupBy("source_file").agg(F.count_if(F.col("place") > F.col("first")).alias("revised"))
    return files.join(revised, "source_file", "left").select(
        "source_file",
        F.sum("new_rows").over(so_far).alias("raw_rows"),
        F.sum("new_trip_rows").over(so_far).alias("trip_rows"),
        "new_trip_rows",
        F.coalesce("revised", F.lit(0)).alias("revised_days"),
        F.sum("new_revenue").over(so_far).alias("revenue"),
    ).orderBy("raw_rows", "source_file")
