"""Incremental ingest of landed trip files and a streaming daily trend.

Both use Structured Streaming's file source, whose checkpoint records every
file already processed: a rerun or a restart after a crash picks up only
files it has not seen, and a batch that was cut short is replayed.

Landed files are streamed by name, and each micro-batch reads its files as a
batch job.  So files of several physical layouts may land in one folder, in
any order.  Each micro-batch is written to a folder named by its batch id with
``overwrite``, so a replayed batch replaces its own earlier attempt instead of
adding rows twice: the raw table stays exactly-once without a transactional
table format.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, TripRules
from meterline.functions.expressions import exact_avg, exact_sum, round_half_away
from meterline.operators.cleaning import clean_trips
from meterline.operators.features import with_motion
from meterline.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from meterline.sources.trips import scan_trips

RAW_NAMES = [n for n, _ in RAW_TRIP_COLUMNS]
# What Spark tells about any file; the content is never asked for, so not read.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class Landing:
    """Trip files that land in ``folder`` under names that match ``pattern``.

    ``folder`` may be a glob; files that it matches itself have landed, too.
    """

    folder: str
    pattern: str = "*.parquet"


def stream_new_files(
    spark: SparkSession,
    landing: Landing,
    checkpoint_path: str,
    add: Callable[[DataFrame, str], None],
    files_per_batch: int,
) -> None:
    """Hand the raw trips of all files not seen before to ``add``, and stop.

    ``add(raw, folder)`` gets the trips of up to ``files_per_batch`` files and the
    batch's folder name.  After a stop the last batch may come again, with the
    same files and name.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        files = [row.path for row in batch.collect()]  # at most files_per_batch names
        if files:
            add(scan_trips(batch.sparkSession, files), f"batch={batch_id}")

    query = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("pathGlobFilter", landing.pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing.folder)
        .select("path")
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_new_files(
    spark: SparkSession,
    landing: Landing,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 16,
) -> None:
    """Append every not-yet-loaded landed file to the raw trip table.

    Processes all files present at its start, in micro-batches of
    ``files_per_batch`` files, and stops.  Already loaded files are skipped by
    the file source's checkpoint; a replayed batch overwrites its own folder.
    """

    def add(raw: DataFrame, batch: str) -> None:
        raw.write.mode("overwrite").parquet(f"{table_path}/{batch}")

    stream_new_files(spark, landing, checkpoint_path, add, files_per_batch)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw trip table written by :func:`ingest_new_files`, in raw columns."""
    return spark.read.parquet(table_path).select(*RAW_NAMES)


def keep_summary_current(
    spark: SparkSession,
    raw_path: str,
    checkpoint_path: str,
    summarise: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], None],
    trip_rules: TripRules = DEFAULT_RULES,
    files_per_batch: int = 1000,
) -> None:
    """Keep a summary of the cleaned trips current with the raw table that ingest fills.

    Run it after :func:`ingest_new_files` has ended, so that it only sees
    finished batches.  Rows are cleaned with the fact's rules and summed up by
    ``summarise`` in a stateful streaming aggregation.  No watermark is set: a
    late row from an earlier month still updates its own group, and state holds
    one row per group.  The zone joins of the fact are left out, because left
    joins to a lookup with unique ids neither drop nor repeat a trip.  Each
    trigger hands the complete summary to ``publish``, which replaces what it
    published before, so a replayed batch is harmless.
    """
    raw = (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(raw_path)
    )
    query = (
        summarise(clean_trips(with_motion(raw), trip_rules))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda summary, batch_id: publish(summary))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_daily_trend(spark: SparkSession, raw_path: str, table_path: str, checkpoint_path: str) -> None:
    """Keep a daily trend table current with the raw table; see :func:`keep_summary_current`."""

    def per_day(trips: DataFrame) -> DataFrame:
        return trips.groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            exact_avg("fare_amount").alias("avg_fare"),
        )

    def publish(daily: DataFrame) -> None:
        daily.write.mode("overwrite").parquet(table_path)

    keep_summary_current(spark, raw_path, checkpoint_path, per_day, publish)


def read_daily_trend(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed daily trend with its rounded report columns."""
    snap = spark.read.parquet(table_path)
    return snap.select(
        "pickup_date",
        F.col("trips").cast("long").alias("trips"),
        round_half_away("revenue", 0).alias("revenue"),
        round_half_away("avg_fare", 2).alias("avg_fare"),
    ).orderBy("pickup_date")
