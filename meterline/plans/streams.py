"""Incremental queries over a data folder: ingest, streaming trend, scheduled refresh.

The trip tables of a data folder are treated as landed files.  Each function
runs its stream until all of them are processed and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.zones import require_valid_lookup
from meterline.plans.jobs import build_model, publish_reports
from meterline.plans.tables import TRIP_TABLE_FILES, TripInputs
from meterline.sources import storage
from meterline.streaming import ingest, surges


def landed_trips(data_dir: str) -> ingest.Landing:
    """The trip tables of a data folder as landed files.

    A table is one file or a folder of part files.  As in any table that Spark
    reads, names that begin with an underscore hold no rows.
    """
    return ingest.Landing(f"{data_dir.rstrip('/')}/{{{','.join(TRIP_TABLE_FILES)}}}", "[!_]*")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed trip files and return the raw table."""
    root = storage.run_folder(spark, "ingest")
    ingest.ingest_new_files(spark, landed_trips(data_dir), f"{root}/raw", f"{root}/checkpoint")
    return ingest.read_ingested(spark, f"{root}/raw")


def streaming_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files, stream them into a daily trend, and return the trend.

    A zone lookup with repeated or NULL ids is rejected, as it is for the trip fact.
    """
    require_valid_lookup(TripInputs(spark, data_dir).lookup())
    root = storage.run_folder(spark, "daily-stream")
    ingest.ingest_new_files(spark, landed_trips(data_dir), f"{root}/raw", f"{root}/ingested")
    ingest.streaming_daily_trend(spark, f"{root}/raw", f"{root}/daily", f"{root}/summed")
    return ingest.read_daily_trend(spark, f"{root}/daily")


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files, stream them into alerts for unusual demand, and return the alerts."""
    require_valid_lookup(TripInputs(spark, data_dir).lookup())
    root = storage.run_folder(spark, "surges")
    ingest.ingest_new_files(spark, landed_trips(data_dir), f"{root}/raw", f"{root}/ingested")
    surges.keep_alerts_current(spark, f"{root}/raw", f"{root}/alerts", f"{root}/counted")
    return spark.read.parquet(f"{root}/alerts")


def refresh(spark: SparkSession, landing: ingest.Landing, lookup: DataFrame, root: str) -> DataFrame:
    """One scheduled refresh: ingest new files, rebuild the model, republish.

    Everything lives under ``root``; running it again with no new files
    reproduces the same model and reports.
    """
    ingest.ingest_new_files(spark, landing, f"{root}/raw", f"{root}/checkpoint")
    raw = ingest.read_ingested(spark, f"{root}/raw")
    build_model(spark, raw, lookup, f"{root}/model")
    return publish_reports(spark, f"{root}/model", f"{root}/reports")


def refresh_after_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh over the landed files; return the report list."""
    root = storage.run_folder(spark, "refresh")
    return refresh(spark, landed_trips(data_dir), TripInputs(spark, data_dir).lookup(), root)
