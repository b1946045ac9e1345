"""Landed files of several layouts: read as a folder, ingested and streamed as they arrive."""

from __future__ import annotations

import os
import shutil

import pytest

from meterline.operators import reports as rep
from meterline.operators.zones import InvalidZoneLookupError
from meterline.plans import jobs, reports, streams
from meterline.plans.tables import TRIP_TABLE_FILES, ZONE_TABLE_FILE, TripInputs
from meterline.sources.storage import run_folder
from meterline.sources.trips import scan_trips
from meterline.streaming import ingest
from tests.test_boundaries import ZONES, _write_folder, trip

MONTHLY = ("yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-11.parquet")


def _land(source: str, folder: str, which: int) -> None:
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(source, TRIP_TABLE_FILES[which]), os.path.join(folder, MONTHLY[which]))


def _same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.fixture(scope="module")
def parts_dir(spark, tiny_dir) -> str:
    """The smallest tables, each stored as a folder of part files."""
    folder = run_folder(spark, "parts")
    for name in (*TRIP_TABLE_FILES, ZONE_TABLE_FILE):
        spark.read.parquet(f"{tiny_dir}/{name}").repartition(3).write.parquet(f"{folder}/{name}")
    return folder


def test_a_folder_may_mix_layouts(spark, tiny_dir, scratch):
    for which in (0, 1):
        _land(tiny_dir, f"{scratch}/landed", which)
    expected = reports.scan_trips(spark, tiny_dir)
    assert _same(scan_trips(spark, f"{scratch}/landed"), expected)
    assert _same(scan_trips(spark, f"{scratch}/landed/*.parquet"), expected)


def test_files_are_ingested_once_as_layouts_land(spark, tiny_dir, scratch):
    """One layout lands first, the other later; a rerun in between adds nothing."""
    landing = ingest.Landing(f"{scratch}/landed")

    def refresh():
        ingest.ingest_new_files(spark, landing, f"{scratch}/raw", f"{scratch}/ingested")
        ingest.streaming_daily_trend(spark, f"{scratch}/raw", f"{scratch}/daily", f"{scratch}/summed")
        return ingest.read_ingested(spark, f"{scratch}/raw"), ingest.read_daily_trend(spark, f"{scratch}/daily")

    first = spark.read.parquet(f"{tiny_dir}/{TRIP_TABLE_FILES[0]}").count()
    _land(tiny_dir, f"{scratch}/landed", 0)
    assert refresh()[0].count() == first
    assert refresh()[0].count() == first
    _land(tiny_dir, f"{scratch}/landed", 1)
    raw, daily = refresh()
    inputs = TripInputs(spark, tiny_dir)
    assert _same(raw, inputs.raw())
    assert daily.collect() == rep.daily_trend(inputs.trips()).select(*daily.columns).collect()


def test_tables_in_part_files_are_ingested_whole(spark, parts_dir, scratch):
    """A rerun adds nothing, and a summary file beside the parts is no part."""
    tables = f"{scratch}/tables"
    shutil.copytree(parts_dir, tables)
    shutil.copy(f"{tables}/{ZONE_TABLE_FILE}/_SUCCESS", f"{tables}/{TRIP_TABLE_FILES[0]}/_metadata")
    for _ in range(2):
        ingest.ingest_new_files(spark, streams.landed_trips(tables), f"{scratch}/raw", f"{scratch}/ingested", 4)
        assert _same(ingest.read_ingested(spark, f"{scratch}/raw"), reports.scan_trips(spark, parts_dir))
    assert _same(streams.ingest_new_files(spark, parts_dir), reports.scan_trips(spark, parts_dir))


def test_a_refresh_reads_tables_in_part_files(spark, tiny_dir, parts_dir):
    assert streams.refresh_after_new_month(spark, parts_dir).collect() == jobs.publish_reports_job(spark, tiny_dir).collect()


def test_the_daily_stream_reads_tables_in_part_files(spark, tiny_dir, parts_dir):
    assert streams.streaming_daily_trend(spark, parts_dir).collect() == reports.daily_trend(spark, tiny_dir).collect()


def test_the_daily_stream_rejects_a_lookup_with_repeated_ids(spark, scratch):
    folder = _write_folder(spark, f"{scratch}/tables", [trip(1)], zones=[*ZONES, ZONES[0]])
    with pytest.raises(InvalidZoneLookupError):
        streams.streaming_daily_trend(spark, folder)
