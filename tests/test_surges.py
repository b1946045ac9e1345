"""Demand alerts as trips arrive, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from meterline.plans import streams
from meterline.sources.schemas import RAW_TRIP_SCHEMA
from meterline.streaming import surges
from tests.test_boundaries import _write_folder, trip

HOUR = dt.datetime(2023, 2, 14, 9)


def test_late_trips_raise_one_alert_and_withdraw_another(spark, scratch):
    raw, alerts = f"{scratch}/raw", f"{scratch}/alerts"

    def arrive(batch: int, hours: list[dt.datetime]) -> list[tuple]:
        rows = [trip(i, pickup=hour + dt.timedelta(minutes=i)) for i, hour in enumerate(hours)]
        rows.append(trip(99, pickup=hours[0], pu=None))
        spark.createDataFrame(rows, RAW_TRIP_SCHEMA).write.parquet(f"{raw}/batch={batch}")
        surges.keep_alerts_current(spark, raw, alerts, f"{scratch}/counted")
        return [tuple(r)[1:] for r in spark.read.parquet(alerts).collect()]

    assert arrive(0, [HOUR] * 5) == [(HOUR, 5, 0.0)]
    earlier = HOUR - dt.timedelta(days=14)
    assert arrive(1, [earlier] * 10) == [(earlier, 10, 0.0)]
    assert sorted(arrive(2, [HOUR])) == [(earlier, 10, 0.0), (HOUR, 6, 2.5)]


def test_trips_of_all_part_files_count(spark, scratch):
    """Each table is a folder of part files; only both together raise the alert."""
    trips = [trip(i, pickup=HOUR) for i in range(6)]
    folder = _write_folder(spark, f"{scratch}/tables", trips[:3], v2_rows=trips[3:])
    assert [tuple(r) for r in streams.surge_alerts(spark, folder).collect()] == [(10, HOUR, 6, 0.0)]
