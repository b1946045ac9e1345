"""Travel times, shared rides, drift and bills on rows that the tests build or against brute force."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from meterline.operators import reference_sql as sql
from meterline.operators.drift import monthly_file_drift
from meterline.operators.pooling import shared_ride_potential
from meterline.operators.routes import zone_travel_times
from meterline.plans import reports
from meterline.plans.tables import TripInputs
from meterline.sources.schemas import DERIVED_TRIP_COLUMNS, RAW_TRIP_SCHEMA, TRIP_FACT_SCHEMA
from tests.oracle import compare


def test_travel_times_match_all_pairs_shortest_paths(spark):
    minutes = {(1, 2): 10.0, (2, 3): 5.5, (3, 4): 4.0, (4, 5): 3.0, (5, 6): 2.0, (1, 3): 30.0, (6, 1): 50.0, (7, 8): 1.0}
    rows = [(a, b, m + d) for (a, b), m in minutes.items() for d in (-1.0, 0.0, 0.0, 0.5)]
    rows += [(1, 6, 1.0), (1, 1, 2.0), (1, 99, 2.0), (None, 2, 2.0)] + [(9, 1, 3.0)] * 8  # too few, or no such pair
    trips = spark.createDataFrame(rows, "pickup_location_id long, dropoff_location_id long, duration_min double")
    zones = spark.createDataFrame([(i, "N/A" if i == 9 else "Zone") for i in range(1, 10)], "LocationID long, service_zone string")
    found = {(r.from_id, r.to_id): r for r in zone_travel_times(trips, zones, least_trips=4).collect()}
    times = {p: statistics.median([r[2] for r in rows if r[:2] == p]) for p in minutes}
    best = dict(times)
    for k in range(1, 9):
        for i in range(1, 9):
            for j in range(1, 9):
                if i != j and (i, k) in best and (k, j) in best:
                    best[i, j] = min(best.get((i, j), 1e9), best[i, k] + best[k, j])
    assert {p: r.minutes for p, r in found.items()} == pytest.approx(best)
    assert {p: r.direct_minutes for p, r in found.items() if r.direct_minutes} == times
    assert (found[1, 6].trips, found[1, 5].trips, found[1, 2].trips) == (1, 0, 4)


def test_shared_rides_run_on_over_hours_and_skip_copies(spark):
    start = dt.datetime(2023, 5, 1, 23, 50)
    minutes = [0, 4, 9, 14, 19, 30, 35.1, 100, 100, 160, 165]  # runs of 5, 1, 1, 2 and 2 trips
    rows = [(1, 2, start + dt.timedelta(minutes=m), i) for i, m in enumerate(minutes)]
    rows += [rows[5], rows[5], (1, 3, start, 0), (1, None, start, 0), (None, 2, start, 0)]
    schema = "pickup_location_id long, dropoff_location_id long, pickup_ts timestamp_ntz, fare int"
    found = shared_ride_potential(spark.createDataFrame(rows, schema)).collect()
    assert [(r.pickup_location_id, r.trips, r.shared_pairs) for r in found] == [(1, 12, 4)]


def test_shared_rides_skip_copies_with_either_zero_and_trips_without_a_start(spark):
    start = dt.datetime(2023, 5, 1, 12)
    nan = float("nan")
    rows = [(1, 2, start, tip) for tip in (0.0, -0.0, None, None, nan, nan)] + [(1, 2, None, 0.0), (3, 2, None, 0.0)]
    schema = "pickup_location_id long, dropoff_location_id long, pickup_ts timestamp_ntz, tip_amount double"
    found = shared_ride_potential(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r)[:3] for r in found] == [(1, 3, 1)]


def test_shared_rides_scan_trips_once_and_hold_no_derived_column(spark, scratch):
    spark.createDataFrame([], TRIP_FACT_SCHEMA).write.parquet(scratch)
    plan = shared_ride_potential(spark.read.parquet(scratch))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert not [c for c in DERIVED_TRIP_COLUMNS if f"{c}#" in plan]


def test_derived_columns_follow_from_the_others(spark, small_dir):
    trips = TripInputs(spark, small_dir).trips()
    assert trips.drop(*DERIVED_TRIP_COLUMNS).distinct().count() == trips.distinct().count()


def test_drift_of_equal_separate_and_missing_values(spark):
    def row(file, distance, fare):
        values = dict.fromkeys(RAW_TRIP_SCHEMA.names) | {"source_file": file, "trip_distance": distance, "fare_amount": fare}
        return tuple(values.values())

    nan = float("nan")
    rows = [row("a", d, f) for d, f in ((0.0, 1.0), (1.5, 2.0), (nan, 1e300))]
    rows += [row("b", d, f) for d, f in ((-0.0, nan), (1.5, nan), (nan, None)) for _ in range(2)]
    found = {r.column_name: r for r in monthly_file_drift(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()}
    assert found["trip_distance"].drift == 0 and found["fare_amount"].drift == 1
    assert found["fare_amount"].null_pct == pytest.approx(100 / 3) and found["tip_amount"].drift is None


@pytest.mark.parametrize("name", ["fare_by_vendor_and_rate", "net_revenue_after_refunds", "legal_charge_audit"])
def test_bills_with_planted_refunds_and_odd_rates(spark, small_dir, tmp_path, name):
    """Made-up refunds: a third of the trips is paid back, some of them twice."""
    for table in ("trip_records", "trip_records_v2", "taxi_zones", "charge_rates"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        if table.startswith("trip"):
            back = rows.where("crc32(cast(total_amount AS string)) % 3 = 0").selectExpr(
                *[c if c != "total_amount" else "-total_amount AS total_amount" for c in rows.columns]
            )
            rows = rows.union(back).union(back.where("trip_distance > 3")).union(rows.where("trip_distance > 5"))
        rows.coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = tmp_path / "flat"
    folder.mkdir()
    for table in ("trip_records", "trip_records_v2", "taxi_zones", "charge_rates"):
        part = next((tmp_path / f"{table}.parquet").glob("part-*"))
        (folder / f"{table}.parquet").symlink_to(part)
    problems = compare(getattr(reports, name)(spark, str(folder)), str(folder), getattr(sql, f"{name.upper()}_SQL"))
    assert not problems, "\n".join(problems)
