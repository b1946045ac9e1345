"""Positioning views, medians, audits and arrivals on small rows with edge cases, made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import statistics

import pytest
from pyspark.sql import functions as F

from meterline.operators import positioning
from meterline.operators.audits import with_bill_gap
from meterline.operators.routes import exact_medians
from meterline.plans import jobs, reports
from meterline.plans.tables import TRIP_TABLE_FILES, TripInputs
from meterline.sources import storage
from meterline.streaming import arrivals
from meterline.streaming.ingest import Landing
from tests.test_ingest import _same

TIMES = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"


def at(day: int, hour: int, minute: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2023, 12, day, hour, minute, 0, micros)


def test_peaks_across_midnight_and_at_equal_instants(spark):
    trips = [
        (at(29, 23), at(30, 1)),  # carried over midnight twice
        (at(29, 23, 30), at(30, 0, 30)),
        (at(30, 1), at(30, 2)),  # starts as another ends
        (at(31, 10), at(31, 10, 30, 1)),
        (at(31, 10, 30), at(31, 11)),  # overlaps by a microsecond
        (at(31, 23, 30), dt.datetime(2024, 1, 1, 0, 30)),
    ]
    found = positioning.peak_cabs_in_use(spark.createDataFrame(trips, TIMES), dt.date(2023, 12, 28), dt.date(2023, 12, 31))
    rows = [tuple(r)[1:] for r in found.collect()]
    assert [r[:2] for r in rows] == [(0, None), (2, at(29, 23, 30)), (2, at(30, 0)), (2, at(31, 10, 30))]
    assert [r[2] for r in rows] == pytest.approx([0, 1.5, 2.5, 1.5 + 1e-6 / 3600])


def test_medians_are_exact_for_busy_groups_ties_and_nulls(spark):
    rng = random.Random(8)
    groups = {g: [round(rng.choice([rng.uniform(-3, 40), 7.25]), 2) for _ in range(rng.randint(1, 60))] for g in range(50)}
    groups[99] = [round(rng.uniform(7, 9), 3) for _ in range(5001)]
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [(100, None)]
    found = exact_medians(spark.createDataFrame(rows, "g int, v double"), ("g",), "v").collect()
    assert {r.g: (r.n, r.median) for r in found} == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_the_forecast_ignores_its_own_week_and_beats_the_week_before(spark, small_dir):
    inputs = TripInputs(spark, small_dir)
    trips, zones = inputs.trips(), inputs.dim_zone()
    key = ["LocationID", "pickup_date", "pickup_hour"]
    found = positioning.demand_forecast(trips, zones)
    without = positioning.demand_forecast(trips.where("pickup_date < '2023-12-25'"), zones)
    assert _same(found.select(*key, "forecast_trips"), without.select(*key, "forecast_trips"))
    assert found.count() == found.select(*key).distinct().count() == 265 * 7 * 24
    before = trips.where("pickup_date between '2023-12-18' and '2023-12-24'").groupBy(
        F.col("pickup_location_id").alias("LocationID"), F.date_add("pickup_date", 7).alias("pickup_date"), "pickup_hour"
    ).count()
    error = found.join(before, key, "left").agg(
        F.sum((F.col("forecast_trips") - F.col("actual_trips")) ** 2).alias("ours"),
        F.sum((F.coalesce("count", F.lit(0)) - F.col("actual_trips")) ** 2).alias("week_before"),
        F.min("forecast_trips").alias("least"),
    ).first()
    assert error.ours < 0.8 * error.week_before and error.least >= 0


def test_drivers_add_up_in_every_slot(spark, tiny_dir):
    slots = reports.driver_allocation(spark, tiny_dir).groupBy("pickup_dow_num", "pickup_hour").agg(F.sum("drivers").alias("n"))
    assert {r.n for r in slots.collect()} == {1000}


def test_surplus_copies_are_kept_apart_and_a_second_run_finds_none(spark, tiny_dir, scratch):
    raw = TripInputs(spark, tiny_dir).raw()
    late = raw.limit(20).withColumn("source_file", F.lit("z.parquet"))
    zero = raw.limit(1).withColumn("tolls_amount", F.lit(0.0))
    doubled = raw.unionByName(late).unionByName(late).unionByName(zero).unionByName(zero.withColumn("tolls_amount", F.lit(-0.0)))
    rides = jobs.store_distinct_rides(doubled, f"{scratch}/first")
    surplus = spark.read.parquet(f"{scratch}/first/surplus").agg(F.sum("surplus")).first()[0]
    assert rides.agg(F.sum("copies")).first()[0] == doubled.count() == rides.count() + surplus
    again = jobs.store_distinct_rides(rides.drop("copies"), f"{scratch}/second")
    assert again.count() == rides.count() and spark.read.parquet(f"{scratch}/second/surplus").isEmpty()


def test_bills_are_compared_in_whole_cents(spark, scratch):
    parts = "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, congestion_surcharge double, airport_fee double"
    bills = [("a", 1, 0.3, 0.1, 0.2, *[0.0] * 6), ("a", 1, 1.0, 0.5, *[0.0] * 7), ("a", 1, -1.0, -0.5, *[0.0] * 7), ("a", 1, 1.0, None, *[0.0] * 7)]
    df = spark.createDataFrame(bills, f"source_file string, VendorID long, total_amount double, {parts}")
    assert [r.gap_cents for r in with_bill_gap(df).collect()] == [0, 50, -50, None]
    assert [tuple(r)[2:] for r in jobs.reconcile_charges(df, f"{scratch}/review").collect()] == [(4, 1, 1, 1, 1, 0)]
    assert spark.read.parquet(f"{scratch}/review").count() == 2


def test_fresh_reports_agree_and_a_damaged_one_does_not(spark, tiny_dir, scratch):
    inputs = TripInputs(spark, tiny_dir)
    jobs.build_model(spark, inputs.raw(), inputs.lookup(), f"{scratch}/model")
    jobs.publish_reports(spark, f"{scratch}/model", f"{scratch}/reports")
    assert {r.agrees for r in jobs.reconcile_reports(spark, f"{scratch}/model", f"{scratch}/reports").collect()} == {True}
    trend = storage.read_csv_report(spark, f"{scratch}/reports/daily_trend", jobs.REPORT_SCHEMAS["daily_trend"])
    storage.export_csv(spark.createDataFrame(trend.collect()[1:], trend.schema), f"{scratch}/reports/daily_trend")
    found = {r.report: r.agrees for r in jobs.reconcile_reports(spark, f"{scratch}/model", f"{scratch}/reports").collect()}
    assert [name for name, agrees in found.items() if not agrees] == ["daily_trend"]


def test_a_stop_while_a_file_is_taken_in_loses_and_doubles_nothing(spark, tiny_dir, scratch, monkeypatch):
    inputs, landing = TripInputs(spark, tiny_dir), Landing(f"{scratch}/landed")
    os.makedirs(landing.folder)

    def land(which: int) -> None:
        shutil.copy(os.path.join(tiny_dir, TRIP_TABLE_FILES[which]), landing.folder)

    def take_in() -> None:
        arrivals.take_in_arrivals(spark, landing, inputs.dim_zone(), scratch)

    land(0)
    take_in()
    land(1)
    with monkeypatch.context() as broken:
        broken.setattr(arrivals, "SUMMARY_FILES", 0)  # fails after the trips of the batch are written
        with pytest.raises(Exception):
            take_in()
    take_in()
    take_in()
    assert _same(arrivals.read_arrived_trips(spark, scratch), inputs.trips())
    assert _same(arrivals.read_arrived_raw(spark, scratch), inputs.raw())
    last = arrivals.arrival_report(spark, scratch).collect()[-1]
    assert (last.raw_rows, last.trip_rows) == (inputs.raw().count(), inputs.trips().count())
