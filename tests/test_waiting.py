"""Waits for the next fare against a queue kept cab by cab, on rows made up for the test and on small tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from meterline.operators import waiting
from meterline.operators.waiting import cab_wait_times
from meterline.plans.tables import TripInputs
from meterline.sources.storage import stored

TRIPS = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_location_id long, dropoff_location_id long"
PATIENCE = dt.timedelta(minutes=30)


def queued(trips: list[tuple]) -> dict:
    """Cabs freed, cabs taken and mean wait per zone and hour, from one queue per zone."""
    events = [(end, 0, zone) for _, end, _, zone in trips] + [(start, 1, zone) for start, _, zone, _ in trips]
    free, waits = defaultdict(deque), defaultdict(list)
    freed = defaultdict(int)
    for at, wanted, zone in sorted(e for e in events if e[2] is not None):
        if not wanted:
            free[zone].append(at)
            freed[zone, at.hour] += 1
            continue
        while free[zone] and at - free[zone][0] > PATIENCE:
            free[zone].popleft()
        if free[zone]:
            since = free[zone].popleft()
            waits[zone, since.hour].append((at - since) / dt.timedelta(minutes=1))
    return {key: (n, len(waits[key]), sum(waits[key]) / len(waits[key]) if waits[key] else None) for key, n in freed.items()}


def assert_as_queued(trips) -> None:
    rows = [tuple(r) for r in trips.select("pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id").collect()]
    found = {(r[0], r[1]): tuple(r)[2:] for r in cab_wait_times(trips).collect()}
    expected = queued(rows)
    assert found.keys() == expected.keys()
    for key, (freed, taken, wait) in expected.items():
        assert found[key] == (freed, taken, wait if wait is None else pytest.approx(wait))


def made_up_trips(spark, gap: int):
    rng = random.Random(gap)
    start, trips = dt.datetime(2023, 3, 1, 20), []
    for _ in range(1500):
        start += dt.timedelta(minutes=rng.choice([0, 0, 1, gap]))
        end = start + dt.timedelta(minutes=rng.choice([1, 5, 30, 45]), microseconds=rng.choice([0, 0, 1]))
        trips.append((start, end, rng.choice([1, 1, 1, 2, None]), rng.choice([1, 1, 2, 2, 3, None])))
    return spark.createDataFrame(trips, TRIPS)


@pytest.mark.parametrize("gap", [2, 12, 40])
def test_busy_and_quiet_zones_with_ties_and_missing_ids(spark, gap):
    assert_as_queued(made_up_trips(spark, gap))


def test_steps_go_on_from_batch_to_batch(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        assert_as_queued(made_up_trips(spark, 2))
    finally:
        spark.conf.set(size, before)


def test_trips_are_scanned_once(spark, scratch, monkeypatch):
    plans = []

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    def noted(df, name):
        plans.append(plan(df))
        return stored(df, name)

    made_up_trips(spark, 12).write.parquet(scratch)
    monkeypatch.setattr(waiting, "stored", noted)
    plans.append(plan(cab_wait_times(spark.read.parquet(scratch))))
    assert sum(p.count("FileScan parquet [pickup_ts") for p in plans) == 1


def test_missing_times_neither_free_nor_need_a_cab(spark):
    noon = dt.datetime(2023, 3, 1, 12)
    minute = dt.timedelta(minutes=1)
    trips = [(noon, noon + minute, None, 5), (None, None, 5, 5), (None, noon, 5, None), (noon + 3 * minute, None, 5, 5)]
    assert [tuple(r) for r in cab_wait_times(spark.createDataFrame(trips, TRIPS)).collect()] == [(5, 12, 1, 1, 2.0)]


def test_the_last_instant_counts_and_no_trips_give_no_rows(spark):
    noon = dt.datetime(2023, 3, 1, 12)
    end = noon + dt.timedelta(minutes=10)
    late = [end + PATIENCE, end + PATIENCE + dt.timedelta(microseconds=1)]
    for pickup, taken in zip(late, (1, 0)):
        trips = spark.createDataFrame([(noon, end, None, 5), (pickup, pickup + PATIENCE, 5, None)], TRIPS)
        assert [tuple(r)[:4] for r in cab_wait_times(trips).collect()] == [(5, 12, 1, taken)]
    assert cab_wait_times(spark.createDataFrame([], TRIPS)).isEmpty()


def test_a_years_trips(spark, small_dir):
    assert_as_queued(TripInputs(spark, small_dir).trips())
