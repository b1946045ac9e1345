"""Quotes against the fares of the rides they were made for."""

from __future__ import annotations

import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from meterline.operators.quotes import upfront_fare_quotes
from meterline.plans.tables import TripInputs


def test_quotes_beat_route_medians_and_know_nothing_of_the_ride(spark, small_dir):
    trips = TripInputs(spark, small_dir).trips().select("pickup_ts", "pickup_location_id", "dropoff_location_id", "fare_amount")
    quoted = F.col("pickup_ts") >= "2023-12-01"
    found = [tuple(r) for r in upfront_fare_quotes(trips).collect()]
    blind = upfront_fare_quotes(trips.withColumn("fare_amount", F.when(~quoted, F.col("fare_amount"))))
    assert sorted(map(repr, (r[:3] + r[4:] for r in found))) == sorted(repr(tuple(r)[:3] + tuple(r)[4:]) for r in blind.collect())
    assert min(r[4] for r in found) > 0

    earlier = defaultdict(list)
    for _, pickup, dropoff, fare in trips.where(~quoted).collect():
        earlier[pickup, dropoff].append(fare)
    overall = statistics.median(fare for fares in earlier.values() for fare in fares)
    medians = {route: statistics.median(fares) for route, fares in earlier.items()}
    ours = sum(abs(fare - quote) for *_, fare, quote in found)
    assert ours < 0.95 * sum(abs(fare - medians.get((pickup, dropoff), overall)) for _, pickup, dropoff, fare, _ in found)
