"""Hand-built trips on both sides of every cleaning threshold, plus NULL cases.

The rows are made up for these tests.  They are written as a small data
folder in both physical layouts and run through the same query functions
as real data, so each test checks the whole path from scan to report.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.zones import InvalidZoneLookupError
from meterline.plans import jobs, reports
from meterline.sources.schemas import RAW_TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA
from meterline.sources.trips import MissingColumnError

T0 = dt.datetime(2023, 5, 10, 10, 0, 0)
FILE = "yellow_tripdata_2023-05.parquet"


def trip(tag, pickup=T0, seconds=600, dist=2.0, pu=10, do=20, pay=1, fare=10.0, tip=2.0,
         total=14.0, pax=1.0, dropoff=None):
    """One raw trip; ``tag`` is stored in tolls_amount to identify the row."""
    drop = dropoff if dropoff is not None else (
        None if pickup is None or seconds is None else pickup + dt.timedelta(seconds=seconds)
    )
    return (pickup, drop, pax, dist, pu, do, pay, fare, tip, float(tag), total, 0.0, FILE)


CASES = {
    # tag: (row, kept?)
    1: (trip(1, pickup=dt.datetime(2023, 12, 31, 23, 59, 59)), True),
    2: (trip(2, pickup=dt.datetime(2024, 1, 1, 0, 0, 0)), False),
    3: (trip(3, pickup=dt.datetime(2022, 12, 31, 23, 59, 59)), False),
    4: (trip(4, pickup=dt.datetime(2023, 1, 1, 0, 0, 0)), True),
    5: (trip(5, seconds=59, dist=0.5), False),
    6: (trip(6, seconds=60, dist=0.5), True),
    7: (trip(7, seconds=10800, dist=20.0), True),
    8: (trip(8, seconds=10801, dist=20.0), False),
    9: (trip(9, seconds=3600, dist=80.0), True),
    10: (trip(10, seconds=3600, dist=80.04), False),
    11: (trip(11, dist=0.0), False),
    12: (trip(12, dist=100.0), False),
    13: (trip(13, dist=99.99, seconds=7200), True),
    14: (trip(14, fare=0.0), False),
    15: (trip(15, total=0.0), False),
    16: (trip(16, fare=None), False),
    17: (trip(17, pax=None), True),
    18: (trip(18, pu=None, do=132), True),
    19: (trip(19, pu=None, do=5), True),
    20: (trip(20, pu=999, do=21), True),
    21: (trip(21, dist=0.5, pickup=T0.replace(microsecond=900000),
              dropoff=T0.replace(minute=1, microsecond=100000)), True),
    22: (trip(22, pickup=None, seconds=None), False),
    23: (trip(23, dropoff=T0), False),
    24: (trip(24, pu=264, do=265, pay=None), True),
    25: (trip(25, pay=5, fare=3.0, total=4.0), True),
}

ZONES = [
    (i, "Unknown" if i == 264 else ("N/A" if i == 265 else f"Borough{i % 3}"),
     f"Zone {i}", "Airports" if i in (132, 138) else "Core Zone")
    for i in range(1, 266)
]


def _write_folder(spark, folder, rows, zones=ZONES, v2_rows=()):
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(1).write.parquet(f"{folder}/trip_records.parquet")
    v2 = spark.createDataFrame(list(v2_rows), RAW_TRIP_SCHEMA).select(
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
        F.col("passenger_count").cast("long").alias("passenger_count"), "trip_distance",
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
        F.col("airport_fee").alias("Airport_fee"), "source_file",
        F.lit(1).cast("int").alias("VendorID"),
    )
    v2.coalesce(1).write.parquet(f"{folder}/trip_records_v2.parquet")
    spark.createDataFrame(zones, ZONE_LOOKUP_SCHEMA).coalesce(1).write.parquet(f"{folder}/taxi_zones.parquet")
    return folder


@pytest.fixture(scope="module")
def edge_dir(spark):
    from meterline.sources.storage import run_folder

    rows = [row for row, _ in CASES.values()]
    # Row 6 is repeated exactly and row 9 arrives again in the later layout.
    rows.append(CASES[6][0])
    return _write_folder(spark, run_folder(spark, "edges"), rows, v2_rows=[CASES[9][0]])


def _tags(df):
    return sorted(int(r[0]) for r in df.select("tolls_amount").collect())


def test_clean_trips_keeps_exactly_the_rows_inside_every_threshold(spark, edge_dir):
    expected = sorted([t for t, (_, keep) in CASES.items() if keep] + [6, 9])
    assert _tags(reports.clean_trips(spark, edge_dir)) == expected


def test_fractional_seconds_count_boundaries_crossed(spark, edge_dir):
    row = reports.with_motion(spark, edge_dir).where("tolls_amount = 21").first()
    assert row["dur_sec"] == 60 and row["duration_min"] == 1.0


def test_null_times_give_null_motion_and_zero_duration_gives_null_speed(spark, edge_dir):
    m = {int(r["tolls_amount"]): r for r in reports.with_motion(spark, edge_dir).collect()}
    assert m[22]["dur_sec"] is None and m[22]["mph"] is None
    assert m[23]["dur_sec"] == 0 and m[23]["mph"] is None


def test_airport_flag_is_three_valued(spark, edge_dir):
    flags = {int(r["tolls_amount"]): r["is_airport_trip"]
             for r in reports.with_airport_flag(spark, edge_dir).collect()}
    assert flags[18] is True
    assert flags[19] is None
    assert flags[20] is False


def test_payment_labels_and_unknown_codes(spark, edge_dir):
    labels = {int(r["tolls_amount"]): r["payment_label"]
              for r in reports.with_payment_label(spark, edge_dir).collect()}
    assert labels[1] == "Card" and labels[24] == "Other" and labels[25] == "Other"


def test_fact_keeps_repeats_and_unmatched_zones(spark, edge_dir):
    fact = reports.build_trips(spark, edge_dir)
    assert len(fact.columns) == 25
    rows = {int(r["tolls_amount"]): r for r in fact.collect()}
    assert rows[20]["pickup_zone"] is None and rows[20]["pickup_borough"] is None
    assert rows[24]["pickup_borough"] == "Unknown" and rows[24]["dropoff_borough"] == "N/A"
    assert fact.where("tolls_amount = 6").count() == 2
    assert fact.where("tolls_amount = 9").count() == 2
    unmatched = reports.unmatched_pickups(spark, edge_dir).first()[0]
    assert unmatched == 3  # rows 18, 19 (NULL id) and 20 (id 999)


def test_airport_report_splits_null_flag_into_second_city_row(spark, edge_dir):
    rows = reports.airport_vs_city(spark, edge_dir).collect()
    assert sorted(r["trip_type"] for r in rows) == ["Airport trip", "City trip", "City trip"]


def test_retention_counts_null_rule_results_as_removed(spark, edge_dir):
    r = reports.retention_report(spark, edge_dir).first()
    raw = len(CASES) + 2
    assert r["raw_rows"] == raw
    assert r["kept_rows"] + r["removed_rows"] == raw
    quarantined = jobs.quarantine_rejected_trips(spark, edge_dir)
    assert quarantined.count() == r["removed_rows"]
    failed = {int(q["tolls_amount"]): q["failed_rules"] for q in quarantined.collect()}
    assert failed[22] == ["F1", "F4", "F5"]
    assert failed[16] == ["F3"]


def test_rejections_per_rule_lists_all_rules(spark, edge_dir):
    rows = {r["rule"]: r for r in reports.rejections_per_rule(spark, edge_dir).collect()}
    assert sorted(rows) == ["F1", "F2", "F3", "F4", "F5"]
    assert rows["F3"]["failed_rows"] == 3 and rows["F3"]["only_rule_rows"] == 3


def test_empty_fact_still_gives_one_kpi_row(spark):
    from meterline.sources.storage import run_folder

    folder = _write_folder(spark, run_folder(spark, "empty"), [CASES[2][0]])
    kpi = reports.kpi_summary(spark, folder).collect()
    assert len(kpi) == 1 and kpi[0]["total_trips"] == 0 and kpi[0]["avg_fare"] is None
    profile = reports.sanity_profile(spark, folder).first()
    assert profile["first_day"] is None


def test_missing_column_fails_before_any_job(spark):
    from meterline.sources.storage import run_folder

    folder = run_folder(spark, "missing")
    spark.createDataFrame([CASES[1][0]], RAW_TRIP_SCHEMA).drop("fare_amount").write.parquet(
        f"{folder}/trip_records.parquet"
    )
    spark.createDataFrame([CASES[1][0]], RAW_TRIP_SCHEMA).write.parquet(f"{folder}/trip_records_v2.parquet")
    with pytest.raises(MissingColumnError, match="fare_amount"):
        reports.scan_trips(spark, folder)


def test_repeated_zone_id_rejects_the_model_and_writes_nothing(spark):
    from meterline.sources.storage import run_folder

    folder = _write_folder(spark, run_folder(spark, "dupzone"), [CASES[1][0]],
                           zones=ZONES + [(10, "Borough1", "Zone 10 again", "Core Zone")])
    check = reports.validate_zone_lookup(spark, folder).first()
    assert check["repeated_ids"] == 1 and check["passes"] is False
    with pytest.raises(InvalidZoneLookupError):
        jobs.build_trip_model(spark, folder)


def test_both_layouts_land_in_one_schema(spark, edge_dir):
    raw = reports.scan_trips(spark, edge_dir)
    types = dict(raw.dtypes)
    assert types["PULocationID"] == "bigint" and types["passenger_count"] == "double"
    assert "airport_fee" in raw.columns
    drift = {(r["source_table"], r["column"]): r for r in reports.schema_drift_report(spark, edge_dir).collect()}
    assert drift[("trip_records_v2", "airport_fee")]["stored_name"] == "Airport_fee"
    assert drift[("trip_records_v2", "PULocationID")]["needs_cast"] is True
    assert drift[("trip_records", "PULocationID")]["needs_cast"] is False


def test_monthly_files_without_source_column_get_their_file_name(spark):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from meterline.sources.storage import run_folder
    from meterline.sources.trips import scan_month_files

    folder = run_folder(spark, "monthly")
    os.makedirs(folder, exist_ok=True)
    id_type = {3: pa.int64(), 4: pa.int64(), 11: pa.int32()}
    for month, tag in ((3, 1), (4, 2), (11, 3)):
        row = trip(tag, pickup=dt.datetime(2023, month, 5, 9, 0, 0))
        names = [f.name for f in RAW_TRIP_SCHEMA.fields][:-1]
        types = [pa.timestamp("us"), pa.timestamp("us"), pa.float64(), pa.float64(),
                 id_type[month], id_type[month], pa.int64()] + [pa.float64()] * 5
        table = pa.table({n: pa.array([v], type=t) for n, v, t in zip(names, row[:-1], types)})
        pq.write_table(table, f"{folder}/yellow_tripdata_2023-{month:02d}.parquet")
    raw = scan_month_files(spark, folder, 2023, [3, 11])
    rows = sorted((int(r["tolls_amount"]), r["source_file"]) for r in raw.collect())
    assert rows == [(1, "yellow_tripdata_2023-03.parquet"), (3, "yellow_tripdata_2023-11.parquet")]
    assert dict(raw.dtypes)["PULocationID"] == "bigint"


def test_tip_correlation_is_null_when_tips_or_fares_do_not_vary(spark):
    from meterline.sources.storage import run_folder

    same_tip = [trip(40 + i, fare=10.0 + i, tip=2.0, total=15.0 + i) for i in range(4)]
    folder = _write_folder(spark, run_folder(spark, "flat-tips"), same_tip)
    r = reports.tip_fare_correlation(spark, folder).first()
    assert r["card_trips"] == 4 and r["corr"] is None
    assert r["slope"] == 0.0 and r["intercept"] == 2.0
    same_fare = [trip(50 + i, fare=10.0, tip=1.0 + i, total=15.0 + i) for i in range(4)]
    folder = _write_folder(spark, run_folder(spark, "flat-fares"), same_fare)
    r = reports.tip_fare_correlation(spark, folder).first()
    assert r["corr"] is None and r["slope"] is None and r["intercept"] is None


def test_rejected_value_ranges_agree_with_rule_counts(spark, edge_dir):
    per_rule = {r["rule"]: r["failed_rows"] for r in reports.rejections_per_rule(spark, edge_dir).collect()}
    ranges = {(r["rule"], r["tested_column"]): r
              for r in reports.rejected_value_ranges(spark, edge_dir).collect()}
    for (code, _), r in ranges.items():
        assert r["failed_rows"] == per_rule[code]
    # Row 16 has no fare; rows 14 and 15 have a zero fare or total.
    fare = ranges[("F3", "fare_amount")]
    assert fare["null_values"] == 1 and fare["min_value"] == 0.0 and fare["max_value"] == 10.0
    # Row 12 is the only distance at or above the limit; row 11 is zero.
    dist = ranges[("F2", "trip_distance")]
    assert dist["min_value"] == 0.0 and dist["max_value"] == 100.0
    # Row 3 is one second before the period; row 2 is on its end.
    period = ranges[("F1", "pickup_days_from_period_start")]
    assert period["min_value"] == pytest.approx(-1 / 86400)
    assert period["max_value"] == pytest.approx(365.0)


def test_tip_model_learns_that_longer_trips_tip_more(spark):
    """Made-up card trips whose tip is 10 % of the fare plus 2 % per mile."""
    from meterline.operators.tip_model import tip_rate_model
    from meterline.plans.tables import TripInputs
    from meterline.sources.storage import run_folder

    rows = [
        trip(i, pickup=T0 + dt.timedelta(minutes=37 * i), seconds=600 + i % 11, dist=1.0 + i % 7, fare=10.0, tip=1.0 + 0.2 * (1 + i % 7))
        for i in range(400)
    ]
    folder = _write_folder(spark, run_folder(spark, "tips"), rows)
    out = {r["term"]: r["value"] for r in tip_rate_model(TripInputs(spark, folder).trips()).collect()}
    assert out["trip_distance"] == pytest.approx(2.0, abs=1e-6)
    assert out["test_rmse"] < 0.01 * out["baseline_rmse"] and out["test_r2"] > 0.99
    assert out["train_rows"] + out["test_rows"] == 400 and 40 < out["test_rows"] < 130
