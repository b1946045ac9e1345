"""Checks for queries whose result is not fixed by SQL alone.

Approximate quantiles are checked against a brute-force rank count, the tip
model against held-out data, the stores and exports by reading their files.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import SparkRuntimeException

from meterline.operators import reports as rep
from meterline.operators.tip_model import tip_rate_model
from meterline.plans import jobs, reports
from meterline.plans.tables import TripInputs
from meterline.sources import storage
from meterline.operators import reference_sql as sql
from tests.oracle import compare, duckdb_rows
from tests.test_reference_sql import CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_lie_within_one_percent_of_rank(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = {r["pickup_borough"]: r for r in reports.fare_quantiles_by_borough(spark, data_dir).collect()}
    _, fares = duckdb_rows(data_dir, f"WITH {sql._CTES} SELECT pickup_borough, fare_amount FROM fact")
    by_group: dict = {}
    for b, f in fares:
        by_group.setdefault(b, []).append(f)
    assert set(got) == set(by_group)
    for b, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[b]["trips"] == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = got[b][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v (ranks lo+1..hi) lies within 1 % of q * n.
            assert lo + 1 - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (b, name, v, lo, hi, n)


def test_sample_trips_are_rows_of_the_fact(spark, small_dir):
    fact = reports.build_trips(spark, small_dir).select(*rep.SAMPLE_COLUMNS)
    sample = reports.sample_trips(spark, small_dir)
    rows = sample.collect()
    assert len(rows) == 5
    assert sample.exceptAll(fact).count() == 0


def test_top_routes_are_the_busiest_pairs(spark, small_dir):
    problems = compare(reports.top_routes(spark, small_dir), small_dir, sql.TOP_ROUTES_SQL, 0)
    assert not problems, problems


def test_tip_model_does_no_harm_where_tips_follow_no_pattern(spark, small_dir):
    out = {r["term"]: r for r in tip_rate_model(TripInputs(spark, small_dir).trips()).collect()}
    assert out["test_rows"]["value"] > 0 and out["train_rows"]["value"] > out["test_rows"]["value"]
    assert out["test_rmse"]["value"] <= out["baseline_rmse"]["value"] * 1.001
    assert "trip_distance" in out and "airport" in out


def test_export_writes_one_csv_file_with_plain_digits(spark, small_dir, scratch):
    report = rep.kpi_summary(TripInputs(spark, small_dir).trips())
    path = f"{scratch}/kpi_summary"
    storage.export_csv(report, path)
    storage.export_csv(report, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].startswith("total_trips,total_revenue")
    assert len(lines) == 2 and "E" not in lines[1]
    back = storage.read_csv_report(spark, path, jobs.REPORT_SCHEMAS["kpi_summary"]).first()
    assert back == report.first()


def test_store_trips_partitions_by_pickup_month_and_replaces(spark, small_dir, scratch):
    path = f"{scratch}/trips"
    trips = TripInputs(spark, small_dir).trips()
    storage.store_trips(trips, path)
    storage.store_trips(trips, path)
    parts = sorted(os.path.basename(p) for p in glob.glob(f"{path}/pickup_ym=*"))
    assert "pickup_ym=2023-01" in parts and "pickup_ym=2023-12" in parts
    assert storage.read_trips(spark, path).count() == trips.count()


def test_replace_month_partition_leaves_other_months_untouched(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    inputs = TripInputs(spark, small_dir)
    path = f"{scratch}/trips"
    storage.store_trips(inputs.trips(), path)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/pickup_ym=2023-0*/*.parquet")}
    nov = inputs.trips().where(F.date_format("pickup_ts", "yyyy-MM") == "2023-11")
    storage.replace_month_partition(nov, path, "2023-11")
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/pickup_ym=2023-0*/*.parquet")}
    assert before == after
    assert storage.read_trips(spark, path).count() == inputs.trips().count()
    with pytest.raises(SparkRuntimeException, match="a row outside 2023-11"):
        storage.replace_month_partition(inputs.trips(), path, "2023-11")
    assert storage.read_trips(spark, path).count() == inputs.trips().count()  # the rejected rows replaced nothing


def test_query_stored_tables_runs_caller_sql(spark, small_dir):
    df = jobs.query_stored_tables(spark, small_dir, "SELECT COUNT(*) AS n FROM trips")
    assert df.first()["n"] == reports.build_trips(spark, small_dir).count()


_WRITING = {
    "quarantine_rejected_trips", "zone_lookup_dimension", "build_trip_model", "store_trips",
    "replace_month_partition", "export_report_csv", "publish_reports", "query_stored_tables",
    "ingest_new_files", "streaming_daily_trend", "refresh_after_new_month",
}


@pytest.mark.parametrize("name", sorted(set(CASES) - _WRITING))
def test_odd_tables_match_reference_sql(spark, name):
    """Tables with NULLs, repeated rows and repeated keys, against the same SQL."""
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    query, reference, ordered = CASES[name]
    problems = compare(query(spark, odd), odd, reference, ordered)
    assert not problems, problems


# Tested value of each rule, as plain SQL over the motion columns.
_TESTED_VALUES = (
    ("F1", "pickup_days_from_period_start",
     "date_diff('second', TIMESTAMP '2023-01-01 00:00:00', date_trunc('second', tpep_pickup_datetime))"
     " / 86400.0"),
    ("F2", "trip_distance", "trip_distance"),
    ("F3", "fare_amount", "fare_amount"),
    ("F3", "total_amount", "total_amount"),
    ("F4", "duration_min", "duration_min"),
    ("F5", "mph", "mph"),
)


def _rejected_values_by_brute_force(data_dir):
    rules = {code: rule for code, _, rule in sql._RULE_ROWS}
    out = {}
    for code, column, value in _TESTED_VALUES:
        _, rows = duckdb_rows(
            data_dir, f"WITH {sql._CTES} SELECT {value} FROM motion WHERE NOT {rules[code]}"
        )
        out[(code, column)] = [r[0] for r in rows]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_value_ranges_match_brute_force(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = {(r["rule"], r["tested_column"]): r
           for r in reports.rejected_value_ranges(spark, data_dir).collect()}
    expected = _rejected_values_by_brute_force(data_dir)
    assert set(got) == set(expected)
    for key, values in expected.items():
        r = got[key]
        present = sorted(v for v in values if v is not None)
        assert r["failed_rows"] == len(values), key
        assert r["null_values"] == len(values) - len(present), key
        if not present:
            assert r["min_value"] is None and r["median"] is None and r["max_value"] is None
            continue
        assert r["min_value"] == pytest.approx(present[0], abs=1e-9), key
        assert r["max_value"] == pytest.approx(present[-1], abs=1e-9), key
        n = len(present)
        for name, q in (("p05", 0.05), ("median", 0.5), ("p95", 0.95)):
            v = r[name]
            lo = sum(1 for x in present if x < v - 1e-9)
            hi = sum(1 for x in present if x <= v + 1e-9)
            # Some rank of v lies within 1 / 10000 of q * n (plus one for rounding).
            assert lo - 0.0001 * n - 1 <= q * n <= hi + 0.0001 * n + 1, (key, name, v, lo, hi, n)


def test_concurrent_publishing_writes_the_same_files_as_one_at_a_time(spark, small_dir, scratch):
    inputs = TripInputs(spark, small_dir)
    jobs.build_model(spark, inputs.raw(), inputs.lookup(), f"{scratch}/model")
    one = jobs.publish_reports(spark, f"{scratch}/model", f"{scratch}/one", parallel_reports=1)
    many = jobs.publish_reports(spark, f"{scratch}/model", f"{scratch}/many", parallel_reports=8)
    assert one.collect() == many.collect()
    for name in rep.DASHBOARD_REPORTS:
        texts = []
        for folder in ("one", "many"):
            (csv_file,) = glob.glob(os.path.join(scratch, folder, name, "*.csv"))
            texts.append(open(csv_file).read())
        assert texts[0] == texts[1], name
