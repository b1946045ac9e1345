"""The physical plans the queries should get: pushdown, broadcast, no Python."""

from __future__ import annotations

import contextlib
import io
import re

from meterline.plans import reports


def _plan(df) -> str:
    """The formatted physical plan, which prints pushed filters in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_build_broadcasts_zones_and_does_not_shuffle(spark, small_dir):
    plan = _plan(reports.build_trips(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_rules_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(reports.build_trips(spark, small_dir))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(trip_distance,100.0)" in plan


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(reports.demand_by_hour_dow(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        if "trip_records" in line:
            assert "tip_amount" not in line.split("ReadSchema")[1]


def test_report_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.by_borough(spark, small_dir))
    assert "partial_" in plan


def test_airport_fee_audit_filters_pickups_in_the_scan(spark, small_dir):
    plan = _plan(reports.airport_fee_audit(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) >= 2
    for line in pushed:
        if "PULocationID" in line:
            assert "In(PULocationID, [1,132,138])" in line


def test_rejected_value_ranges_reads_only_tested_columns_and_combines_early(spark, small_dir):
    plan = _plan(reports.rejected_value_ranges(spark, small_dir))
    for line in plan.splitlines():
        if line.startswith("ReadSchema") and "tpep_pickup_datetime" in line:
            for unused in ("tip_amount", "payment_type", "PULocationID", "passenger_count"):
                assert unused not in line
    assert "partial_percentile_approx" in plan
    assert "Window" not in plan and "SortAggregate" not in plan


def test_reports_without_zone_names_join_no_zones(spark, small_dir):
    assert "Join" not in _plan(reports.kpi_summary(spark, small_dir))
    assert "Join" not in _plan(reports.daily_trend(spark, small_dir))


def test_monthly_and_weekend_views_scan_trips_once(spark, small_dir):
    for report in (reports.payment_mix_by_month, reports.weekday_weekend_hourly):
        plan = _plan(report(spark, small_dir))
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2  # one per layout
