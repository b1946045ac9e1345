"""Every query against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from meterline.operators import reference_sql as sql
from meterline.plans import jobs, reports, streams
from tests.oracle import compare

# query function, reference SQL, number of leading columns whose order is fixed
CASES = {
    "scan_trips": (reports.scan_trips, sql.SCAN_TRIPS_SQL, 0),
    "scan_months": (reports.scan_months, sql.SCAN_MONTHS_SQL, 0),
    "with_motion": (reports.with_motion, sql.WITH_MOTION_SQL, 0),
    "with_calendar": (reports.with_calendar, sql.WITH_CALENDAR_SQL, 0),
    "with_airport_flag": (reports.with_airport_flag, sql.WITH_AIRPORT_FLAG_SQL, 0),
    "with_payment_label": (reports.with_payment_label, sql.WITH_PAYMENT_LABEL_SQL, 0),
    "with_pickup_zone": (reports.with_pickup_zone, sql.WITH_PICKUP_ZONE_SQL, 0),
    "with_dropoff_zone": (reports.with_dropoff_zone, sql.WITH_DROPOFF_ZONE_SQL, 0),
    "filter_period": (reports.filter_period, sql.FILTER_PERIOD_SQL, 0),
    "filter_distance": (reports.filter_distance, sql.FILTER_DISTANCE_SQL, 0),
    "filter_paid": (reports.filter_paid, sql.FILTER_PAID_SQL, 0),
    "filter_duration": (reports.filter_duration, sql.FILTER_DURATION_SQL, 0),
    "filter_speed": (reports.filter_speed, sql.FILTER_SPEED_SQL, 0),
    "clean_trips": (reports.clean_trips, sql.CLEAN_TRIPS_SQL, 0),
    "retention_report": (reports.retention_report, sql.RETENTION_REPORT_SQL, 0),
    "rejections_per_rule": (reports.rejections_per_rule, sql.REJECTIONS_PER_RULE_SQL, 0),
    "build_trips": (reports.build_trips, sql.BUILD_TRIPS_SQL, 0),
    "cap_distance": (reports.cap_distance, sql.CAP_DISTANCE_SQL, 0),
    "demand_by_hour_dow": (reports.demand_by_hour_dow, sql.DEMAND_BY_HOUR_DOW_SQL, 3),
    "daily_trend": (reports.daily_trend, sql.DAILY_TREND_SQL, 1),
    "by_borough": (reports.by_borough, sql.BY_BOROUGH_SQL, 2),
    "by_zone": (reports.by_zone, sql.BY_ZONE_SQL, 3),
    "top_pickup_zones": (reports.top_pickup_zones, sql.TOP_PICKUP_ZONES_SQL, 3),
    "airport_vs_city": (reports.airport_vs_city, sql.AIRPORT_VS_CITY_SQL, 0),
    "payment_mix": (reports.payment_mix, sql.PAYMENT_MIX_SQL, 2),
    "fare_by_distance": (reports.fare_by_distance, sql.FARE_BY_DISTANCE_SQL, 1),
    "kpi_summary": (reports.kpi_summary, sql.KPI_SUMMARY_SQL, 0),
    "row_counts": (reports.row_counts, sql.ROW_COUNTS_SQL, 0),
    "sanity_profile": (reports.sanity_profile, sql.SANITY_PROFILE_SQL, 0),
    "unmatched_pickups": (reports.unmatched_pickups, sql.UNMATCHED_PICKUPS_SQL, 0),
    "ingest_audit": (reports.ingest_audit, sql.INGEST_AUDIT_SQL, 0),
    "duplicate_trip_report": (reports.duplicate_trip_report, sql.DUPLICATE_TRIP_REPORT_SQL, 0),
    "late_row_report": (reports.late_row_report, sql.LATE_ROW_REPORT_SQL, 0),
    "validate_zone_lookup": (reports.validate_zone_lookup, sql.VALIDATE_ZONE_LOOKUP_SQL, 0),
    "unmatched_zone_ids": (reports.unmatched_zone_ids, sql.UNMATCHED_ZONE_IDS_SQL, 0),
    "zone_activity": (reports.zone_activity, sql.ZONE_ACTIVITY_SQL, 1),
    "monthly_demand": (reports.monthly_demand, sql.MONTHLY_DEMAND_SQL, 1),
    "best_zone_time_windows": (reports.best_zone_time_windows, sql.BEST_ZONE_TIME_WINDOWS_SQL, 2),
    "zone_hour_demand": (reports.zone_hour_demand, sql.ZONE_HOUR_DEMAND_SQL, 0),
    "od_borough_flows": (reports.od_borough_flows, sql.OD_BOROUGH_FLOWS_SQL, 0),
    "top_routes": (reports.top_routes, sql.TOP_ROUTES_SQL, 3),
    "daily_trend_filled": (reports.daily_trend_filled, sql.DAILY_TREND_FILLED_SQL, 1),
    "rolling_7day_trips": (reports.rolling_7day_trips, sql.ROLLING_7DAY_TRIPS_SQL, 1),
    "low_volume_day_alert": (reports.low_volume_day_alert, sql.LOW_VOLUME_DAY_ALERT_SQL, 1),
    "hourly_speed_profile": (reports.hourly_speed_profile, sql.HOURLY_SPEED_PROFILE_SQL, 1),
    "airport_zone_summary": (reports.airport_zone_summary, sql.AIRPORT_ZONE_SUMMARY_SQL, 0),
    "borough_daily_trend": (reports.borough_daily_trend, sql.BOROUGH_DAILY_TREND_SQL, 0),
    "tip_by_distance_band": (reports.tip_by_distance_band, sql.TIP_BY_DISTANCE_BAND_SQL, 1),
    "tip_fare_correlation": (reports.tip_fare_correlation, sql.TIP_FARE_CORRELATION_SQL, 0),
    "payment_mix_by_month": (reports.payment_mix_by_month, sql.PAYMENT_MIX_BY_MONTH_SQL, 2),
    "weekday_weekend_hourly": (reports.weekday_weekend_hourly, sql.WEEKDAY_WEEKEND_HOURLY_SQL, 2),
    "zone_revenue_upside": (reports.zone_revenue_upside, sql.ZONE_REVENUE_UPSIDE_SQL, 1),
    "airport_fee_audit": (reports.airport_fee_audit, sql.AIRPORT_FEE_AUDIT_SQL, 3),
    "dropoff_zone_demand": (reports.dropoff_zone_demand, sql.DROPOFF_ZONE_DEMAND_SQL, 3),
    "trip_length_mix_by_borough": (reports.trip_length_mix_by_borough, sql.TRIP_LENGTH_MIX_BY_BOROUGH_SQL, 2),
    "dashboard_cube": (reports.dashboard_cube, sql.DASHBOARD_CUBE_SQL, 0),
    "peak_cabs_in_use": (reports.peak_cabs_in_use, sql.PEAK_CABS_IN_USE_SQL, 1),
    "ride_chain_value": (reports.ride_chain_value, sql.RIDE_CHAIN_VALUE_SQL, 0),
    "detour_suspects": (reports.detour_suspects, sql.DETOUR_SUSPECTS_SQL, 0),
    "driver_allocation": (reports.driver_allocation, sql.DRIVER_ALLOCATION_SQL, 0),
    "zone_cab_balance": (reports.zone_cab_balance, sql.ZONE_CAB_BALANCE_SQL, 0),
    "fare_by_vendor_and_rate": (reports.fare_by_vendor_and_rate, sql.FARE_BY_VENDOR_AND_RATE_SQL, 0),
    "net_revenue_after_refunds": (reports.net_revenue_after_refunds, sql.NET_REVENUE_AFTER_REFUNDS_SQL, 0),
    "legal_charge_audit": (reports.legal_charge_audit, sql.LEGAL_CHARGE_AUDIT_SQL, 0),
    "monthly_file_drift": (reports.monthly_file_drift, sql.MONTHLY_FILE_DRIFT_SQL, 0),
    "shared_ride_potential": (reports.shared_ride_potential, sql.SHARED_RIDE_POTENTIAL_SQL, 0),
    "upfront_fare_quotes": (reports.upfront_fare_quotes, sql.UPFRONT_FARE_QUOTES_SQL, 0),
    "deduplicate_trips": (jobs.deduplicate_trips, sql.DEDUPLICATE_TRIPS_SQL, 0),
    "charge_reconciliation": (jobs.charge_reconciliation, sql.CHARGE_RECONCILIATION_SQL, 0),
    "quarantine_rejected_trips": (jobs.quarantine_rejected_trips, sql.QUARANTINE_REJECTED_TRIPS_SQL, 0),
    "zone_lookup_dimension": (jobs.zone_lookup_dimension, sql.ZONE_LOOKUP_DIMENSION_SQL, 0),
    "build_trip_model": (jobs.build_trip_model, sql.BUILD_TRIP_MODEL_SQL, 0),
    "store_trips": (jobs.store_trips, sql.BUILD_TRIPS_SQL, 0),
    "replace_month_partition": (jobs.replace_month_partition, sql.BUILD_TRIPS_SQL, 0),
    "export_report_csv": (jobs.export_report_csv, sql.BY_BOROUGH_SQL, 2),
    "publish_reports": (jobs.publish_reports_job, sql.PUBLISH_REPORTS_SQL, 0),
    "query_stored_tables": (jobs.query_stored_tables, sql.SERVICE_ZONE_REVENUE_SQL, 2),
    "ingest_new_files": (streams.ingest_new_files, sql.SCAN_TRIPS_SQL, 0),
    "streaming_daily_trend": (streams.streaming_daily_trend, sql.DAILY_TREND_SQL, 1),
    "surge_alerts": (streams.surge_alerts, sql.SURGE_ALERTS_SQL, 0),
    "refresh_after_new_month": (streams.refresh_after_new_month, sql.PUBLISH_REPORTS_SQL, 0),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    query, reference, ordered = CASES[name]
    problems = compare(query(spark, small_dir), small_dir, reference, ordered)
    assert not problems, "\n".join(problems)
