"""Queries over a data folder: features, cleaning, the fact and its reports.

Each function takes a Spark session and the folder holding the input tables
and returns a lazy DataFrame; nothing runs until the caller acts on it.  The
fact is built on the fly from the raw tables, so every query reads the whole
input and its work grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import billing, cleaning, drift, features, insights, pooling, positioning, quality, quotes, routes, waiting, zones
from meterline.operators import reports as rep
from meterline.plans.tables import TripInputs
from meterline.sources.schemas import CHARGED_TRIP_COLUMNS, RATED_TRIP_COLUMNS
from meterline.sources.trips import scan_months as _scan_months


# Raw table and features -----------------------------------------------------

def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows of both layouts in the declared schema."""
    return TripInputs(spark, data_dir).raw()


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips of the March and November 2023 files only."""
    return _scan_months(TripInputs(spark, data_dir).raw(), 2023, (3, 11))


def with_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripInputs(spark, data_dir).moving()


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_calendar(TripInputs(spark, data_dir).raw())


def with_airport_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_airport_flag(TripInputs(spark, data_dir).raw())


def with_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_payment_label(TripInputs(spark, data_dir).raw())


def with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return zones.with_pickup_zone(inputs.raw(), inputs.dim_zone())


def with_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return zones.with_dropoff_zone(inputs.raw(), inputs.dim_zone())


# Cleaning -------------------------------------------------------------------

def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_period(TripInputs(spark, data_dir).moving())


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_distance(TripInputs(spark, data_dir).moving())


def filter_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_paid(TripInputs(spark, data_dir).moving())


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_duration(TripInputs(spark, data_dir).moving())


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_speed(TripInputs(spark, data_dir).moving())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(TripInputs(spark, data_dir).moving())


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.retention_report(TripInputs(spark, data_dir).moving())


def rejections_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejections_per_rule(TripInputs(spark, data_dir).moving())


# The fact and the dashboard reports -----------------------------------------

def build_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripInputs(spark, data_dir).trips()


def cap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.cap_distance(TripInputs(spark, data_dir).trips())


def demand_by_hour_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.demand_by_hour_dow(TripInputs(spark, data_dir).trips())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_trend(TripInputs(spark, data_dir).trips())


def by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.by_borough(TripInputs(spark, data_dir).trips())


def by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.by_zone(TripInputs(spark, data_dir).trips())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_pickup_zones(rep.by_zone(TripInputs(spark, data_dir).trips()))


def airport_vs_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.airport_vs_city(TripInputs(spark, data_dir).trips())


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.payment_mix(TripInputs(spark, data_dir).trips())


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.fare_by_distance(TripInputs(spark, data_dir).trips())


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.kpi_summary(TripInputs(spark, data_dir).trips())


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sample_trips(TripInputs(spark, data_dir).trips())


# Quality ----------------------------------------------------------------------

def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    dim = inputs.dim_zone()
    return quality.row_counts(inputs.raw(), dim, inputs.trips())


def sanity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sanity_profile(TripInputs(spark, data_dir).trips())


def unmatched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_pickups(TripInputs(spark, data_dir).trips())


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_audit(TripInputs(spark, data_dir).raw())


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_report(TripInputs(spark, data_dir).raw())


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_row_report(TripInputs(spark, data_dir).raw())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored name and type of each required column in each trip table."""
    inputs = TripInputs(spark, data_dir)
    rows = []
    for path in inputs.trip_paths:
        table = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        rows.extend(quality.schema_drift_rows(table, spark.read.parquet(path)))
    return spark.createDataFrame(rows, quality.SCHEMA_DRIFT_DDL)


def validate_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.validate_zone_lookup(TripInputs(spark, data_dir).lookup())


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return quality.unmatched_zone_ids(inputs.trips(), inputs.dim_zone())


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return quality.zone_activity(inputs.trips(), inputs.dim_zone())


# Further views ---------------------------------------------------------------

def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_demand(TripInputs(spark, data_dir).trips())


def best_zone_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.best_zone_time_windows(TripInputs(spark, data_dir).trips())


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.zone_hour_demand(TripInputs(spark, data_dir).trips())


def od_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.od_borough_flows(TripInputs(spark, data_dir).trips())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return insights.top_routes(inputs.trips(), inputs.dim_zone())


def daily_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.daily_trend_filled(TripInputs(spark, data_dir).trips())


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rolling_7day_trips(insights.daily_trend_filled(TripInputs(spark, data_dir).trips()))


def low_volume_day_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.low_volume_day_alert(insights.daily_trend_filled(TripInputs(spark, data_dir).trips()))


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.hourly_speed_profile(TripInputs(spark, data_dir).trips())


def airport_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.airport_zone_summary(TripInputs(spark, data_dir).trips())


def borough_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.borough_daily_trend(TripInputs(spark, data_dir).trips())


def tip_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.tip_by_distance_band(TripInputs(spark, data_dir).trips())


def tip_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.tip_fare_correlation(TripInputs(spark, data_dir).trips())


def fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.fare_quantiles_by_borough(TripInputs(spark, data_dir).trips())


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.payment_mix_by_month(TripInputs(spark, data_dir).trips())


def weekday_weekend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.weekday_weekend_hourly(TripInputs(spark, data_dir).trips())


def zone_revenue_upside(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.zone_revenue_upside(TripInputs(spark, data_dir).trips())


def airport_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.airport_fee_audit(TripInputs(spark, data_dir).trips())


def dropoff_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.dropoff_zone_demand(TripInputs(spark, data_dir).trips())


def trip_length_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.trip_length_mix_by_borough(TripInputs(spark, data_dir).trips())


def tip_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted effects of the card tip percentage model, with held-out quality."""
    from meterline.operators.tip_model import tip_rate_model as fit

    return fit(TripInputs(spark, data_dir).trips())


def rejected_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule, the spread of the tested values among rejected rows."""
    return cleaning.rejected_value_ranges(TripInputs(spark, data_dir).moving())


# Where cabs are and where they are wanted -------------------------------------

def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.dashboard_cube(TripInputs(spark, data_dir).trips())


def peak_cabs_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return positioning.peak_cabs_in_use(TripInputs(spark, data_dir).trips())


def ride_chain_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return positioning.ride_chain_value(TripInputs(spark, data_dir).trips())


def detour_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.detour_suspects(TripInputs(spark, data_dir).trips())


def driver_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return positioning.driver_allocation(inputs.trips(), inputs.dim_zone())


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return positioning.zone_cab_balance(inputs.trips(), inputs.dim_zone())


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return positioning.demand_forecast(inputs.trips(), inputs.dim_zone())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return routes.zone_travel_times(inputs.trips(), inputs.dim_zone())


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooling.shared_ride_potential(TripInputs(spark, data_dir).trips())


def cab_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return waiting.cab_wait_times(TripInputs(spark, data_dir).trips())


def upfront_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.upfront_fare_quotes(TripInputs(spark, data_dir).trips())


# What was billed, and whether new files look like earlier ones -----------------

def fare_by_vendor_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.fare_by_vendor_and_rate(TripInputs(spark, data_dir).raw(RATED_TRIP_COLUMNS))


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.net_revenue_after_refunds(TripInputs(spark, data_dir).raw(RATED_TRIP_COLUMNS))


def legal_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = TripInputs(spark, data_dir)
    return billing.legal_charge_audit(inputs.raw(CHARGED_TRIP_COLUMNS), inputs.charge_rates())


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.monthly_file_drift(TripInputs(spark, data_dir).raw())
