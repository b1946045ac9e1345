"""Dashboard reports over the trip fact.

Every report is a grouped aggregate: Spark computes partial aggregates
inside each scan task and shuffles only one small row per group and task, so
the hot pickup zone or borough never lands whole in one task.  Sums and
means of stored values are exact (see ``functions.expressions``) and rounded
at the end.  Sorted reports carry their group keys as tie-breaks so the
order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import CARD_PAYMENT_CODE, DISTANCE_REPORT_MAX_MILES
from meterline.functions.expressions import (
    count_where,
    exact_avg,
    exact_sum,
    round_half_away,
    share_pct,
)


def _card():
    """Card payments."""
    return F.col("payment_type") == F.lit(CARD_PAYMENT_CODE)


def _trips():
    return F.count(F.lit(1)).alias("trips")


def demand_by_hour_dow(trips: DataFrame) -> DataFrame:
    """Trips and average fare per ISO weekday and pickup hour."""
    return (
        trips.groupBy("pickup_dow_num", "pickup_day", "pickup_hour")
        .agg(_trips(), round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"))
        .orderBy("pickup_dow_num", "pickup_hour")
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Trips, revenue and average fare per pickup date, dates present only."""
    return (
        trips.groupBy("pickup_date")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        )
        .orderBy("pickup_date")
    )


def by_borough(trips: DataFrame) -> DataFrame:
    """Trips, revenue, fare, distance and mean card tip percentage per pickup borough.

    The tip percentage is a mean of per-trip ratios over card trips, not a
    ratio of sums; a zero fare gives a NULL ratio that the mean skips.
    """
    tip_pct = F.when(_card(), F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100.0))
    return (
        trips.groupBy("pickup_borough")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("total_revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
            round_half_away(F.avg(tip_pct), 1).alias("avg_tip_pct_card"),
        )
        .orderBy(F.desc("trips"), F.asc_nulls_last("pickup_borough"))
    )


def by_zone(trips: DataFrame) -> DataFrame:
    """Trips, revenue and fare per pickup zone name and borough.

    Grouping by names, not ids, merges ids that share a name and borough.
    """
    return (
        trips.groupBy("pickup_zone", "pickup_borough")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        )
        .orderBy(
            F.desc("trips"), F.asc_nulls_last("pickup_zone"), F.asc_nulls_last("pickup_borough")
        )
    )


def top_pickup_zones(zone_report: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` busiest rows of :func:`by_zone`; planned as a top-k, not a full sort."""
    return zone_report.orderBy(
        F.desc("trips"), F.asc_nulls_last("pickup_zone"), F.asc_nulls_last("pickup_borough")
    ).limit(n)


def airport_vs_city(trips: DataFrame) -> DataFrame:
    """Airport trips against city trips.

    Grouping is on the three-valued flag and the label is applied after, so
    NULL-flag trips form a second 'City trip' row.
    """
    return trips.groupBy("is_airport_trip").agg(
        _trips(),
        round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
        round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
        round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        round_half_away(exact_avg("total_amount"), 2).alias("avg_total"),
        round_half_away(exact_avg(F.when(_card(), F.col("tip_amount"))), 2).alias("avg_tip_card"),
    ).select(
        F.when(F.col("is_airport_trip"), F.lit("Airport trip"))
        .otherwise(F.lit("City trip"))
        .alias("trip_type"),
        "trips",
        "avg_distance_mi",
        "avg_duration_min",
        "avg_fare",
        "avg_total",
        "avg_tip_card",
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Share of trips, mean fare and mean tip per payment label.

    The share divides by a window total with no partition; it runs on the
    grouped result, at most one row per label, so one partition suffices.
    """
    grouped = trips.groupBy("payment_label").agg(
        _trips(),
        exact_avg("fare_amount").alias("_fare"),
        exact_avg("tip_amount").alias("_tip"),
    )
    total = F.sum("trips").over(Window.partitionBy())
    return grouped.select(
        "payment_label",
        "trips",
        round_half_away(share_pct(F.col("trips"), total), 1).alias("pct_of_trips"),
        round_half_away("_fare", 2).alias("avg_fare"),
        round_half_away("_tip", 2).alias("avg_tip"),
    ).orderBy(F.desc("trips"), "payment_label")


def cap_distance(trips: DataFrame, max_miles: float = DISTANCE_REPORT_MAX_MILES) -> DataFrame:
    """Fact trips of at most ``max_miles``; longer trips are dropped, not clamped."""
    return trips.where(F.col("trip_distance") <= F.lit(max_miles))


def fare_by_distance(trips: DataFrame, max_miles: float = DISTANCE_REPORT_MAX_MILES) -> DataFrame:
    """Fare, total and duration per nearest whole mile, for trips up to ``max_miles``."""
    return (
        cap_distance(trips, max_miles)
        .groupBy(round_half_away("trip_distance", 0).alias("distance_mi"))
        .agg(
            _trips(),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("total_amount"), 2).alias("avg_total"),
            round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
        )
        .orderBy("distance_mi")
    )


def kpi_summary(trips: DataFrame) -> DataFrame:
    """One row of headline figures; a global aggregate, so also one row on empty input."""
    n = F.count(F.lit(1))
    return trips.agg(
        n.alias("total_trips"),
        round_half_away(exact_sum("total_amount"), 0).alias("total_revenue"),
        round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
        round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
        round_half_away(exact_avg("mph"), 1).alias("avg_mph"),
        round_half_away(share_pct(count_where(F.col("is_airport_trip")), n), 1)
        .alias("pct_airport_trips"),
        round_half_away(share_pct(count_where(_card()), n), 1).alias("pct_paid_by_card"),
    )


SAMPLE_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "duration_min",
    "mph",
    "pickup_zone",
    "dropoff_zone",
    "is_airport_trip",
    "payment_label",
    "fare_amount",
    "total_amount",
)


def sample_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` fact rows, eleven columns, for a visual check (not random)."""
    return trips.select(*SAMPLE_COLUMNS).limit(n)


def top_rows(report: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows of a report in the given order (a bounded top-k)."""
    return report.orderBy(*order).limit(n)


# The eight reports of the dashboard, in publishing order.
DASHBOARD_REPORTS = {
    "demand_by_hour_dow": demand_by_hour_dow,
    "daily_trend": daily_trend,
    "by_borough": by_borough,
    "by_zone": by_zone,
    "airport_vs_city": airport_vs_city,
    "payment_mix": payment_mix,
    "fare_by_distance": fare_by_distance,
    "kpi_summary": kpi_summary,
}
