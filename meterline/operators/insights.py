"""Further dashboard views: months, time slots, routes, gaps, tips and speed.

These answer questions the eight core reports leave open: monthly demand,
the best zone per time slot, origin-destination flows, days with missing
volume, what drives tips and how speed varies by hour.  Like the core
reports they are grouped aggregates over the fact with map-side combining;
the day-window views work on the at most 366 rows of one year's daily totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.config import AIRPORT_ZONE_IDS, CARD_PAYMENT_CODE
from meterline.functions.expressions import (
    count_where,
    exact_avg,
    exact_sum,
    round_half_away,
    share_pct,
    year_month,
)


def _card():
    """Card payments."""
    return F.col("payment_type") == F.lit(CARD_PAYMENT_CODE)


def _trips():
    return F.count(F.lit(1)).alias("trips")


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue, fare, distance, airport and card shares per pickup month."""
    n = F.count(F.lit(1))
    return (
        trips.groupBy(year_month("pickup_ts").alias("month"))
        .agg(
            n.alias("trips"),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
            round_half_away(share_pct(count_where(F.col("is_airport_trip")), n), 1)
            .alias("pct_airport_trips"),
            round_half_away(share_pct(count_where(_card()), n), 1).alias("pct_paid_by_card"),
        )
        .orderBy("month")
    )


# The dimensions of the dashboard's filters, and the flag that marks a subtotal over each.
CUBE_FLAGS: dict[str, str] = {
    "pickup_month": "all_months",
    "pickup_borough": "all_boroughs",
    "payment_label": "all_payments",
    "is_airport_trip": "all_trips",
}


def dashboard_cube(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare for every combination of the dashboard's filters, with all subtotals.

    A dimension that is summed over is NULL and its flag true; a NULL with a
    false flag is a real one.  Trips are summed per full combination first, a
    few thousand rows, so the sixteen groupings never multiply raw trips.
    """
    combinations = trips.groupBy(*CUBE_FLAGS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("total"),
        F.sum("fare_amount").alias("fares"),
    )
    cube = combinations.cube(*CUBE_FLAGS).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in CUBE_FLAGS.items()],
        F.sum("n").alias("trips"),
        F.sum("total").alias("revenue"),
        (F.sum("fares") / F.sum("n")).alias("avg_fare"),
    )
    return cube.where(F.col("trips").isNotNull())  # without trips there is no grand total either


def best_zone_time_windows(trips: DataFrame) -> DataFrame:
    """Per weekday-hour slot, the busiest matched pickup zone and its share.

    Trips are first aggregated per slot and zone (at most slots x zones
    rows).  The winner per slot is then the maximum of a struct ordered by
    trips, which is one more aggregation with map-side combining, not a
    sorted window; ties go to the greatest zone name.
    """
    matched = trips.where(F.col("pickup_borough").isNotNull())
    per_zone = matched.groupBy("pickup_dow_num", "pickup_hour", "pickup_zone", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("_revenue"),
        exact_avg("fare_amount").alias("_fare"),
    )
    best = per_zone.groupBy("pickup_dow_num", "pickup_hour").agg(
        F.sum("trips").cast("long").alias("slot_trips"),
        F.max(
            F.struct("trips", "pickup_zone", "pickup_borough", "_revenue", "_fare")
        ).alias("b"),
    )
    return best.select(
        "pickup_dow_num",
        "pickup_hour",
        F.col("b.pickup_zone").alias("pickup_zone"),
        F.col("b.pickup_borough").alias("pickup_borough"),
        F.col("b.trips").alias("trips"),
        "slot_trips",
        round_half_away(share_pct(F.col("b.trips"), F.col("slot_trips")), 1).alias("share_pct"),
        round_half_away(F.col("b._revenue"), 0).alias("revenue"),
        round_half_away(F.col("b._fare"), 2).alias("avg_fare"),
    ).orderBy("pickup_dow_num", "pickup_hour")


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Heatmap cells: trips, revenue and fare per pickup zone id, weekday and hour."""
    return (
        trips.groupBy("pickup_location_id", "pickup_dow_num", "pickup_hour")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        )
        .orderBy(F.asc_nulls_last("pickup_location_id"), "pickup_dow_num", "pickup_hour")
    )


def od_borough_flows(trips: DataFrame) -> DataFrame:
    """Trips and means per (pickup borough, dropoff borough); NULL is its own value."""
    return (
        trips.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
            round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
        )
        .orderBy(F.desc("trips"), F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("dropoff_borough"))
    )


def top_routes(trips: DataFrame, dim_zone: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest zone-to-zone routes with names, fare and duration.

    Routes are aggregated per id pair, the top ``n`` taken as a bounded
    top-k, and only those ``n`` rows are joined to the zone names.
    """
    routes = (
        trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            _trips(),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
        )
    )
    order = [F.desc("trips"), "pickup_location_id", "dropoff_location_id"]
    top = routes.orderBy(*order).limit(n)
    pu = dim_zone.select(F.col("LocationID").alias("pickup_location_id"), F.col("zone_name").alias("pickup_zone"))
    do = dim_zone.select(F.col("LocationID").alias("dropoff_location_id"), F.col("zone_name").alias("dropoff_zone"))
    return (
        top.join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "avg_fare",
            "avg_duration_min",
        )
        .orderBy(*order)
    )


def date_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per date in ``[start, end_exclusive)``, generated by Spark."""
    days = (end_exclusive - start).days
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("pickup_date")
    )


def daily_trend_filled(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Daily trips, revenue and fare for every date of ``year``, empty days as 0.

    The daily aggregate has one row per date; it is left-joined to a
    generated date spine of the year.
    """
    spark = trips.sparkSession
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    daily = (
        trips.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(end)))
        .groupBy("pickup_date")
        .agg(
            _trips(),
            exact_sum("total_amount").alias("_revenue"),
            exact_avg("fare_amount").alias("_fare"),
        )
    )
    return (
        date_spine(spark, start, end)
        .join(daily, "pickup_date", "left")
        .select(
            "pickup_date",
            F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            F.coalesce(round_half_away("_revenue", 0), F.lit(0.0)).alias("revenue"),
            round_half_away("_fare", 2).alias("avg_fare"),
        )
        .orderBy("pickup_date")
    )


def _spread(daily: DataFrame, offsets: range) -> DataFrame:
    """Copy each day's trips to the later dates it contributes to.

    A trailing window becomes an explode and a grouped sum: each daily row
    is emitted once per offset, keyed by the date it counts towards.  No
    window runs over one unpartitioned sort.
    """
    return daily.select(
        F.col("pickup_date").alias("_src"),
        "trips",
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("_k"),
    ).select(F.date_add("_src", F.col("_k")).alias("pickup_date"), "trips", "_k")


def rolling_7day_trips(filled: DataFrame) -> DataFrame:
    """Trailing seven-day trip totals and daily means over one year of dates.

    ``filled`` is :func:`daily_trend_filled`.  Windows hold only dates
    present in ``filled``, so at the start of the year they are shorter and
    the mean divides by the dates actually in the window.
    """
    sums = (
        _spread(filled, range(0, 7))
        .groupBy("pickup_date")
        .agg(F.sum("trips").cast("long").alias("trips_7d"), F.count(F.lit(1)).alias("_days"))
    )
    return (
        filled.select("pickup_date", "trips")
        .join(sums, "pickup_date", "inner")
        .select(
            "pickup_date",
            "trips",
            "trips_7d",
            round_half_away(F.col("trips_7d") / F.col("_days").cast("double"), 1).alias("avg_7d"),
        )
        .orderBy("pickup_date")
    )


def low_volume_day_alert(filled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Days whose trips fall below ``threshold`` times the mean of the 7 days before.

    Only dates with all seven preceding dates in ``filled`` are judged, so
    the first week of the year is skipped.
    """
    prior = (
        _spread(filled, range(1, 8))
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("_sum7"), F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") == 7)
    )
    mean = F.col("_sum7") / F.lit(7.0)
    return (
        filled.select("pickup_date", "trips")
        .join(prior, "pickup_date", "inner")
        .where((mean > 0) & (F.col("trips") < F.lit(threshold) * mean))
        .select(
            "pickup_date",
            "trips",
            round_half_away(mean, 1).alias("trailing_mean"),
            round_half_away(F.col("trips") / mean, 3).alias("ratio"),
        )
        .orderBy("pickup_date")
    )


def hourly_speed_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean speed, duration and distance per pickup hour."""
    return (
        trips.groupBy("pickup_hour")
        .agg(
            _trips(),
            round_half_away(exact_avg("mph"), 1).alias("avg_mph"),
            round_half_away(exact_avg("duration_min"), 1).alias("avg_duration_min"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
        )
        .orderBy("pickup_hour")
    )


def airport_zone_summary(trips: DataFrame, airport_ids: tuple[int, ...] = AIRPORT_ZONE_IDS) -> DataFrame:
    """Per airport zone and trip end: trips, mean fare, total, distance and fees.

    Each trip touching an airport is emitted once per airport end (a trip
    between two airports counts at both) and then aggregated.
    """
    ids = list(airport_ids)
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("airport_id"), F.lit("pickup").alias("trip_end")),
        F.struct(F.col("dropoff_location_id").alias("airport_id"), F.lit("dropoff").alias("trip_end")),
    )
    touched = trips.where(
        F.col("pickup_location_id").isin(ids) | F.col("dropoff_location_id").isin(ids)
    ).select(
        F.explode(ends).alias("e"), "fare_amount", "total_amount", "trip_distance", "airport_fee"
    ).where(F.col("e.airport_id").isin(ids))
    return (
        touched.groupBy(F.col("e.airport_id").alias("airport_id"), F.col("e.trip_end").alias("trip_end"))
        .agg(
            _trips(),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("total_amount"), 2).alias("avg_total"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
            F.coalesce(round_half_away(exact_sum("airport_fee"), 2), F.lit(0.0)).alias("fees"),
        )
        .orderBy("airport_id", F.desc("trip_end"))
    )


def borough_daily_trend(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    return (
        trips.groupBy("pickup_date", "pickup_borough")
        .agg(_trips(), round_half_away(exact_sum("total_amount"), 0).alias("revenue"))
        .orderBy("pickup_date", F.asc_nulls_last("pickup_borough"))
    )


# Distance bands of the tip report: label, lower bound (inclusive), upper
# bound (exclusive; None means open).
TIP_DISTANCE_BANDS: tuple[tuple[str, float, float | None], ...] = (
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20+", 20.0, None),
)


def distance_band(dist, bands: tuple[tuple[str, float, float | None], ...] = TIP_DISTANCE_BANDS):
    """Label of the band holding ``dist``: lower bound inclusive, upper exclusive."""
    expr = None
    for label, lo, hi in bands:
        cond = dist >= F.lit(lo)
        if hi is not None:
            cond = cond & (dist < F.lit(hi))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def tip_by_distance_band(trips: DataFrame) -> DataFrame:
    """Card-trip tipping per distance band: mean tip, mean tip %, share of zero tips."""
    n = F.count(F.lit(1))
    band_order = F.array_position(F.array(*[F.lit(b[0]) for b in TIP_DISTANCE_BANDS]), F.col("band"))
    return (
        trips.where(_card())
        .withColumn("band", distance_band(F.col("trip_distance")))
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            n.alias("trips"),
            round_half_away(exact_avg("tip_amount"), 2).alias("avg_tip"),
            round_half_away(
                F.avg(F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100.0)), 1
            ).alias("avg_tip_pct"),
            round_half_away(share_pct(count_where(F.col("tip_amount") == 0), n), 1).alias("zero_tip_pct"),
        )
        .orderBy(band_order)
    )


def tip_fare_correlation(trips: DataFrame) -> DataFrame:
    """Correlation and least-squares line of tip on fare over card trips.

    Built from Spark's distributed, numerically stable moment aggregates
    (``covar_pop``, ``var_pop``, ``avg``).  ``corr`` and ``regr_slope`` would
    raise a division by zero under ANSI mode when a variance is zero, so the
    ratios are taken with ``try_divide``: all three results are NULL with
    fewer than two trips or when fares do not vary, and ``corr`` is also NULL
    when tips do not vary.  Moments use the trips where both tip and fare
    are present.
    """
    card = trips.where(_card())
    pair = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    tip = F.when(pair, F.col("tip_amount"))
    fare = F.when(pair, F.col("fare_amount"))
    m = card.agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.count_if(pair).alias("_pairs"),
        F.covar_pop(tip, fare).alias("_cov"),
        F.var_pop(fare).alias("_var_fare"),
        F.var_pop(tip).alias("_var_tip"),
        F.avg(fare).alias("_mean_fare"),
        F.avg(tip).alias("_mean_tip"),
    )
    enough = F.col("_pairs") >= 2
    var_fare = F.when(F.col("_var_fare") > 0, F.col("_var_fare"))
    var_tip = F.when(F.col("_var_tip") > 0, F.col("_var_tip"))
    slope = F.try_divide(F.col("_cov"), var_fare)
    return m.select(
        "card_trips",
        F.when(enough, F.try_divide(F.col("_cov"), F.sqrt(var_fare * var_tip))).alias("corr"),
        F.when(enough, slope).alias("slope"),
        F.when(enough, F.col("_mean_tip") - slope * F.col("_mean_fare")).alias("intercept"),
    )


def fare_quantiles_by_borough(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quartiles and 90th percentile per pickup borough.

    ``percentile_approx`` keeps a mergeable sketch per group, so a borough
    holding most trips is summarised in pieces across tasks and never sorted
    whole.  Rank error is at most ``1 / accuracy`` of the group's trips.
    """
    qs = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        trips.groupBy("pickup_borough")
        .agg(_trips(), qs.alias("_q"))
        .select(
            "pickup_borough",
            "trips",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
        )
        .orderBy(F.desc("trips"), F.asc_nulls_last("pickup_borough"))
    )


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Trips, share of the month's trips, mean fare and mean tip per pickup month and label.

    Shares divide by the month's total, a window over the month's few labels.
    """
    month = year_month("pickup_ts").alias("month")
    per_label = trips.groupBy(month, "payment_label").agg(
        _trips(),
        exact_avg("fare_amount").alias("_fare"),
        exact_avg("tip_amount").alias("_tip"),
    )
    per_month = F.sum("trips").over(Window.partitionBy("month"))
    return (
        per_label.withColumn("_month_trips", per_month)
        .select(
            "month",
            "payment_label",
            "trips",
            round_half_away(share_pct(F.col("trips"), F.col("_month_trips")), 1).alias("pct_of_month"),
            round_half_away("_fare", 2).alias("avg_fare"),
            round_half_away("_tip", 2).alias("avg_tip"),
        )
        .orderBy("month", F.desc("trips"), "payment_label")
    )


def weekday_weekend_hourly(trips: DataFrame) -> DataFrame:
    """Per day type (weekday: ISO 1-5, weekend: 6-7) and pickup hour: trips per day,
    mean fare, speed and card tip percentage.

    ``trips_per_day`` divides by the number of distinct calendar dates of that
    day type present in the fact, so weekdays and weekends compare per day.
    The dates are gathered per hour with the other sums, one entry per day.
    """
    day_type = F.when(F.col("pickup_dow_num") >= 6, F.lit("weekend")).otherwise(F.lit("weekday"))
    tip_pct = F.when(_card(), F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100.0))
    typed = trips.withColumn("day_type", day_type)
    hourly = typed.groupBy("day_type", "pickup_hour").agg(
        _trips(),
        exact_avg("fare_amount").alias("_fare"),
        exact_avg("mph").alias("_mph"),
        F.avg(tip_pct).alias("_tip_pct"),
        F.collect_set("pickup_date").alias("_dates"),
    )
    dates = F.flatten(F.collect_list("_dates").over(Window.partitionBy("day_type")))
    return (
        hourly.withColumn("_days", F.size(F.array_distinct(dates)))
        .select(
            "day_type",
            "pickup_hour",
            "trips",
            round_half_away(F.col("trips") / F.col("_days").cast("double"), 1).alias("trips_per_day"),
            round_half_away("_fare", 2).alias("avg_fare"),
            round_half_away("_mph", 1).alias("avg_mph"),
            round_half_away("_tip_pct", 1).alias("avg_tip_pct_card"),
        )
        .orderBy("day_type", "pickup_hour")
    )


def zone_revenue_upside(trips: DataFrame) -> DataFrame:
    """Per pickup zone and weekday-hour slot: revenue against the zone's best slot.

    A zone's weak slots next to its best one show when cabs waiting there
    earn least.  Trips are first aggregated per zone id and slot, which is
    combined map-side and leaves at most zones x 168 rows; the best slot per
    zone is then a window over those few rows per zone, never over trips.
    Trips with a NULL pickup id are left out.
    """
    per_slot = (
        trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", "pickup_zone", "pickup_borough", "pickup_dow_num", "pickup_hour")
        .agg(_trips(), exact_sum("total_amount").alias("_revenue"))
    )
    best = F.max("_revenue").over(Window.partitionBy("pickup_location_id"))
    return (
        per_slot.withColumn("_best", best)
        .select(
            "pickup_location_id",
            "pickup_zone",
            "pickup_borough",
            "pickup_dow_num",
            "pickup_hour",
            "trips",
            round_half_away(F.col("_revenue"), 0).alias("revenue"),
            round_half_away(F.col("_best"), 0).alias("best_slot_revenue"),
            round_half_away(share_pct(F.col("_revenue"), F.col("_best")), 1).alias("pct_of_best"),
            round_half_away(F.col("_best") - F.col("_revenue"), 0).alias("revenue_gap"),
        )
        .orderBy("pickup_location_id", "pickup_dow_num", "pickup_hour")
    )


def airport_fee_audit(trips: DataFrame, airport_ids: tuple[int, ...] = AIRPORT_ZONE_IDS) -> DataFrame:
    """Per airport pickup zone and pickup month: how the airport fee was billed.

    Counts trips charged a positive fee, a zero fee, a negative fee (a
    refund or correction) and no recorded fee, with the share charged and
    the fees collected.  A falling share in one month points at a meter
    or feed problem.  The filter on the pickup id is pushed into the scan.
    """
    fee = F.col("airport_fee")
    return (
        trips.where(F.col("pickup_location_id").isin(list(airport_ids)))
        .groupBy("pickup_location_id", "pickup_zone", year_month("pickup_ts").alias("month"))
        .agg(
            _trips(),
            count_where(fee > F.lit(0.0)).alias("charged_trips"),
            count_where(fee == F.lit(0.0)).alias("zero_fee_trips"),
            count_where(fee < F.lit(0.0)).alias("negative_fee_trips"),
            F.count_if(fee.isNull()).alias("missing_fee_trips"),
            F.coalesce(round_half_away(exact_sum("airport_fee"), 2), F.lit(0.0)).alias("fee_total"),
        )
        .withColumn(
            "pct_charged",
            round_half_away(share_pct(F.col("charged_trips"), F.col("trips")), 1),
        )
        .orderBy("pickup_location_id", "month")
    )


def dropoff_zone_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and distance per dropoff zone name and borough.

    The dropoff-end mirror of the pickup zone report: where trips end is
    where cabs come free.  Grouping by names merges ids sharing a name and
    borough; unmatched dropoffs form one NULL group.
    """
    return (
        trips.groupBy("dropoff_zone", "dropoff_borough")
        .agg(
            _trips(),
            round_half_away(exact_sum("total_amount"), 0).alias("revenue"),
            round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(exact_avg("trip_distance"), 2).alias("avg_distance_mi"),
        )
        .orderBy(
            F.desc("trips"), F.asc_nulls_last("dropoff_zone"), F.asc_nulls_last("dropoff_borough")
        )
    )


# Trip length classes of the borough mix: short hops, mid-range and long hauls,
# each from its lower bound (inclusive) to the next class's bound (exclusive).
TRIP_LENGTH_CLASSES: tuple[tuple[str, float, float | None], ...] = (
    ("0-2", 0.0, 2.0),
    ("2-10", 2.0, 10.0),
    ("10+", 10.0, None),
)


def trip_length_mix_by_borough(trips: DataFrame) -> DataFrame:
    """Per pickup borough and trip length class: trips, share of the borough, fares.

    Trips are aggregated per borough and class first (at most three rows per
    borough), and the borough total is a window over those few rows.
    NULL boroughs form their own group.
    """
    labels = [c[0] for c in TRIP_LENGTH_CLASSES]
    grouped = (
        trips.withColumn("length_class", distance_band(F.col("trip_distance"), TRIP_LENGTH_CLASSES))
        .groupBy("pickup_borough", "length_class")
        .agg(
            _trips(),
            exact_avg("fare_amount").alias("_fare"),
            exact_avg("total_amount").alias("_total"),
        )
    )
    borough_trips = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    class_order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("length_class"))
    return grouped.select(
        "pickup_borough",
        "length_class",
        "trips",
        round_half_away(share_pct(F.col("trips"), borough_trips), 1).alias("pct_of_borough_trips"),
        round_half_away("_fare", 2).alias("avg_fare"),
        round_half_away("_total", 2).alias("avg_total"),
    ).orderBy(F.asc_nulls_last("pickup_borough"), class_order)
