"""Derived trip features: motion, calendar, airport flag and payment label.

Each function adds columns to a raw trip DataFrame and keeps every row; none
shuffles.  They are meant to be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import AIRPORT_ZONE_IDS, OTHER_PAYMENT_LABEL, PAYMENT_LABELS
from meterline.functions.expressions import (
    day_name,
    iso_weekday,
    month_name,
    seconds_between,
)


def with_motion(raw: DataFrame) -> DataFrame:
    """Add ``dur_sec``, ``duration_min`` and ``mph``, all unrounded.

    ``mph`` is NULL when the duration is 0 or NULL; a NULL time gives NULL
    for all three.
    """
    dur = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return raw.withColumn("dur_sec", dur).withColumns(
        {
            "duration_min": F.col("dur_sec") / F.lit(60.0),
            "mph": F.try_divide(
                F.col("trip_distance"), F.col("dur_sec") / F.lit(3600.0)
            ),
        }
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Pickup date, hour, weekday name, ISO weekday number and month name."""
    return {
        "pickup_date": ts.cast("date"),
        "pickup_hour": F.hour(ts).cast("long"),
        "pickup_day": day_name(ts),
        "pickup_dow_num": iso_weekday(ts),
        "pickup_month": month_name(ts),
    }


def with_calendar(raw: DataFrame, ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Add the five calendar columns of the pickup time, read without zone."""
    return raw.withColumns(calendar_columns(F.col(ts_col)))


def airport_flag(
    pickup_id: Column, dropoff_id: Column, airport_ids: tuple[int, ...] = AIRPORT_ZONE_IDS
) -> Column:
    """True if either end is an airport zone, under three-valued logic.

    No ``coalesce``: one NULL id with a non-airport other end gives NULL,
    which reports keep as its own group.
    """
    ids = list(airport_ids)
    return pickup_id.isin(ids) | dropoff_id.isin(ids)


def with_airport_flag(
    raw: DataFrame, airport_ids: tuple[int, ...] = AIRPORT_ZONE_IDS
) -> DataFrame:
    """Add ``is_airport_trip`` to raw trips."""
    return raw.withColumn(
        "is_airport_trip",
        airport_flag(F.col("PULocationID"), F.col("DOLocationID"), airport_ids),
    )


def payment_label(code: Column) -> Column:
    """Dashboard label of a payment code; unknown codes and NULL are 'Other'."""
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(OTHER_PAYMENT_LABEL))


def with_payment_label(raw: DataFrame) -> DataFrame:
    """Add ``payment_label`` to raw trips."""
    return raw.withColumn("payment_label", payment_label(F.col("payment_type")))
