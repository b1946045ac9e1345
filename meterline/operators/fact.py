"""The trip fact: cleaned raw trips, enriched and projected to 25 columns.

Plan shape: one Parquet scan per raw layout, a union, projections, one
filter and two broadcast hash joins against the zone dimension, all inside
whole-stage generated code with no shuffle.  The cleaning filter is written
before the joins so the joins only see kept rows; Catalyst pushes the
period and distance tests into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, TripRules
from meterline.functions.expressions import round_half_away
from meterline.operators.cleaning import clean_trips
from meterline.operators.features import (
    airport_flag,
    calendar_columns,
    payment_label,
    with_motion,
)
from meterline.operators.zones import with_dropoff_zone, with_pickup_zone
from meterline.sources.schemas import TRIP_FACT_NAMES


def build_trips(raw: DataFrame, dim_zone: DataFrame, trip_rules: TripRules = DEFAULT_RULES, *more: str) -> DataFrame:
    """Build the 25-column trip fact from raw trips and ``dim_zone``.

    ``dim_zone`` should already carry a size-checked broadcast hint (see
    :func:`meterline.operators.zones.sized_broadcast`).  Rules test the
    unrounded minutes and speed; the stored ones are rounded to one place.
    Columns of ``raw`` named in ``more`` are added as they are.
    """
    pickup = F.col("tpep_pickup_datetime")
    kept = clean_trips(with_motion(raw), trip_rules)
    shaped = kept.select(
        pickup.alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        *[c.alias(n) for n, c in calendar_columns(pickup).items()],
        "passenger_count",
        "trip_distance",
        round_half_away("duration_min", 1).alias("duration_min"),
        round_half_away("mph", 1).alias("mph"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        airport_flag(F.col("PULocationID"), F.col("DOLocationID"), trip_rules.airport_ids)
        .alias("is_airport_trip"),
        "payment_type",
        payment_label(F.col("payment_type")).alias("payment_label"),
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "airport_fee",
        *more,
    )
    zoned = with_dropoff_zone(
        with_pickup_zone(shaped, dim_zone, "pickup_location_id"),
        dim_zone,
        "dropoff_location_id",
    )
    return zoned.select(*TRIP_FACT_NAMES, *more)
