"""Declared schemas of the raw trip table, the zone lookup and the trip fact."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of the monthly trip files that the jobs use, in order, with the
# type every physical layout is brought to.  Other columns are dropped.
RAW_TRIP_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("airport_fee", DoubleType()),
    ("source_file", StringType()),
)

# The parts that make up a bill's total_amount.
BILL_PARTS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

BILL_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("VendorID", LongType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    *((name, DoubleType()) for name in (*BILL_PARTS, "total_amount")),
    ("source_file", StringType()),
)

# Raw trips with the meter's vendor and rate code, and with the charges that are set by law.
RATED_TRIP_COLUMNS = (*RAW_TRIP_COLUMNS, ("VendorID", LongType()), ("RatecodeID", LongType()))
CHARGED_TRIP_COLUMNS = (*RAW_TRIP_COLUMNS, ("mta_tax", DoubleType()), ("improvement_surcharge", DoubleType()))

RAW_TRIP_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_TRIP_COLUMNS])

ZONE_LOOKUP_SCHEMA = StructType(
    [
        StructField("LocationID", LongType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

DIM_ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", LongType(), True),
        StructField("Borough", StringType(), True),
        StructField("zone_name", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

# The 25 columns of the trip fact, in stored order.
TRIP_FACT_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("pickup_ts", TimestampNTZType()),
    ("dropoff_ts", TimestampNTZType()),
    ("pickup_date", DateType()),
    ("pickup_hour", LongType()),
    ("pickup_day", StringType()),
    ("pickup_dow_num", LongType()),
    ("pickup_month", StringType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("duration_min", DoubleType()),
    ("mph", DoubleType()),
    ("pickup_location_id", LongType()),
    ("pickup_zone", StringType()),
    ("pickup_borough", StringType()),
    ("dropoff_location_id", LongType()),
    ("dropoff_zone", StringType()),
    ("dropoff_borough", StringType()),
    ("is_airport_trip", BooleanType()),
    ("payment_type", LongType()),
    ("payment_label", StringType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("airport_fee", DoubleType()),
)

TRIP_FACT_SCHEMA = StructType([StructField(n, t, True) for n, t in TRIP_FACT_COLUMNS])
TRIP_FACT_NAMES: tuple[str, ...] = tuple(n for n, _ in TRIP_FACT_COLUMNS)

# Fact columns that follow from the others: trips that are equal without them are equal.
DERIVED_TRIP_COLUMNS: tuple[str, ...] = (
    "pickup_date", "pickup_hour", "pickup_day", "pickup_dow_num", "pickup_month", "duration_min", "mph",
    "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "is_airport_trip", "payment_label",
)

# Storage-only partition column of the stored fact: pickup year-month.
PARTITION_COLUMN = "pickup_ym"
