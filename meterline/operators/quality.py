"""Data-quality checks on the raw input, the zone lookup and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.expressions import exact_avg, round_half_away
from meterline.sources.schemas import RAW_TRIP_COLUMNS
from meterline.sources.trips import _resolve


def row_counts(raw: DataFrame, dim_zone: DataFrame, trips: DataFrame) -> DataFrame:
    """Rows of the raw input, the zone dimension and the trip fact."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )

    return one(raw, "raw").unionByName(one(dim_zone, "dim_zone")).unionByName(one(trips, "trips"))


def sanity_profile(trips: DataFrame) -> DataFrame:
    """Date range and mean miles, minutes, fare and speed of the fact."""
    return trips.agg(
        F.min("pickup_date").alias("first_day"),
        F.max("pickup_date").alias("last_day"),
        round_half_away(exact_avg("trip_distance"), 2).alias("avg_miles"),
        round_half_away(exact_avg("duration_min"), 1).alias("avg_minutes"),
        round_half_away(exact_avg("fare_amount"), 2).alias("avg_fare"),
        round_half_away(exact_avg("mph"), 1).alias("avg_mph"),
    )


def unmatched_pickups(trips: DataFrame) -> DataFrame:
    """Fact rows whose pickup borough is NULL (NULL or unknown pickup id)."""
    return trips.agg(F.count_if(F.col("pickup_borough").isNull()).alias("unmatched_pickups"))


def ingest_audit(raw: DataFrame) -> DataFrame:
    """Rows per delivering source file plus a total row with ``source_file`` NULL.

    ``rollup`` produces the per-file rows and the grand total in one
    aggregation.
    """
    return (
        raw.rollup("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.asc_nulls_last("source_file"))
    )


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows and rows repeating another row.

    The first aggregation groups on all columns (NULLs compare equal in a
    grouping key), so each distinct row becomes one small group; the second
    counts those groups per file.  Both aggregations combine map-side.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("source_file")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .orderBy("source_file")
    )


def late_row_report(raw: DataFrame, year: int = 2023) -> DataFrame:
    """Per source file: rows picked up in, before or after the file's month.

    The month of a file is the ``YYYY-MM`` in its name.  Rows are first
    counted per file and pickup month (``year * 12 + month``), which map-side
    aggregation shrinks to a handful of rows per file; the file name is
    parsed and the months classified only on those counts.
    """
    ts = F.col("tpep_pickup_datetime")
    per_month = raw.groupBy(
        "source_file",
        (F.year(ts) * F.lit(12) + F.month(ts)).alias("pick_idx"),
        F.year(ts).alias("pick_year"),
    ).agg(F.count(F.lit(1)).alias("n"))
    file_ym = F.regexp_extract(F.col("source_file"), r"(\d{4})-(\d{2})", 0)
    file_idx = (
        F.substring(file_ym, 1, 4).try_cast("int") * F.lit(12) + F.substring(file_ym, 6, 2).try_cast("int")
    )
    pick = F.col("pick_idx")
    in_year = F.col("pick_year") == F.lit(year)
    same = F.coalesce(pick == file_idx, F.lit(False))

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return (
        per_month.groupBy("source_file")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            total(same).alias("in_month_rows"),
            total(in_year & (pick < file_idx)).alias("earlier_2023_rows"),
            total(in_year & (pick > file_idx)).alias("later_2023_rows"),
            total(pick.isNotNull() & ~in_year & ~same).alias("other_year_rows"),
            total(pick.isNull()).alias("null_pickup_rows"),
        )
        .orderBy("source_file")
    )


def schema_drift_rows(table: str, stored: DataFrame) -> list[tuple]:
    """Rows of the schema drift report for one stored trip table.

    Reads only the table's schema: the stored name and type of each required
    column and whether it must be cast to the declared type.
    """
    out = []
    for name, dtype in RAW_TRIP_COLUMNS:
        found = _resolve(stored, name)
        if found is None:
            out.append((table, name, None, None, dtype.simpleString(), None))
        else:
            st = stored.schema[found].dataType
            out.append(
                (table, name, found, st.simpleString(), dtype.simpleString(), st != dtype)
            )
    return out


SCHEMA_DRIFT_DDL = (
    "source_table string, column string, stored_name string, stored_type string, "
    "declared_type string, needs_cast boolean"
)


def _trips_per_zone_end(trips: DataFrame) -> DataFrame:
    """Trips per zone id at each end, from one pass over the fact.

    Each trip is emitted once per end and aggregated per id; partial
    aggregation collapses a hot zone inside each task before the shuffle.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("dropoff_location_id").alias("id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("pu").cast("long").alias("pickup_trips"),
        F.sum("do").cast("long").alias("dropoff_trips"),
    )


def unmatched_zone_ids(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zone ids used by fact trips with no lookup row, with trips per end.

    Ids are aggregated first and then anti-joined to the lookup.  NULL ids
    are kept as one group with ``location_id`` NULL.
    """
    per_id = _trips_per_zone_end(trips)
    ids = lookup.select(F.col("LocationID").alias("_lid"))
    unmatched = per_id.join(ids, per_id["id"] == ids["_lid"], "left_anti")
    return unmatched.select(
        F.col("id").alias("location_id"), "pickup_trips", "dropoff_trips"
    ).orderBy(F.asc_nulls_last("location_id"))


def zone_activity(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Every lookup zone with its pickup and dropoff trip counts, zeros kept.

    Counts come from one pass over the fact, aggregated per id, so the join
    is between the dimension and at most one row per id.
    """
    per_id = _trips_per_zone_end(trips).withColumnRenamed("id", "LocationID")
    return (
        dim_zone.select("LocationID", "Borough", "zone_name")
        .join(per_id, "LocationID", "left")
        .select(
            "LocationID",
            "Borough",
            "zone_name",
            F.coalesce("pickup_trips", F.lit(0)).cast("long").alias("pickup_trips"),
            F.coalesce("dropoff_trips", F.lit(0)).cast("long").alias("dropoff_trips"),
        )
        .orderBy("LocationID")
    )
