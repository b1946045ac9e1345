"""The zone dimension and the two joins that copy zone names onto trips.

The lookup is a dimension of a few hundred rows, so both joins are broadcast
hash joins: the fact side is never shuffled and the skewed pickup zones do
not matter.  The broadcast hint is only given after the lookup's row count
has been checked against ``MAX_BROADCAST_ZONE_ROWS``; a larger lookup is
joined without a hint and the optimizer picks a shuffle join, with adaptive
execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import MAX_BROADCAST_ZONE_ROWS


class InvalidZoneLookupError(ValueError):
    """The zone lookup has a repeated or NULL LocationID."""


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """``dim_zone``: the lookup's four columns with ``Zone`` renamed ``zone_name``."""
    return lookup.select(
        F.col("LocationID").cast("long").alias("LocationID"),
        "Borough",
        F.col("Zone").alias("zone_name"),
        "service_zone",
    )


def validate_zone_lookup(lookup: DataFrame) -> DataFrame:
    """One row: rows, distinct ids, ids occurring more than once, NULL ids, passes."""
    per_id = lookup.groupBy("LocationID").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count("LocationID").alias("distinct_ids"),
        F.count_if(F.col("LocationID").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("LocationID").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("null_ids"),
    ).withColumn(
        "passes", (F.col("repeated_ids") == 0) & (F.col("null_ids") == 0)
    )


def require_valid_lookup(lookup: DataFrame) -> int:
    """Fail on a repeated or NULL LocationID; return the lookup's row count."""
    check = validate_zone_lookup(lookup).first()
    if not check["passes"]:
        raise InvalidZoneLookupError(
            f"zone lookup rejected: {check['repeated_ids']} repeated and "
            f"{check['null_ids']} NULL LocationID values"
        )
    return int(check["rows"])


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ZONE_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows.

    ``known_rows`` skips the count when the caller has already counted.
    """
    rows = known_rows if known_rows is not None else dim.count()
    return F.broadcast(dim) if rows <= max_rows else dim


def _attach(trips: DataFrame, dim: DataFrame, id_col: str, prefix: str) -> DataFrame:
    role = dim.select(
        F.col("LocationID").alias(f"_{prefix}_zone_id"),
        F.col("zone_name").alias(f"{prefix}_zone"),
        F.col("Borough").alias(f"{prefix}_borough"),
    )
    joined = trips.join(role, F.col(id_col) == F.col(f"_{prefix}_zone_id"), "left")
    return joined.drop(f"_{prefix}_zone_id")


def with_pickup_zone(trips: DataFrame, dim: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Left join of the pickup id to the dimension: adds ``pickup_zone``, ``pickup_borough``.

    ``dim`` is ``dim_zone``; pass it through :func:`sized_broadcast` first.
    Unmatched and NULL ids keep their row with NULL names.
    """
    return _attach(trips, dim, id_col, "pickup")


def with_dropoff_zone(trips: DataFrame, dim: DataFrame, id_col: str = "DOLocationID") -> DataFrame:
    """The same dimension in its dropoff role: adds ``dropoff_zone``, ``dropoff_borough``."""
    return _attach(trips, dim, id_col, "dropoff")
