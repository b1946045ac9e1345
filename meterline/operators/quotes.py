"""Fares quoted before a ride starts, learnt from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.routes import ROUTE, exact_medians
from meterline.sources.storage import stored

ENDS = ("one_end", "other_end")


def _with_ends(trips: DataFrame) -> DataFrame:
    """Trips with their two zones in ascending order, both NULL where either is."""
    known = F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()
    return trips.withColumns({end: F.when(known, pick(*ROUTE)) for end, pick in zip(ENDS, (F.least, F.greatest))})


def upfront_fare_quotes(trips: DataFrame, first_quoted: dt.date = dt.date(2023, 12, 1), zone_weight: int = 20) -> DataFrame:
    """A quote for every trip from ``first_quoted`` on, beside the fare that was metered.

    A quote is the median fare of the earlier trips between the same two zones,
    in either direction.  Few trips say little, so it is averaged with what rides
    from the pickup zone or to the dropoff zone usually cost, the dearer of the
    two, as if that had been seen ``zone_weight`` times.  Zones that are NULL or new
    cost what all trips do.  Only the zones of the quoted trip are looked at.
    Without any earlier trip the quotes are NULL.

    The medians are small tables, one row per pair of zones at most, and are
    stored, so that Spark knows their size when it picks the joins.
    """
    start = F.lit(first_quoted).cast("timestamp_ntz")
    past = _with_ends(trips.where(F.col("pickup_ts") < start).select(*ROUTE, "fare_amount"))
    rides = _with_ends(trips.where(F.col("pickup_ts") >= start).select("pickup_ts", *ROUTE, "fare_amount"))

    def usual(keys: tuple[str, ...], name: str) -> DataFrame:
        known = past.dropna(subset=list(keys))
        return stored(exact_medians(known, keys, "fare_amount").withColumnsRenamed({"median": name, "n": f"{name}_trips"}), name)

    overall = exact_medians(past.withColumn("all", F.lit(0)), ("all",), "fare_amount").first()  # one row
    overall = F.lit(overall.median if overall else None).cast("double")
    for keys, name in ((ENDS, "between"), (ROUTE[:1], "leaving"), (ROUTE[1:], "arriving")):
        rides = rides.join(usual(keys, name), list(keys), "left")
    by_zone = F.greatest(F.coalesce("leaving", overall), F.coalesce("arriving", overall))
    seen = F.coalesce("between_trips", F.lit(0))
    quote = (seen * F.coalesce("between", F.lit(0.0)) + zone_weight * by_zone) / (seen + zone_weight)
    return rides.select("pickup_ts", *ROUTE, "fare_amount", quote.alias("quoted_fare"))
