"""How long cabs wait for their next fare where the last one left them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.expressions import micros_between
from meterline.sources.storage import stored

MINUTE = 60_000_000  # microseconds
HOUR = 60 * MINUTE
EPOCH = dt.datetime(1970, 1, 1)

STEP = ("low", "high", "shift")
UNBOUNDED = 1 << 62


def composed_steps(steps: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Each row's step replaced by all steps of its group up to it, taken in ``order`` as one.

    A step turns a number n into n + ``shift``, but at least ``low`` and at most
    ``high``.  Steps taken one after another are such a step again, so parts of
    a long chain are put together on their own before the whole is known.

    ``steps`` comes from a window over ``keys``, which leaves each group in one
    partition; where it also left the rows in order, they are not sorted again.
    """

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            place = rows.groupby(list(keys), sort=False).cumcount().to_numpy()
            low, high, shift = (rows[c].to_numpy(copy=True) for c in STEP)
            reach = 1  # each row's step covers so many rows of its group by now
            while len(late := np.flatnonzero(place >= reach)):
                early = late - reach
                least, most = (np.minimum(high[late], np.maximum(low[late], n[early] + shift[late])) for n in (low, high))
                low[late], high[late], shift[late] = least, most, shift[early] + shift[late]
                reach *= 2
            rows = rows.assign(low=low, high=high, shift=shift)
            yield rows[len(rows) - len(batch) :]
            last = rows[-1:]

    return steps.sortWithinPartitions(*keys, order).mapInPandas(compose, steps.schema)


def cab_wait_times(trips: DataFrame, patience: int = 30) -> DataFrame:
    """Per dropoff zone and hour of the day: cabs freed, those that got a next fare there, and their mean wait in minutes.

    A pickup takes the cab that has been free longest in its zone; a cab leaves
    after ``patience`` minutes without a fare.  So cabs are taken in the order
    in which they came free, and all that a pickup needs to know is how many of
    them are gone.  It raises that number by one, but at least past the cabs that
    left and at most to those that came: a step that can be composed.

    Time is cut into stretches of a few hours.  Each stretch of a zone is swept on
    its own and numbers its own cabs, first those still waiting from the stretch
    before; a table with one row per zone and stretch carries over how many are
    gone.  So a busy zone is spread over as many tasks as it has stretches.
    """
    limit = patience * MINUTE
    length = max(HOUR, 8 * limit)  # few cabs wait from one stretch into the next, and none longer

    def stretch(at: Column) -> Column:
        return F.call_function("div", at, F.lit(length))

    def event(zone: str, at: Column, seen: Column, wanted: int) -> Column:
        return F.struct(F.col(zone).alias("zone"), seen.alias("stretch"), at.alias("at"), F.lit(wanted).cast("long").alias("wanted"))

    picked, dropped = (micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts) for ts in ("pickup_ts", "dropoff_ts"))
    times = trips.select("pickup_location_id", "dropoff_location_id", picked.alias("picked"), dropped.alias("dropped"))
    picked, dropped = F.col("picked"), F.col("dropped")
    still_there = stretch(dropped + limit)
    events = times.select(
        F.inline(
            F.array(
                event("dropoff_location_id", dropped, stretch(dropped), 0),
                event("dropoff_location_id", dropped, F.when(still_there > stretch(dropped), still_there), 0),
                event("pickup_location_id", picked, stretch(picked), 1),
            )
        )
    ).where("zone IS NOT NULL AND stretch IS NOT NULL")

    is_pickup = F.col("wanted") == 1
    cab = F.when(~is_pickup, 1)
    by_time = Window.partitionBy("zone", "stretch").orderBy("at")
    swept = events.select(
        "*",
        F.count(cab).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("place"),
        F.count(cab).over(by_time.rangeBetween(Window.unboundedPreceding, 0)).alias("came"),
        F.count(cab).over(by_time.rangeBetween(Window.unboundedPreceding, -limit - 1)).alias("left"),
    )
    steps = swept.select(
        "zone", "stretch", "at",
        F.when(is_pickup, 0).otherwise(F.col("place")).alias("cab"),  # its number, or 0 for a pickup
        F.when(is_pickup, F.least(F.col("left") + 1, "came")).otherwise(0).alias("low"),
        F.when(is_pickup, F.col("came")).otherwise(UNBOUNDED).alias("high"),  # a cab that comes free takes no other away
        F.col("wanted").alias("shift"),
    )
    steps = stored(composed_steps(steps, ("zone", "stretch"), "at"), "cabs-and-pickups")

    # From pickup to pickup none of a step's numbers falls, so the largest are those of the whole stretch.
    is_cab, is_new = F.col("cab") > 0, stretch(F.col("at")) == F.col("stretch")
    whole = steps.groupBy("zone", "stretch").agg(
        *[F.max(F.when(~is_cab, F.col(c))).alias(c) for c in STEP], F.count_if(is_cab & is_new).alias("new"), F.count_if(is_cab & ~is_new).alias("waiting")
    )
    by_stretch = Window.partitionBy("zone").orderBy("stretch")
    earlier = F.coalesce(F.sum("new").over(by_stretch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("waiting")
    whole = whole.withColumn("earlier", earlier).where("shift IS NOT NULL").select(
        "zone", "stretch", "earlier", *[(F.col(c) + F.col("earlier")).alias(c) for c in ("low", "high")], "shift"
    )
    gone = F.least("high", F.greatest("low", "shift"))
    carried = composed_steps(whole, ("zone",), "stretch").select(
        "zone", "stretch", (F.lag(gone, 1, 0).over(by_stretch) - F.col("earlier")).alias("carried")
    )

    # The first pickup after which a cab is gone took it, or came after it had left.
    number = F.when(is_cab, F.col("cab")).otherwise(F.least("high", F.greatest("low", F.col("carried") + F.col("shift"))))
    numbered = steps.join(carried, ["zone", "stretch"], "left").withColumn("number", number).where(is_cab | (F.col("number") > F.col("carried")))
    cabs = numbered.groupBy("zone", "stretch", "number").agg(
        F.min(F.when(is_cab, F.col("at"))).alias("at"), F.min(F.when(~is_cab, F.col("at"))).alias("fare_at")
    ).where("at IS NOT NULL")
    wait = F.col("fare_at") - F.col("at")
    wait = F.when(wait <= limit, wait)
    return cabs.groupBy(F.col("zone").alias("dropoff_location_id"), F.expr(f"at div {HOUR} % 24").alias("dropoff_hour")).agg(
        F.count_if(is_new).alias("freed_cabs"),
        F.count(wait).alias("taken_cabs"),
        (F.sum(wait) / F.count(wait) / MINUTE).alias("avg_wait_min"),
    )
