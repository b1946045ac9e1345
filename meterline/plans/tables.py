"""Where a folder of input tables keeps the trip files and the zone lookup.

A data folder holds the trip records in one or more physical layouts and the
zone lookup.  :class:`TripInputs` turns such a folder into the raw trip
table, the validated zone dimension and the trip fact, which every query in
``meterline.plans`` starts from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from meterline.config import DEFAULT_RULES, MAX_BROADCAST_ZONE_ROWS, TripRules
from meterline.operators.fact import build_trips
from meterline.operators.features import with_motion
from meterline.operators.zones import require_valid_lookup, sized_broadcast, zone_dimension
from meterline.sources.schemas import RAW_TRIP_COLUMNS
from meterline.sources.trips import scan_trips, scan_zones

# File names of the input tables inside a data folder: the monthly trip
# records in their earlier and later layouts, and the zone lookup.
TRIP_TABLE_FILES: tuple[str, ...] = ("trip_records.parquet", "trip_records_v2.parquet")
ZONE_TABLE_FILE = "taxi_zones.parquet"
# Amounts of the charges set by law, with the zones and days on which they hold.
RATE_TABLE_FILE = "charge_rates.parquet"


@dataclass
class TripInputs:
    """The input tables of one data folder."""

    spark: SparkSession
    data_dir: str
    trip_rules: TripRules = DEFAULT_RULES

    @property
    def trip_paths(self) -> list[str]:
        base = self.data_dir.rstrip("/")
        return [f"{base}/{name}" for name in TRIP_TABLE_FILES]

    @property
    def zone_path(self) -> str:
        return f"{self.data_dir.rstrip('/')}/{ZONE_TABLE_FILE}"

    def raw(self, columns: Sequence[tuple[str, DataType]] = RAW_TRIP_COLUMNS) -> DataFrame:
        """All raw trips of every layout, in the declared schema."""
        return scan_trips(self.spark, self.trip_paths, columns)

    def charge_rates(self) -> DataFrame:
        """What each legal charge amounts to, where and when."""
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{RATE_TABLE_FILE}")

    def moving(self) -> DataFrame:
        """Raw trips with duration and speed."""
        return with_motion(self.raw())

    @cached_property
    def _lookup(self) -> DataFrame:
        return scan_zones(self.spark, self.zone_path)

    def lookup(self) -> DataFrame:
        """The zone lookup; one scan handle is shared by validation and joins."""
        return self._lookup

    @cached_property
    def _validated_zone_rows(self) -> int:
        return require_valid_lookup(self.lookup())

    def dim_zone(self) -> DataFrame:
        """The validated zone dimension, broadcast-hinted after its size is checked.

        The lookup is validated once per ``TripInputs``; a repeated or NULL
        LocationID raises before any trip is read.  Ids are unique by then;
        dropping duplicates tells the optimizer so, and it leaves out the zone
        joins of queries that read no zone name.
        """
        rows = self._validated_zone_rows
        dim = zone_dimension(self.lookup())
        if rows <= MAX_BROADCAST_ZONE_ROWS:
            dim = dim.coalesce(1)  # small enough to need no shuffle
        return sized_broadcast(dim.dropDuplicates(["LocationID"]), known_rows=rows)

    def trips(self) -> DataFrame:
        """The 25-column trip fact, built on the fly from the raw tables."""
        return build_trips(self.raw(), self.dim_zone(), self.trip_rules)
