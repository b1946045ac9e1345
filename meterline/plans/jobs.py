"""Whole jobs: build and store the model, publish the reports, maintain the store.

``build_model`` turns raw trips and the zone lookup into the stored zone
dimension and trip fact and returns a one-row quality report.
``publish_reports`` reads the stored fact and exports the eight dashboard
reports as CSV.  Both replace earlier contents, so reruns are idempotent.

The ``*_job`` style functions at the bottom of this module run a job over a
data folder, writing into a fresh folder under ``spark.checkpoint.dir``, and
return the stored result read back.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import DEFAULT_RULES, DISTANCE_REPORT_MAX_MILES, TripRules
from meterline.operators import audits, cleaning
from meterline.operators import reports as rep
from meterline.operators.fact import build_trips
from meterline.operators.features import with_motion
from meterline.operators.zones import require_valid_lookup, sized_broadcast, zone_dimension
from meterline.plans.tables import TripInputs
from meterline.sources import storage
from meterline.sources.schemas import BILL_COLUMNS
from meterline.sources.trips import scan_trips

MODEL_REPORT_DDL = (
    "raw_rows bigint, zone_rows bigint, trip_rows bigint, removed_rows bigint, "
    "kept_pct double, removed_pct double, first_day date, last_day date, "
    "unmatched_pickups bigint"
)

# Column types of each exported report, used to read a CSV back.
REPORT_SCHEMAS: dict[str, str] = {
    "demand_by_hour_dow": "pickup_dow_num bigint, pickup_day string, pickup_hour bigint, trips bigint, avg_fare double",
    "daily_trend": "pickup_date date, trips bigint, revenue double, avg_fare double",
    "by_borough": "pickup_borough string, trips bigint, total_revenue double, avg_fare double, "
    "avg_distance_mi double, avg_tip_pct_card double",
    "by_zone": "pickup_zone string, pickup_borough string, trips bigint, revenue double, avg_fare double",
    "airport_vs_city": "trip_type string, trips bigint, avg_distance_mi double, avg_duration_min double, "
    "avg_fare double, avg_total double, avg_tip_card double",
    "payment_mix": "payment_label string, trips bigint, pct_of_trips double, avg_fare double, avg_tip double",
    "fare_by_distance": "distance_mi double, trips bigint, avg_fare double, avg_total double, avg_duration_min double",
    "kpi_summary": "total_trips bigint, total_revenue double, avg_fare double, avg_distance_mi double, "
    "avg_duration_min double, avg_mph double, pct_airport_trips double, pct_paid_by_card double",
}


def _round_half_away(x: float, places: int) -> float:
    """Python twin of ``functions.expressions.round_half_away`` for scalars."""
    scaled = abs(x * float(10**places))
    whole = math.floor(scaled)
    if scaled - whole >= 0.5:
        whole += 1
    return math.copysign(whole, x) / float(10**places)


def _pct(part: int, whole: int) -> float | None:
    """``part * 100 / whole`` rounded to one place; None when ``whole`` is 0."""
    if not whole:
        return None
    return _round_half_away(part * 100.0 / whole, 1)


def build_model(
    spark: SparkSession,
    raw: DataFrame,
    lookup: DataFrame,
    model_dir: str,
    trip_rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Store ``dim_zone`` and the trip fact under ``model_dir``; return the quality row.

    The lookup is validated first, so a repeated or NULL LocationID fails the
    job before anything is written.  The fact is built from the stored
    dimension and written partitioned by pickup year-month; the quality
    figures are read from what was stored.
    """
    zone_rows = require_valid_lookup(lookup)
    storage.rebuild_table(zone_dimension(lookup), f"{model_dir}/dim_zone")
    dim = spark.read.parquet(f"{model_dir}/dim_zone")
    trips = build_trips(raw, sized_broadcast(dim, known_rows=zone_rows), trip_rules)
    storage.store_trips(trips, f"{model_dir}/trips")

    fact = storage.read_trips(spark, f"{model_dir}/trips")
    raw_rows = raw.count()
    stats = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("pickup_date").alias("first_day"),
        F.max("pickup_date").alias("last_day"),
        F.count_if(F.col("pickup_borough").isNull()).alias("unmatched"),
    ).first()
    trip_rows = int(stats["n"])
    removed = raw_rows - trip_rows
    row = (
        raw_rows,
        zone_rows,
        trip_rows,
        removed,
        _pct(trip_rows, raw_rows),
        _pct(removed, raw_rows),
        stats["first_day"],
        stats["last_day"],
        int(stats["unmatched"]),
    )
    return spark.createDataFrame([row], MODEL_REPORT_DDL)


def publish_reports(spark: SparkSession, model_dir: str, out_dir: str,
                    parallel_reports: int = 4) -> DataFrame:
    """Export the eight dashboard reports of the stored fact as CSV.

    Each report is computed from the stored fact (column pruning limits
    each scan to the columns it needs), written as one CSV file in its own
    folder under ``out_dir`` replacing any earlier export, and counted from
    the written file.  Returns one row per report with its row count.

    The reports are independent Spark jobs, so up to ``parallel_reports`` of
    them are submitted at once from separate threads and share the
    executors instead of queuing; each write still commits on its own.
    """
    fact = storage.read_trips(spark, f"{model_dir}/trips")

    def publish(name: str) -> int:
        path = f"{out_dir}/{name}"
        storage.export_csv(rep.DASHBOARD_REPORTS[name](fact), path)
        return storage.read_csv_report(spark, path, REPORT_SCHEMAS[name]).count()

    names = list(rep.DASHBOARD_REPORTS)
    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        written = list(pool.map(publish, names))
    return spark.createDataFrame(list(zip(names, written)), "report string, rows bigint")


# The trips and the revenue column of each report; None where it shows no revenue.
REPORT_TOTALS: dict[str, tuple[str, str | None]] = {
    "demand_by_hour_dow": ("trips", None),
    "daily_trend": ("trips", "revenue"),
    "by_borough": ("trips", "total_revenue"),
    "by_zone": ("trips", "revenue"),
    "airport_vs_city": ("trips", None),
    "payment_mix": ("trips", None),
    "fare_by_distance": ("trips", None),
    "kpi_summary": ("total_trips", "total_revenue"),
}


def reconcile_reports(spark: SparkSession, model_dir: str, reports_dir: str) -> DataFrame:
    """Check exported reports against the stored trip fact; one row per report.

    Trips must match exactly.  Revenue was rounded to whole dollars in every
    row, so it may differ by half a dollar per row and a little for the
    rounding of the sums themselves.  Nothing is written.
    """
    fact = storage.read_trips(spark, f"{model_dir}/trips").agg(
        F.count(F.lit(1)).alias("all_trips"),
        F.count_if(F.col("trip_distance") <= DISTANCE_REPORT_MAX_MILES).alias("short_trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("fact_revenue"),
    ).first()
    found = []
    for name, (trips, revenue) in REPORT_TOTALS.items():
        exported = storage.read_csv_report(spark, f"{reports_dir}/{name}", REPORT_SCHEMAS[name])
        found.append(exported.agg(
            F.lit(name).alias("report"),
            F.coalesce(F.sum(trips), F.lit(0)).alias("report_trips"),
            F.lit(fact.short_trips if name == "fare_by_distance" else fact.all_trips).cast("long").alias("expected_trips"),
            (F.coalesce(F.sum(revenue), F.lit(0.0)) if revenue else F.lit(None).cast("double")).alias("report_revenue"),
            F.lit(fact.fact_revenue).alias("fact_revenue"),
            F.count(F.lit(1)).alias("rows"),
        ))
    close = F.abs(F.col("report_revenue") - F.col("fact_revenue")) <= 0.51 * F.col("rows")
    agrees = (F.col("report_trips") == F.col("expected_trips")) & F.coalesce(close, F.lit(True))
    return reduce(DataFrame.unionAll, found).withColumn("agrees", agrees).drop("rows")


# Jobs over a data folder ------------------------------------------------------

def zone_lookup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lookup, store it as ``dim_zone`` and read it back."""
    inputs = TripInputs(spark, data_dir)
    lookup = inputs.lookup()
    require_valid_lookup(lookup)
    path = f"{storage.run_folder(spark, 'dim_zone')}/dim_zone"
    storage.rebuild_table(zone_dimension(lookup), path)
    return spark.read.parquet(path)


def build_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job over a data folder into a fresh model folder."""
    inputs = TripInputs(spark, data_dir)
    return build_model(spark, inputs.raw(), inputs.lookup(), storage.run_folder(spark, "model"))


def store_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and read it back."""
    inputs = TripInputs(spark, data_dir)
    path = f"{storage.run_folder(spark, 'store')}/trips"
    storage.store_trips(inputs.trips(), path)
    return storage.read_trips(spark, path)


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model, then publish its eight reports; returns the report list."""
    inputs = TripInputs(spark, data_dir)
    root = storage.run_folder(spark, "publish")
    build_model(spark, inputs.raw(), inputs.lookup(), f"{root}/model")
    return publish_reports(spark, f"{root}/model", f"{root}/reports")


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``by_borough`` and read the CSV back."""
    report = rep.by_borough(TripInputs(spark, data_dir).trips())
    path = f"{storage.run_folder(spark, 'export')}/by_borough"
    storage.export_csv(report, path)
    return storage.read_csv_report(spark, path, REPORT_SCHEMAS["by_borough"])


# SQL a dashboard analyst runs against the stored model: revenue and trips per
# service area of the pickup zone.
SERVICE_ZONE_REVENUE_SQL = """
SELECT z.service_zone,
       COUNT(*) AS trips,
       ROUND(SUM(CAST(t.total_amount AS DECIMAL(18, 2))), 0) AS revenue
FROM trips t
LEFT JOIN dim_zone z ON t.pickup_location_id = z.LocationID
GROUP BY z.service_zone
ORDER BY trips DESC, z.service_zone
"""


def query_stored_tables(spark: SparkSession, data_dir: str, sql: str = SERVICE_ZONE_REVENUE_SQL) -> DataFrame:
    """Build the model, then run ``sql`` read-only over its stored tables."""
    inputs = TripInputs(spark, data_dir)
    model = storage.run_folder(spark, "model")
    build_model(spark, inputs.raw(), inputs.lookup(), model)
    return storage.query_stored_tables(spark, model, sql)


def replace_month_partition(spark: SparkSession, data_dir: str, month: str = "2023-11") -> DataFrame:
    """Store the fact, then rebuild only one pickup-month partition from all raw files.

    The rebuilt rows are the fact rows picked up in ``month``; the pickup
    test is a range on the raw pickup time, which reaches the Parquet
    reader as a pushed filter.
    """
    inputs = TripInputs(spark, data_dir)
    path = f"{storage.run_folder(spark, 'replace')}/trips"
    storage.store_trips(inputs.trips(), path)
    year, mon = (int(p) for p in month.split("-"))
    start = f"{year:04d}-{mon:02d}-01 00:00:00"
    end = f"{year + (mon == 12):04d}-{mon % 12 + 1:02d}-01 00:00:00"
    pickup = F.col("tpep_pickup_datetime")
    raw_month = inputs.raw().where(
        (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz"))
    )
    rebuilt = build_trips(raw_month, inputs.dim_zone(), inputs.trip_rules)
    storage.replace_month_partition(rebuilt, path, month)
    return storage.read_trips(spark, path)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw trip with its failed rules to a quarantine table."""
    inputs = TripInputs(spark, data_dir)
    path = f"{storage.run_folder(spark, 'quarantine')}/quarantine"
    storage.rebuild_table(cleaning.quarantine_rows(with_motion(inputs.raw()), inputs.trip_rules), path)
    return spark.read.parquet(path)


def reconcile_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model, publish its reports, and check the exported files against the stored fact."""
    inputs = TripInputs(spark, data_dir)
    root = storage.run_folder(spark, "reconcile")
    build_model(spark, inputs.raw(), inputs.lookup(), f"{root}/model")
    publish_reports(spark, f"{root}/model", f"{root}/reports")
    return reconcile_reports(spark, f"{root}/model", f"{root}/reports")


def store_distinct_rides(raw: DataFrame, path: str) -> DataFrame:
    """Store every ride once under ``path/rides`` and what was left out under ``path/surplus``; return the rides.

    Both replace earlier contents.  The surplus table counts, per ride and
    monthly file, the rows beyond the first, for review.
    """
    spark = raw.sparkSession
    storage.rebuild_table(audits.ride_copies(raw), f"{path}/rides")
    rides = spark.read.parquet(f"{path}/rides")
    storage.rebuild_table(audits.surplus_copies(rides), f"{path}/surplus")
    return rides.drop("files")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw trips with every ride once, and the surplus copies apart."""
    return store_distinct_rides(TripInputs(spark, data_dir).raw(), storage.run_folder(spark, "rides"))


def reconcile_charges(bills: DataFrame, review_path: str) -> DataFrame:
    """Store every bill that doesn't add up, with its gap, for review; return the counts per file and vendor."""
    judged = audits.with_bill_gap(bills)
    storage.rebuild_table(judged.where(F.col("gap_cents") != 0), review_path)
    return audits.charge_reconciliation(judged)


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the charges of all raw trips, refunds and repeats included."""
    bills = scan_trips(spark, TripInputs(spark, data_dir).trip_paths, BILL_COLUMNS)
    return reconcile_charges(bills, f"{storage.run_folder(spark, 'charges')}/review")
