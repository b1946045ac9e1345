"""Reference SQL for the trip model, written for DuckDB.

Each constant states in plain SQL what one query returns, over views named
``trip_records``, ``trip_records_v2`` and ``taxi_zones``.  The tests run the
Spark query and the SQL on the same tables and compare the results, so the
constants are an independent second statement of every definition: cleaning
rules, rounding, exact sums and the report groupings.

Conventions shared with the Spark code:

* ``round(x, n)`` is ``round(x * 10^n) / 10^n`` on doubles, halves away
  from zero.
* Sums and means of stored doubles are taken in whole units of 2^-52, so they
  are exact and don't depend on the order of addition.
"""

from __future__ import annotations


def _rnd(expr: str, places: int) -> str:
    if places == 0:
        return f"round(CAST({expr} AS DOUBLE))"
    factor = f"CAST({10**places} AS DOUBLE)"
    return f"(round(CAST({expr} AS DOUBLE) * {factor}) / {factor})"


def _exact_parts(col: str) -> tuple[str, str]:
    """The whole and the fractional part of an exact sum of stored doubles, counted in units of 2^-52."""
    units = f"SUM(CAST(({col}) * 4503599627370496.0::DOUBLE AS HUGEINT))"
    return f"({units} // 4503599627370496)", f"(({units} % 4503599627370496)::DOUBLE / 4503599627370496.0::DOUBLE)"


def _xsum(col: str) -> str:
    whole, fraction = _exact_parts(col)
    return f"({whole}::DOUBLE + {fraction})"


def _xavg(col: str) -> str:
    whole, fraction = _exact_parts(col)
    n = f"COUNT({col})"
    return f"(({whole} - {whole} % {n})::DOUBLE / {n} + (({whole} % {n})::DOUBLE + {fraction}) / {n})"


def _pct(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST({whole} AS DOUBLE), 0))"


_RAW_COLUMNS = """
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(PULocationID AS BIGINT) AS PULocationID,
    CAST(DOLocationID AS BIGINT) AS DOLocationID,
    CAST(payment_type AS BIGINT) AS payment_type,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(airport_fee AS DOUBLE) AS airport_fee,
    CAST(source_file AS VARCHAR) AS source_file"""

_RULE_F1 = ("coalesce(tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' "
            "AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00', false)")
_RULE_F2 = "coalesce(trip_distance > 0 AND trip_distance < 100, false)"
_RULE_F3 = "coalesce(fare_amount > 0 AND total_amount > 0, false)"
_RULE_F4 = "coalesce(duration_min >= 1 AND duration_min <= 180, false)"
_RULE_F5 = "coalesce(mph > 0 AND mph <= 80, false)"
_KEEP = f"({_RULE_F1} AND {_RULE_F2} AND {_RULE_F3} AND {_RULE_F4} AND {_RULE_F5})"

# Common table expressions: raw trips of both layouts, motion columns, fact.
_CTES = f"""
raw AS (
  SELECT {_RAW_COLUMNS} FROM trip_records
  UNION ALL
  SELECT {_RAW_COLUMNS} FROM trip_records_v2
),
secs AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                      date_trunc('second', tpep_dropoff_datetime)) AS dur_sec
  FROM raw
),
motion AS (
  SELECT *, CAST(dur_sec AS DOUBLE) / 60.0::DOUBLE AS duration_min,
         trip_distance / (CAST(NULLIF(dur_sec, 0) AS DOUBLE) / 3600.0::DOUBLE) AS mph
  FROM secs
),
kept AS (SELECT * FROM motion WHERE {_KEEP}),
fact AS (
  SELECT k.tpep_pickup_datetime AS pickup_ts,
         k.tpep_dropoff_datetime AS dropoff_ts,
         CAST(k.tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(k.tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
         dayname(k.tpep_pickup_datetime) AS pickup_day,
         CAST(isodow(k.tpep_pickup_datetime) AS BIGINT) AS pickup_dow_num,
         monthname(k.tpep_pickup_datetime) AS pickup_month,
         k.passenger_count,
         k.trip_distance,
         {_rnd('k.duration_min', 1)} AS duration_min,
         {_rnd('k.mph', 1)} AS mph,
         k.PULocationID AS pickup_location_id,
         pz.Zone AS pickup_zone,
         pz.Borough AS pickup_borough,
         k.DOLocationID AS dropoff_location_id,
         dz.Zone AS dropoff_zone,
         dz.Borough AS dropoff_borough,
         (k.PULocationID IN (1, 132, 138) OR k.DOLocationID IN (1, 132, 138)) AS is_airport_trip,
         k.payment_type,
         CASE k.payment_type WHEN 1 THEN 'Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
              WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_label,
         k.fare_amount, k.tip_amount, k.tolls_amount, k.total_amount, k.airport_fee
  FROM kept k
  LEFT JOIN taxi_zones pz ON k.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON k.DOLocationID = dz.LocationID
)"""

SCAN_TRIPS_SQL = f"WITH {_CTES} SELECT * FROM raw"

SCAN_MONTHS_SQL = (
    f"WITH {_CTES} SELECT * FROM raw WHERE source_file IN "
    "('yellow_tripdata_2023-03.parquet', 'yellow_tripdata_2023-11.parquet')"
)

WITH_MOTION_SQL = f"WITH {_CTES} SELECT * FROM motion"

WITH_CALENDAR_SQL = f"""WITH {_CTES}
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       dayname(tpep_pickup_datetime) AS pickup_day,
       CAST(isodow(tpep_pickup_datetime) AS BIGINT) AS pickup_dow_num,
       monthname(tpep_pickup_datetime) AS pickup_month
FROM raw"""

WITH_AIRPORT_FLAG_SQL = f"""WITH {_CTES}
SELECT *, (PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)) AS is_airport_trip
FROM raw"""

WITH_PAYMENT_LABEL_SQL = f"""WITH {_CTES}
SELECT *, CASE payment_type WHEN 1 THEN 'Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
               WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_label
FROM raw"""

WITH_PICKUP_ZONE_SQL = f"""WITH {_CTES}
SELECT r.*, z.Zone AS pickup_zone, z.Borough AS pickup_borough
FROM raw r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID"""

WITH_DROPOFF_ZONE_SQL = f"""WITH {_CTES}
SELECT r.*, z.Zone AS dropoff_zone, z.Borough AS dropoff_borough
FROM raw r LEFT JOIN taxi_zones z ON r.DOLocationID = z.LocationID"""

FILTER_PERIOD_SQL = f"WITH {_CTES} SELECT * FROM motion WHERE {_RULE_F1}"
FILTER_DISTANCE_SQL = f"WITH {_CTES} SELECT * FROM motion WHERE {_RULE_F2}"
FILTER_PAID_SQL = f"WITH {_CTES} SELECT * FROM motion WHERE {_RULE_F3}"
FILTER_DURATION_SQL = f"WITH {_CTES} SELECT * FROM motion WHERE {_RULE_F4}"
FILTER_SPEED_SQL = f"WITH {_CTES} SELECT * FROM motion WHERE {_RULE_F5}"
CLEAN_TRIPS_SQL = f"WITH {_CTES} SELECT * FROM kept"

RETENTION_REPORT_SQL = f"""WITH {_CTES},
c AS (SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {_KEEP}) AS kept_rows FROM motion)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(kept_rows AS BIGINT) AS kept_rows,
       CAST(raw_rows - kept_rows AS BIGINT) AS removed_rows,
       {_rnd(_pct('kept_rows', 'raw_rows'), 1)} AS kept_pct,
       {_rnd(_pct('raw_rows - kept_rows', 'raw_rows'), 1)} AS removed_pct
FROM c"""

_RULE_ROWS = (
    ("F1", "pickup in [2023-01-01 00:00:00, 2024-01-01 00:00:00)", _RULE_F1),
    ("F2", "0 < trip_distance < 100 miles", _RULE_F2),
    ("F3", "fare_amount > 0 and total_amount > 0", _RULE_F3),
    ("F4", "1 <= duration_min <= 180", _RULE_F4),
    ("F5", "0 < mph <= 80", _RULE_F5),
)

_FAILS = " + ".join(f"CAST(NOT {rule} AS INTEGER)" for _, _, rule in _RULE_ROWS)

REJECTIONS_PER_RULE_SQL = f"WITH {_CTES},\nf AS (SELECT *, {_FAILS} AS n_failed FROM motion)\n" + "\nUNION ALL\n".join(
    f"SELECT '{code}' AS rule, '{desc}' AS description, "
    f"CAST(COUNT(*) FILTER (WHERE NOT {rule}) AS BIGINT) AS failed_rows, "
    f"CAST(COUNT(*) FILTER (WHERE NOT {rule} AND n_failed = 1) AS BIGINT) AS only_rule_rows FROM f"
    for code, desc, rule in _RULE_ROWS
)

QUARANTINE_REJECTED_TRIPS_SQL = f"""WITH {_CTES}
SELECT * EXCLUDE (dur_sec, duration_min, mph),
       list_filter([{", ".join(f"CASE WHEN NOT {rule} THEN '{code}' END" for code, _, rule in _RULE_ROWS)}],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM motion WHERE NOT {_KEEP}"""

BUILD_TRIPS_SQL = f"WITH {_CTES} SELECT * FROM fact"

CAP_DISTANCE_SQL = f"WITH {_CTES} SELECT * FROM fact WHERE trip_distance <= 30"

DEMAND_BY_HOUR_DOW_SQL = f"""WITH {_CTES}
SELECT pickup_dow_num, pickup_day, pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare
FROM fact GROUP BY pickup_dow_num, pickup_day, pickup_hour
ORDER BY pickup_dow_num, pickup_hour"""

DAILY_TREND_SQL = f"""WITH {_CTES}
SELECT pickup_date, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare
FROM fact GROUP BY pickup_date ORDER BY pickup_date"""

BY_BOROUGH_SQL = f"""WITH {_CTES}
SELECT pickup_borough, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS total_revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       {_rnd("AVG(CASE WHEN payment_type = 1 THEN tip_amount / NULLIF(fare_amount, 0) * 100.0::DOUBLE END)", 1)}
         AS avg_tip_pct_card
FROM fact GROUP BY pickup_borough ORDER BY trips DESC, pickup_borough"""

BY_ZONE_SQL = f"""WITH {_CTES}
SELECT pickup_zone, pickup_borough, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare
FROM fact GROUP BY pickup_zone, pickup_borough
ORDER BY trips DESC, pickup_zone, pickup_borough"""

TOP_PICKUP_ZONES_SQL = BY_ZONE_SQL + "\nLIMIT 6"

AIRPORT_VS_CITY_SQL = f"""WITH {_CTES}
SELECT CASE WHEN is_airport_trip THEN 'Airport trip' ELSE 'City trip' END AS trip_type,
       CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('total_amount'), 2)} AS avg_total,
       {_rnd(_xavg('CASE WHEN payment_type = 1 THEN tip_amount END'), 2)} AS avg_tip_card
FROM fact GROUP BY is_airport_trip"""

PAYMENT_MIX_SQL = f"""WITH {_CTES},
g AS (SELECT payment_label, COUNT(*) AS trips, {_xavg('fare_amount')} AS fare,
             {_xavg('tip_amount')} AS tip FROM fact GROUP BY payment_label)
SELECT payment_label, CAST(trips AS BIGINT) AS trips,
       {_rnd(_pct('trips', 'SUM(trips) OVER ()'), 1)} AS pct_of_trips,
       {_rnd('fare', 2)} AS avg_fare, {_rnd('tip', 2)} AS avg_tip
FROM g ORDER BY trips DESC, payment_label"""

FARE_BY_DISTANCE_SQL = f"""WITH {_CTES}
SELECT {_rnd('trip_distance', 0)} AS distance_mi, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('total_amount'), 2)} AS avg_total,
       {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min
FROM fact WHERE trip_distance <= 30 GROUP BY 1 ORDER BY 1"""

KPI_SUMMARY_SQL = f"""WITH {_CTES}
SELECT CAST(COUNT(*) AS BIGINT) AS total_trips,
       {_rnd(_xsum('total_amount'), 0)} AS total_revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min,
       {_rnd(_xavg('mph'), 1)} AS avg_mph,
       {_rnd(_pct('COUNT(*) FILTER (WHERE is_airport_trip)', 'COUNT(*)'), 1)} AS pct_airport_trips,
       {_rnd(_pct('COUNT(*) FILTER (WHERE payment_type = 1)', 'COUNT(*)'), 1)} AS pct_paid_by_card
FROM fact"""

ROW_COUNTS_SQL = f"""WITH {_CTES}
SELECT 'raw' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM raw
UNION ALL SELECT 'dim_zone', CAST(COUNT(*) AS BIGINT) FROM taxi_zones
UNION ALL SELECT 'trips', CAST(COUNT(*) AS BIGINT) FROM fact"""

SANITY_PROFILE_SQL = f"""WITH {_CTES}
SELECT MIN(pickup_date) AS first_day, MAX(pickup_date) AS last_day,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_miles,
       {_rnd(_xavg('duration_min'), 1)} AS avg_minutes,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('mph'), 1)} AS avg_mph
FROM fact"""

UNMATCHED_PICKUPS_SQL = f"""WITH {_CTES}
SELECT CAST(COUNT(*) FILTER (WHERE pickup_borough IS NULL) AS BIGINT) AS unmatched_pickups FROM fact"""

INGEST_AUDIT_SQL = f"""WITH {_CTES}
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows FROM raw GROUP BY source_file
UNION ALL SELECT NULL, CAST(COUNT(*) AS BIGINT) FROM raw"""

DUPLICATE_TRIP_REPORT_SQL = f"""WITH {_CTES}
SELECT source_file, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT source_file, n FROM (
        SELECT *, COUNT(*) AS n FROM raw GROUP BY ALL)) GROUP BY source_file
ORDER BY source_file"""

LATE_ROW_REPORT_SQL = f"""WITH {_CTES},
r AS (SELECT *, year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS p,
             CAST(substr(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 0), 1, 4) AS INTEGER) * 12
             + CAST(substr(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 0), 6, 2) AS INTEGER) AS f,
             year(tpep_pickup_datetime) = 2023 AS y FROM raw)
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE p = f) AS BIGINT) AS in_month_rows,
       CAST(COUNT(*) FILTER (WHERE y AND p < f) AS BIGINT) AS earlier_2023_rows,
       CAST(COUNT(*) FILTER (WHERE y AND p > f) AS BIGINT) AS later_2023_rows,
       CAST(COUNT(*) FILTER (WHERE NOT y AND p <> f) AS BIGINT) AS other_year_rows,
       CAST(COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS null_pickup_rows
FROM r GROUP BY source_file ORDER BY source_file"""

ZONE_LOOKUP_DIMENSION_SQL = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone AS zone_name, service_zone
FROM taxi_zones"""

VALIDATE_ZONE_LOOKUP_SQL = """
WITH g AS (SELECT LocationID, COUNT(*) AS n FROM taxi_zones GROUP BY LocationID)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       CAST(COUNT(LocationID) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) FILTER (WHERE LocationID IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
       CAST(COALESCE(SUM(n) FILTER (WHERE LocationID IS NULL), 0) AS BIGINT) AS null_ids,
       (COUNT(*) FILTER (WHERE LocationID IS NOT NULL AND n > 1) = 0
        AND COALESCE(SUM(n) FILTER (WHERE LocationID IS NULL), 0) = 0) AS passes
FROM g"""

UNMATCHED_ZONE_IDS_SQL = f"""WITH {_CTES},
e AS (SELECT pickup_location_id AS id, 1 AS pu, 0 AS dr FROM fact
      UNION ALL SELECT dropoff_location_id, 0, 1 FROM fact)
SELECT id AS location_id, CAST(SUM(pu) AS BIGINT) AS pickup_trips, CAST(SUM(dr) AS BIGINT) AS dropoff_trips
FROM e WHERE id IS NULL OR id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY id ORDER BY id"""

ZONE_ACTIVITY_SQL = f"""WITH {_CTES}
SELECT z.LocationID, z.Borough, z.Zone AS zone_name,
       CAST((SELECT COUNT(*) FROM fact WHERE pickup_location_id = z.LocationID) AS BIGINT) AS pickup_trips,
       CAST((SELECT COUNT(*) FROM fact WHERE dropoff_location_id = z.LocationID) AS BIGINT) AS dropoff_trips
FROM taxi_zones z ORDER BY z.LocationID"""

MONTHLY_DEMAND_SQL = f"""WITH {_CTES}
SELECT strftime(pickup_ts, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       {_rnd(_pct('COUNT(*) FILTER (WHERE is_airport_trip)', 'COUNT(*)'), 1)} AS pct_airport_trips,
       {_rnd(_pct('COUNT(*) FILTER (WHERE payment_type = 1)', 'COUNT(*)'), 1)} AS pct_paid_by_card
FROM fact GROUP BY 1 ORDER BY 1"""

BEST_ZONE_TIME_WINDOWS_SQL = f"""WITH {_CTES},
z AS (SELECT pickup_dow_num, pickup_hour, pickup_zone, pickup_borough, COUNT(*) AS trips,
             {_xsum('total_amount')} AS revenue, {_xavg('fare_amount')} AS fare
      FROM fact WHERE pickup_borough IS NOT NULL
      GROUP BY pickup_dow_num, pickup_hour, pickup_zone, pickup_borough),
r AS (SELECT *, SUM(trips) OVER (PARTITION BY pickup_dow_num, pickup_hour) AS slot_trips,
             ROW_NUMBER() OVER (PARTITION BY pickup_dow_num, pickup_hour
                                ORDER BY trips DESC, pickup_zone DESC, pickup_borough DESC) AS rk
      FROM z)
SELECT pickup_dow_num, pickup_hour, pickup_zone, pickup_borough, CAST(trips AS BIGINT) AS trips,
       CAST(slot_trips AS BIGINT) AS slot_trips,
       {_rnd(_pct('trips', 'slot_trips'), 1)} AS share_pct,
       {_rnd('revenue', 0)} AS revenue, {_rnd('fare', 2)} AS avg_fare
FROM r WHERE rk = 1 ORDER BY pickup_dow_num, pickup_hour"""

ZONE_HOUR_DEMAND_SQL = f"""WITH {_CTES}
SELECT pickup_location_id, pickup_dow_num, pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare
FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

OD_BOROUGH_FLOWS_SQL = f"""WITH {_CTES}
SELECT pickup_borough, dropoff_borough, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min
FROM fact GROUP BY 1, 2 ORDER BY trips DESC, 1, 2"""

TOP_ROUTES_SQL = f"""WITH {_CTES},
r AS (SELECT pickup_location_id, dropoff_location_id, COUNT(*) AS trips,
             {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
             {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min
      FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      GROUP BY 1, 2 ORDER BY trips DESC, 1, 2 LIMIT 20)
SELECT r.pickup_location_id, r.dropoff_location_id, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       CAST(r.trips AS BIGINT) AS trips, r.avg_fare, r.avg_duration_min
FROM r LEFT JOIN taxi_zones pz ON r.pickup_location_id = pz.LocationID
       LEFT JOIN taxi_zones dz ON r.dropoff_location_id = dz.LocationID
ORDER BY r.trips DESC, 1, 2"""

_FILLED_CTE = f"""
days AS (SELECT CAST(d AS DATE) AS pickup_date
         FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT pickup_date, COUNT(*) AS trips, {_xsum('total_amount')} AS revenue,
                 {_xavg('fare_amount')} AS fare FROM fact GROUP BY pickup_date),
filled AS (SELECT d.pickup_date, CAST(COALESCE(x.trips, 0) AS BIGINT) AS trips,
                  COALESCE({_rnd('x.revenue', 0)}, 0.0::DOUBLE) AS revenue,
                  {_rnd('x.fare', 2)} AS avg_fare
           FROM days d LEFT JOIN daily x USING (pickup_date))"""

DAILY_TREND_FILLED_SQL = f"WITH {_CTES},{_FILLED_CTE} SELECT * FROM filled ORDER BY pickup_date"

ROLLING_7DAY_TRIPS_SQL = f"""WITH {_CTES},{_FILLED_CTE}
SELECT pickup_date, trips,
       CAST(SUM(trips) OVER w AS BIGINT) AS trips_7d,
       {_rnd('CAST(SUM(trips) OVER w AS DOUBLE) / COUNT(*) OVER w', 1)} AS avg_7d
FROM filled
WINDOW w AS (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY pickup_date"""

LOW_VOLUME_DAY_ALERT_SQL = f"""WITH {_CTES},{_FILLED_CTE},
m AS (SELECT pickup_date, trips,
             CAST(SUM(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS DOUBLE)
               / 7.0::DOUBLE AS tm
      FROM filled)
SELECT pickup_date, trips, {_rnd('tm', 1)} AS trailing_mean, {_rnd('trips / tm', 3)} AS ratio
FROM m WHERE pickup_date >= DATE '2023-01-08' AND tm > 0 AND trips < 0.5 * tm
ORDER BY pickup_date"""

HOURLY_SPEED_PROFILE_SQL = f"""WITH {_CTES}
SELECT pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('mph'), 1)} AS avg_mph,
       {_rnd(_xavg('duration_min'), 1)} AS avg_duration_min,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi
FROM fact GROUP BY 1 ORDER BY 1"""

AIRPORT_ZONE_SUMMARY_SQL = f"""WITH {_CTES},
e AS (SELECT pickup_location_id AS airport_id, 'pickup' AS trip_end, * FROM fact
        WHERE pickup_location_id IN (1, 132, 138)
      UNION ALL
      SELECT dropoff_location_id, 'dropoff', * FROM fact WHERE dropoff_location_id IN (1, 132, 138))
SELECT airport_id, trip_end, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('total_amount'), 2)} AS avg_total,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi,
       COALESCE({_rnd(_xsum('airport_fee'), 2)}, 0.0::DOUBLE) AS fees
FROM e GROUP BY 1, 2 ORDER BY 1, 2 DESC"""

BOROUGH_DAILY_TREND_SQL = f"""WITH {_CTES}
SELECT pickup_date, pickup_borough, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue
FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""

TIP_BY_DISTANCE_BAND_SQL = f"""WITH {_CTES},
b AS (SELECT *, CASE WHEN trip_distance >= 0 AND trip_distance < 1 THEN '0-1'
                     WHEN trip_distance >= 1 AND trip_distance < 2 THEN '1-2'
                     WHEN trip_distance >= 2 AND trip_distance < 5 THEN '2-5'
                     WHEN trip_distance >= 5 AND trip_distance < 10 THEN '5-10'
                     WHEN trip_distance >= 10 AND trip_distance < 20 THEN '10-20'
                     WHEN trip_distance >= 20 THEN '20+' END AS band
      FROM fact WHERE payment_type = 1)
SELECT band, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xavg('tip_amount'), 2)} AS avg_tip,
       {_rnd('AVG(tip_amount / NULLIF(fare_amount, 0) * 100.0::DOUBLE)', 1)} AS avg_tip_pct,
       {_rnd(_pct('COUNT(*) FILTER (WHERE tip_amount = 0)', 'COUNT(*)'), 1)} AS zero_tip_pct
FROM b WHERE band IS NOT NULL GROUP BY band
ORDER BY list_position(['0-1', '1-2', '2-5', '5-10', '10-20', '20+'], band)"""

TIP_FARE_CORRELATION_SQL = f"""WITH {_CTES},
c AS (SELECT * FROM fact WHERE payment_type = 1),
p AS (SELECT COUNT(*) AS n, var_pop(fare_amount) AS vf, var_pop(tip_amount) AS vt
      FROM c WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL)
SELECT CAST((SELECT COUNT(*) FROM c) AS BIGINT) AS card_trips,
       CASE WHEN n >= 2 AND vf > 0 AND vt > 0 THEN (SELECT corr(tip_amount, fare_amount) FROM c) END AS corr,
       CASE WHEN n >= 2 AND vf > 0 THEN (SELECT regr_slope(tip_amount, fare_amount) FROM c) END AS slope,
       CASE WHEN n >= 2 AND vf > 0 THEN (SELECT regr_intercept(tip_amount, fare_amount) FROM c) END AS intercept
FROM p"""

BUILD_TRIP_MODEL_SQL = f"""WITH {_CTES},
c AS (SELECT (SELECT COUNT(*) FROM raw) AS raw_rows, (SELECT COUNT(*) FROM taxi_zones) AS zone_rows,
             COUNT(*) AS trip_rows, MIN(pickup_date) AS first_day, MAX(pickup_date) AS last_day,
             COUNT(*) FILTER (WHERE pickup_borough IS NULL) AS unmatched FROM fact)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(zone_rows AS BIGINT) AS zone_rows,
       CAST(trip_rows AS BIGINT) AS trip_rows, CAST(raw_rows - trip_rows AS BIGINT) AS removed_rows,
       {_rnd(_pct('trip_rows', 'raw_rows'), 1)} AS kept_pct,
       {_rnd(_pct('raw_rows - trip_rows', 'raw_rows'), 1)} AS removed_pct,
       first_day, last_day, CAST(unmatched AS BIGINT) AS unmatched_pickups
FROM c"""

_REPORT_SQLS = (
    ("demand_by_hour_dow", DEMAND_BY_HOUR_DOW_SQL),
    ("daily_trend", DAILY_TREND_SQL),
    ("by_borough", BY_BOROUGH_SQL),
    ("by_zone", BY_ZONE_SQL),
    ("airport_vs_city", AIRPORT_VS_CITY_SQL),
    ("payment_mix", PAYMENT_MIX_SQL),
    ("fare_by_distance", FARE_BY_DISTANCE_SQL),
    ("kpi_summary", KPI_SUMMARY_SQL),
)

PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in _REPORT_SQLS
)

SERVICE_ZONE_REVENUE_SQL = f"""WITH {_CTES}
SELECT z.service_zone, CAST(COUNT(*) AS BIGINT) AS trips,
       ROUND(SUM(CAST(t.total_amount AS DECIMAL(18, 2))), 0) AS revenue
FROM fact t LEFT JOIN taxi_zones z ON t.pickup_location_id = z.LocationID
GROUP BY z.service_zone ORDER BY trips DESC, z.service_zone"""

PAYMENT_MIX_BY_MONTH_SQL = f"""WITH {_CTES},
g AS (SELECT strftime(pickup_ts, '%Y-%m') AS month, payment_label, COUNT(*) AS trips,
             {_xavg('fare_amount')} AS fare, {_xavg('tip_amount')} AS tip
      FROM fact GROUP BY 1, 2)
SELECT month, payment_label, CAST(trips AS BIGINT) AS trips,
       {_rnd(_pct('trips', 'SUM(trips) OVER (PARTITION BY month)'), 1)} AS pct_of_month,
       {_rnd('fare', 2)} AS avg_fare, {_rnd('tip', 2)} AS avg_tip
FROM g ORDER BY month, trips DESC, payment_label"""

WEEKDAY_WEEKEND_HOURLY_SQL = f"""WITH {_CTES},
t AS (SELECT *, CASE WHEN pickup_dow_num >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type FROM fact),
d AS (SELECT day_type, COUNT(DISTINCT pickup_date) AS days FROM t GROUP BY 1)
SELECT t.day_type, pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd('COUNT(*) / CAST(ANY_VALUE(d.days) AS DOUBLE)', 1)} AS trips_per_day,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('mph'), 1)} AS avg_mph,
       {_rnd("AVG(CASE WHEN payment_type = 1 THEN tip_amount / NULLIF(fare_amount, 0) * 100.0::DOUBLE END)", 1)}
         AS avg_tip_pct_card
FROM t JOIN d USING (day_type) GROUP BY 1, 2 ORDER BY 1, 2"""

ZONE_REVENUE_UPSIDE_SQL = f"""WITH {_CTES},
z AS (SELECT pickup_location_id, pickup_zone, pickup_borough, pickup_dow_num, pickup_hour,
             COUNT(*) AS trips, {_xsum('total_amount')} AS revenue
      FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
b AS (SELECT *, MAX(revenue) OVER (PARTITION BY pickup_location_id) AS best FROM z)
SELECT pickup_location_id, pickup_zone, pickup_borough, pickup_dow_num, pickup_hour,
       CAST(trips AS BIGINT) AS trips, {_rnd('revenue', 0)} AS revenue,
       {_rnd('best', 0)} AS best_slot_revenue, {_rnd(_pct('revenue', 'best'), 1)} AS pct_of_best,
       {_rnd('best - revenue', 0)} AS revenue_gap
FROM b ORDER BY 1, 4, 5"""

AIRPORT_FEE_AUDIT_SQL = f"""WITH {_CTES}
SELECT pickup_location_id, pickup_zone, strftime(pickup_ts, '%Y-%m') AS month,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE airport_fee > 0) AS BIGINT) AS charged_trips,
       CAST(COUNT(*) FILTER (WHERE airport_fee = 0) AS BIGINT) AS zero_fee_trips,
       CAST(COUNT(*) FILTER (WHERE airport_fee < 0) AS BIGINT) AS negative_fee_trips,
       CAST(COUNT(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS missing_fee_trips,
       coalesce({_rnd(_xsum('airport_fee'), 2)}, 0.0) AS fee_total,
       {_rnd(_pct('COUNT(*) FILTER (WHERE airport_fee > 0)', 'COUNT(*)'), 1)} AS pct_charged
FROM fact WHERE pickup_location_id IN (1, 132, 138)
GROUP BY 1, 2, 3 ORDER BY 1, 3"""

DROPOFF_ZONE_DEMAND_SQL = f"""WITH {_CTES}
SELECT dropoff_zone, dropoff_borough, CAST(COUNT(*) AS BIGINT) AS trips,
       {_rnd(_xsum('total_amount'), 0)} AS revenue,
       {_rnd(_xavg('fare_amount'), 2)} AS avg_fare,
       {_rnd(_xavg('trip_distance'), 2)} AS avg_distance_mi
FROM fact GROUP BY 1, 2 ORDER BY trips DESC, 1 NULLS LAST, 2 NULLS LAST"""

TRIP_LENGTH_MIX_BY_BOROUGH_SQL = f"""WITH {_CTES},
c AS (SELECT *, CASE WHEN trip_distance >= 0 AND trip_distance < 2 THEN '0-2'
                     WHEN trip_distance >= 2 AND trip_distance < 10 THEN '2-10'
                     WHEN trip_distance >= 10 THEN '10+' END AS length_class
      FROM fact),
g AS (SELECT pickup_borough, length_class, COUNT(*) AS trips,
             {_xavg('fare_amount')} AS fare, {_xavg('total_amount')} AS total
      FROM c GROUP BY 1, 2)
SELECT pickup_borough, length_class, CAST(trips AS BIGINT) AS trips,
       {_rnd(_pct('trips', 'SUM(trips) OVER (PARTITION BY pickup_borough)'), 1)} AS pct_of_borough_trips,
       {_rnd('fare', 2)} AS avg_fare, {_rnd('total', 2)} AS avg_total
FROM g
ORDER BY pickup_borough NULLS LAST,
         CASE length_class WHEN '0-2' THEN 1 WHEN '2-10' THEN 2 WHEN '10+' THEN 3 END"""

DASHBOARD_CUBE_SQL = f"""WITH {_CTES}
SELECT pickup_month, pickup_borough, payment_label, is_airport_trip,
       GROUPING(pickup_month) = 1 AS all_months, GROUPING(pickup_borough) = 1 AS all_boroughs,
       GROUPING(payment_label) = 1 AS all_payments, GROUPING(is_airport_trip) = 1 AS all_trips,
       COUNT(*) AS trips, SUM(total_amount) AS revenue, AVG(fare_amount) AS avg_fare
FROM fact
GROUP BY CUBE (pickup_month, pickup_borough, payment_label, is_airport_trip)"""

PEAK_CABS_IN_USE_SQL = f"""WITH {_CTES},
days AS (SELECT CAST(range AS DATE) AS date FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 DAY)),
changes AS (SELECT pickup_ts AS instant, 1 AS change FROM fact UNION ALL SELECT dropoff_ts, -1 FROM fact
            UNION ALL SELECT CAST(date AS TIMESTAMP), 0 FROM days),
net AS (SELECT instant, SUM(change) AS change FROM changes GROUP BY instant),
running AS (SELECT instant, SUM(change) OVER (ORDER BY instant) AS under_way FROM net),
peaks AS (SELECT CAST(instant AS DATE) AS date, MAX(under_way) AS peak FROM running GROUP BY 1),
instants AS (SELECT p.date, p.peak, MIN(r.instant) AS instant
             FROM peaks p JOIN running r ON CAST(r.instant AS DATE) = p.date AND r.under_way = p.peak GROUP BY 1, 2),
occupied AS (SELECT d.date, SUM(epoch_us(LEAST(f.dropoff_ts, d.date + INTERVAL 1 DAY))
                                - epoch_us(GREATEST(f.pickup_ts, CAST(d.date AS TIMESTAMP)))) / 3.6e9 AS hours
             FROM days d JOIN fact f ON f.pickup_ts < d.date + INTERVAL 1 DAY AND f.dropoff_ts > d.date GROUP BY 1)
SELECT d.date, CAST(i.peak AS BIGINT) AS peak_trips, CASE WHEN i.peak > 0 THEN i.instant END AS peak_at,
       CAST(COALESCE(o.hours, 0) AS DOUBLE) AS occupied_hours
FROM days d LEFT JOIN instants i USING (date) LEFT JOIN occupied o USING (date)
ORDER BY d.date"""


def _ride_chain(rides: int) -> str:
    """Values of 1, 2, ... rides, each taken over all trips of a zone and the value of the zone where they end."""
    steps = ["worth0 AS (SELECT NULL::BIGINT AS zone, 0.0::DOUBLE AS value, 0.0::DOUBLE AS minutes)"]
    for k in range(1, rides + 1):
        steps.append(f"""worth{k} AS (
  SELECT f.pickup_location_id AS zone, AVG(f.total_amount + COALESCE(w.value, 0)) AS value,
         AVG(f.duration_min + COALESCE(w.minutes, 0)) AS minutes
  FROM fact f LEFT JOIN worth{k - 1} w ON f.dropoff_location_id = w.zone
  WHERE f.pickup_location_id IS NOT NULL GROUP BY 1)""")
    return ",\n".join(steps)


RIDE_CHAIN_VALUE_SQL = f"""WITH {_CTES},
{_ride_chain(5)},
counts AS (SELECT pickup_location_id AS zone, COUNT(*) AS trips FROM fact GROUP BY 1)
SELECT c.zone AS pickup_location_id, c.trips, f.value AS first_ride, w.value AS five_rides,
       w.minutes AS five_ride_minutes, 60 * w.value / w.minutes AS per_hour
FROM counts c JOIN worth1 f USING (zone) JOIN worth5 w USING (zone)"""

DETOUR_SUSPECTS_SQL = f"""WITH {_CTES},
routed AS (SELECT * FROM fact WHERE pickup_location_id <> dropoff_location_id),
placed AS (
  SELECT *, COUNT(*) OVER route AS n,
         ROW_NUMBER() OVER (route ORDER BY trip_distance) AS by_distance,
         ROW_NUMBER() OVER (route ORDER BY fare_amount) AS by_fare
  FROM routed WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)),
usual AS (
  SELECT pickup_location_id, dropoff_location_id, MAX(n) AS route_trips,
         (MAX(trip_distance) FILTER (by_distance = (n + 1) // 2) + MAX(trip_distance) FILTER (by_distance = n // 2 + 1)) / 2 AS usual_distance,
         (MAX(fare_amount) FILTER (by_fare = (n + 1) // 2) + MAX(fare_amount) FILTER (by_fare = n // 2 + 1)) / 2 AS usual_fare
  FROM placed GROUP BY 1, 2)
SELECT r.pickup_ts, r.dropoff_ts, r.pickup_location_id, r.dropoff_location_id, r.trip_distance, r.fare_amount,
       u.route_trips, u.usual_distance, u.usual_fare
FROM routed r JOIN usual u USING (pickup_location_id, dropoff_location_id)
WHERE u.route_trips >= 10 AND r.trip_distance > 2 * u.usual_distance"""

DRIVER_ALLOCATION_SQL = f"""WITH {_CTES},
counts AS (
  SELECT f.pickup_dow_num, f.pickup_hour, f.pickup_location_id, z.Zone AS zone_name, COUNT(*) AS trips
  FROM fact f JOIN taxi_zones z ON f.pickup_location_id = z.LocationID AND z.service_zone <> 'N/A' GROUP BY 1, 2, 3, 4),
shares AS (SELECT *, CAST(SUM(trips) OVER (PARTITION BY pickup_dow_num, pickup_hour) AS BIGINT) AS total FROM counts),
ranked AS (
  SELECT *, 1000 * trips // total AS whole,
         ROW_NUMBER() OVER (PARTITION BY pickup_dow_num, pickup_hour ORDER BY 1000 * trips % total DESC, pickup_location_id) AS place
  FROM shares),
spare AS (SELECT *, 1000 - SUM(whole) OVER (PARTITION BY pickup_dow_num, pickup_hour) AS spare FROM ranked)
SELECT pickup_dow_num, pickup_hour, pickup_location_id, zone_name, trips,
       CAST(whole + CASE WHEN place <= spare THEN 1 ELSE 0 END AS BIGINT) AS drivers
FROM spare"""

ZONE_CAB_BALANCE_SQL = f"""WITH {_CTES},
slots AS (SELECT z.LocationID, s.range // 24 + 1 AS dow_num, s.range % 24 AS hour FROM taxi_zones z, range(168) s),
p AS (SELECT pickup_location_id AS LocationID, isodow(pickup_ts) AS dow_num, hour(pickup_ts) AS hour, COUNT(*) AS n FROM fact GROUP BY 1, 2, 3),
d AS (SELECT dropoff_location_id AS LocationID, isodow(dropoff_ts) AS dow_num, hour(dropoff_ts) AS hour, COUNT(*) AS n FROM fact GROUP BY 1, 2, 3)
SELECT LocationID, dow_num, hour, COALESCE(p.n, 0) AS pickups, COALESCE(d.n, 0) AS dropoffs,
       CAST(SUM(COALESCE(d.n, 0) - COALESCE(p.n, 0)) OVER (PARTITION BY LocationID ORDER BY dow_num, hour) AS BIGINT) AS balance
FROM slots LEFT JOIN p USING (LocationID, dow_num, hour) LEFT JOIN d USING (LocationID, dow_num, hour)"""

_RIDE = """tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, DOLocationID,
       payment_type, fare_amount, tip_amount, tolls_amount, total_amount, airport_fee"""

DEDUPLICATE_TRIPS_SQL = f"""WITH {_CTES}
SELECT {_RIDE}, MIN(source_file) AS source_file, COUNT(*) AS copies
FROM raw GROUP BY ALL"""

_BILL_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")

CHARGE_RECONCILIATION_SQL = f"""WITH bills AS (
  SELECT source_file, VendorID, total_amount, airport_fee, {", ".join(_BILL_PARTS)} FROM trip_records
  UNION ALL
  SELECT source_file, VendorID, total_amount, Airport_fee, {", ".join(_BILL_PARTS)} FROM trip_records_v2),
gaps AS (
  SELECT source_file, CAST(VendorID AS BIGINT) AS VendorID,
         CAST(round(total_amount * 100) AS BIGINT)
         - ({" + ".join(f"CAST(round({p} * 100) AS BIGINT)" for p in (*_BILL_PARTS, "airport_fee"))}) AS gap
  FROM bills)
SELECT source_file, VendorID, COUNT(*) AS rows, COUNT(*) FILTER (gap IS NULL) AS incomplete_rows,
       COUNT(*) FILTER (gap = 0) AS matching_rows, COUNT(*) FILTER (gap > 0) AS over_rows,
       COUNT(*) FILTER (gap < 0) AS under_rows, CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS gap_cents
FROM gaps GROUP BY 1, 2"""

# Raw trips with the columns that only audits of bills read, and the plausible ones among them.
_BILLED = f"""
billed AS (
  SELECT {_RAW_COLUMNS}, VendorID, CAST(RatecodeID AS BIGINT) AS RatecodeID, mta_tax, improvement_surcharge FROM trip_records
  UNION ALL
  SELECT {_RAW_COLUMNS}, VendorID, CAST(RatecodeID AS BIGINT) AS RatecodeID, mta_tax, improvement_surcharge FROM trip_records_v2),
driven AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60.0::DOUBLE AS duration_min
  FROM billed),
plausible AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
  FROM (SELECT *, trip_distance / (NULLIF(duration_min, 0) / 60) AS mph FROM driven) WHERE {_KEEP})"""

FARE_BY_VENDOR_AND_RATE_SQL = f"""WITH {_BILLED}
SELECT VendorID, RatecodeID, COUNT(*) AS trips, {_xsum('total_amount')} AS revenue, {_xavg('fare_amount')} AS avg_fare,
       {_xavg('trip_distance')} AS avg_distance_mi,
       COUNT(*) FILTER (PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)) AS airport_trips
FROM plausible GROUP BY 1, 2"""

_REFUNDED_RIDE = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "amount")

NET_REVENUE_AFTER_REFUNDS_SQL = f"""WITH {_BILLED},
rides AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {", ".join(_REFUNDED_RIDE)}) AS nth FROM (SELECT *, total_amount AS amount FROM plausible)),
refunds AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {", ".join(_REFUNDED_RIDE)}) AS nth
  FROM (SELECT *, -total_amount AS amount FROM billed WHERE total_amount < 0)),
paid_back AS (
  SELECT r.*, b.nth IS NOT NULL AS refunded
  FROM rides r LEFT JOIN refunds b ON r.nth = b.nth AND {" AND ".join(f"r.{c} IS NOT DISTINCT FROM b.{c}" for c in _REFUNDED_RIDE)}),
months AS (
  SELECT month, COUNT(*) AS trips, SUM(amount) AS revenue, COUNT(*) FILTER (refunded) AS refunded_trips,
         COALESCE(SUM(amount) FILTER (refunded), 0) AS refunded
  FROM paid_back GROUP BY 1),
per_month AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, COUNT(*) AS n FROM refunds GROUP BY 1)
SELECT month, trips, revenue, refunded_trips, refunded, revenue - refunded AS net_revenue, COALESCE(n, 0) - refunded_trips AS unmatched_refunds
FROM months LEFT JOIN per_month USING (month)"""

LEGAL_CHARGE_AUDIT_SQL = f"""WITH {_BILLED},
charged AS (
  SELECT PULocationID, month, CAST(tpep_pickup_datetime AS DATE) AS day,
         unnest(['mta_tax', 'improvement_surcharge', 'airport_fee']) AS charge,
         unnest([CAST(round(x * 100) AS BIGINT) FOR x IN [mta_tax, improvement_surcharge, airport_fee]]) AS billed
  FROM plausible),
days AS (
  SELECT c.charge, c.PULocationID, c.day, CAST(COALESCE(SUM(CAST(round(r.amount * 100) AS BIGINT)), 0) AS BIGINT) AS due
  FROM (SELECT DISTINCT charge, PULocationID, day FROM charged) c
  LEFT JOIN charge_rates r ON r.charge = c.charge AND (r.LocationID IS NULL OR r.LocationID = c.PULocationID)
       AND r.valid_from <= c.day AND (r.valid_to IS NULL OR c.day < r.valid_to)
  GROUP BY 1, 2, 3)
SELECT c.charge, c.PULocationID, month, COUNT(*) AS trips, COUNT(*) FILTER (billed IS NULL) AS unrecorded_trips,
       COUNT(*) FILTER (billed > due) AS over_trips, COUNT(*) FILTER (billed < due) AS under_trips,
       COALESCE(SUM(billed), 0) AS billed_cents, COALESCE(SUM(due) FILTER (billed IS NOT NULL), 0) AS due_cents
FROM charged c JOIN days d ON c.charge = d.charge AND c.day = d.day AND c.PULocationID IS NOT DISTINCT FROM d.PULocationID
GROUP BY 1, 2, 3"""

MONTHLY_FILE_DRIFT_SQL = f"""WITH {_CTES},
watched AS (
  SELECT * FROM (SELECT source_file, passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, airport_fee FROM raw)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, airport_fee))),
totals AS (SELECT source_file, column_name, COUNT(*) AS n, COUNT(value) AS filled FROM watched GROUP BY 1, 2),
files AS (SELECT source_file, LAG(source_file) OVER (ORDER BY source_file) AS previous_file FROM (SELECT DISTINCT source_file FROM raw)),
pairs AS (
  SELECT f.source_file, f.previous_file, t.column_name, t.n, t.filled, p.n AS previous_n, p.filled AS previous_filled
  FROM files f JOIN totals t ON t.source_file = f.source_file
  JOIN totals p ON p.source_file = f.previous_file AND p.column_name = t.column_name),
counts AS (
  SELECT p.source_file, p.column_name, w.value, COUNT(*) FILTER (w.source_file = p.source_file) AS new, COUNT(*) FILTER (w.source_file = p.previous_file) AS old
  FROM pairs p JOIN watched w ON w.column_name = p.column_name AND w.source_file IN (p.source_file, p.previous_file)
  WHERE w.value IS NOT NULL GROUP BY 1, 2, 3),
at_most AS (
  SELECT source_file, column_name, SUM(new) OVER up_to AS new, SUM(old) OVER up_to AS old
  FROM counts WINDOW up_to AS (PARTITION BY source_file, column_name ORDER BY value)),
drifts AS (
  SELECT source_file, column_name, MAX(ABS(new / NULLIF(filled, 0) - old / NULLIF(previous_filled, 0))) AS drift
  FROM at_most JOIN pairs USING (source_file, column_name) GROUP BY 1, 2)
SELECT source_file, column_name, previous_file, 100 * (n - filled) / n AS null_pct,
       100 * (previous_n - previous_filled) / previous_n AS previous_null_pct, drift
FROM pairs LEFT JOIN drifts USING (source_file, column_name)"""

SHARED_RIDE_POTENTIAL_SQL = f"""WITH {_CTES},
rides AS (SELECT DISTINCT * FROM fact),
gaps AS (
  SELECT pickup_location_id, dropoff_location_id, pickup_ts,
         pickup_ts - LAG(pickup_ts) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_ts) <= INTERVAL 5 MINUTE AS joins
  FROM rides WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
numbered AS (
  SELECT *, COUNT(*) FILTER (joins IS NOT TRUE) OVER (
           PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_ts ROWS UNBOUNDED PRECEDING) AS run
  FROM gaps),
runs AS (SELECT pickup_location_id, COUNT(*) AS n FROM numbered GROUP BY pickup_location_id, dropoff_location_id, run)
SELECT pickup_location_id, SUM(n) AS trips, SUM(n // 2) AS shared_pairs, 100 * SUM(n // 2) / SUM(n) AS saved_pct
FROM runs GROUP BY 1"""

SURGE_ALERTS_SQL = f"""WITH {_CTES},
hours AS (SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, COUNT(*) AS trips
          FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
past AS (SELECT h.pickup_location_id, h.hour_start, h.trips, COALESCE(SUM(p.trips), 0) / 4.0::DOUBLE AS usual_trips
         FROM hours h LEFT JOIN hours p ON p.pickup_location_id = h.pickup_location_id
           AND p.hour_start IN (h.hour_start - INTERVAL 7 DAY, h.hour_start - INTERVAL 14 DAY,
                                h.hour_start - INTERVAL 21 DAY, h.hour_start - INTERVAL 28 DAY)
         GROUP BY 1, 2, 3)
SELECT pickup_location_id, CAST(hour_start AS TIMESTAMP) AS hour_start, trips, usual_trips
FROM past WHERE hour_start >= TIMESTAMP '2023-01-29' AND trips >= 5 AND trips > 2 * usual_trips"""

UPFRONT_FARE_QUOTES_SQL = f"""WITH {_CTES},
past AS (SELECT *, pickup_location_id AS p, dropoff_location_id AS d FROM fact WHERE pickup_ts < TIMESTAMP '2023-12-01'),
pairs AS (SELECT least(p, d) AS a, greatest(p, d) AS b, COUNT(*) AS n, median(fare_amount) AS fare
          FROM past WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
leaving AS (SELECT p, median(fare_amount) AS fare FROM past GROUP BY 1),
arriving AS (SELECT d, median(fare_amount) AS fare FROM past GROUP BY 1),
overall AS (SELECT median(fare_amount) AS fare FROM past)
SELECT f.pickup_ts, f.pickup_location_id, f.dropoff_location_id, f.fare_amount,
       (COALESCE(n * pairs.fare, 0) + 20 * greatest(COALESCE(leaving.fare, overall.fare), COALESCE(arriving.fare, overall.fare)))
         / (COALESCE(n, 0) + 20) AS quoted_fare
FROM fact f CROSS JOIN overall
LEFT JOIN pairs ON f.pickup_location_id IS NOT NULL AND f.dropoff_location_id IS NOT NULL
  AND a = least(f.pickup_location_id, f.dropoff_location_id) AND b = greatest(f.pickup_location_id, f.dropoff_location_id)
LEFT JOIN leaving ON p = f.pickup_location_id
LEFT JOIN arriving ON d = f.dropoff_location_id
WHERE f.pickup_ts >= TIMESTAMP '2023-12-01'"""
