"""Exact sums on stored doubles, and stored tables that stay as they should.

Values and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterline.functions.expressions import exact_avg, exact_sum
from meterline.sources import storage
from meterline.sources.schemas import RAW_TRIP_COLUMNS, TRIP_FACT_NAMES
from meterline.sources.trips import scan_trips, scan_zones


def test_sums_and_means_are_those_of_the_stored_doubles(spark):
    rng = random.Random(4)
    groups = {i: [round(rng.uniform(-5, 90), 2) for _ in range(rng.randint(1, 40))] for i in range(400)}
    groups |= {900: [9.9e12] * 10_000, 901: [1e300, 1.0], 902: [20.64, 19.99], 903: [None, 0.1], 904: [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    found = spark.createDataFrame(rows, "g int, v double").groupBy("g").agg(exact_sum("v"), exact_avg("v")).collect()
    for g, total, mean in found:
        values = [Fraction(v) for v in groups[g] if v is not None]
        if not values:
            assert (total, mean) == (None, None)
            continue
        assert total == pytest.approx(float(sum(values)), rel=1e-15, abs=1e-14)
        assert mean == pytest.approx(float(sum(values) / len(values)), rel=4e-16, abs=1e-15)
    nan = spark.createDataFrame([(float("nan"),), (10.0,)], "v double").agg(exact_avg("v").alias("m"))
    assert nan.where(F.isnan("m")).count() == 1


def fact_rows(spark, months):
    rows = [(dt.datetime(2023, m, 5, 10, 0),) for m in months]
    df = spark.createDataFrame(rows, "pickup_ts timestamp_ntz")
    return df.select(*[F.col(c) if c == "pickup_ts" else F.lit(1).alias(c) for c in TRIP_FACT_NAMES])


def test_a_month_is_replaced_even_by_nothing(spark, scratch):
    path = f"{scratch}/trips"
    for _ in range(2):  # a rerun replaces, it doesn't add
        storage.store_trips(fact_rows(spark, [1, 1, 2, 3]), path)
    assert storage.read_trips(spark, path).count() == 4
    storage.replace_month_partition(fact_rows(spark, [2, 2, 2]), path, "2023-02")
    assert storage.read_trips(spark, path).count() == 6
    storage.replace_month_partition(fact_rows(spark, [2]).where("false"), path, "2023-02")
    assert storage.read_trips(spark, path).count() == 3
    storage.replace_month_partition(fact_rows(spark, [2, 2]), path, "2023-02")
    with pytest.raises(Exception, match="outside 2023-02"):
        storage.replace_month_partition(fact_rows(spark, [2, 3]), path, "2023-02")
    assert storage.read_trips(spark, path).where("month(pickup_ts) = 2").count() == 2


def test_stored_tables_take_queries_only(spark, scratch):
    storage.rebuild_table(spark.range(3), f"{scratch}/dim_zone")
    storage.store_trips(fact_rows(spark, [1]), f"{scratch}/trips")
    assert storage.query_stored_tables(spark, scratch, "SELECT count(*) AS n FROM dim_zone").first().n == 3
    for sql in ("INSERT INTO dim_zone VALUES (9)", "DROP VIEW dim_zone", "CREATE TABLE t (a int)", "WITH a AS (SELECT 1) INSERT INTO dim_zone SELECT * FROM a",
                "WITH a AS (SELECT 9) INSERT /* x */ INTO dim_zone SELECT * FROM a", "SELECT 1) AS a; DROP VIEW dim_zone; SELECT (1"):
        with pytest.raises(ValueError, match="only queries"):
            storage.query_stored_tables(spark, scratch, sql)


def test_queries_may_name_what_they_must_not_do(spark, scratch):
    storage.rebuild_table(spark.range(3), f"{scratch}/dim_zone")
    storage.store_trips(fact_rows(spark, [1]), f"{scratch}/trips")
    sql = "WITH z AS (SELECT id, 'delete from dim_zone' AS t FROM dim_zone) SELECT id, t FROM z ORDER BY id DESC;  -- insert into"
    for text in (sql.split(";")[0], sql.split(";")[0] + ";", sql.replace(";", "")):
        assert [r.id for r in storage.query_stored_tables(spark, scratch, text).collect()] == [2, 1, 0]


def test_every_finite_double_is_exported_in_full(spark, scratch):
    values = [1e29, 1.23e-11, 12345678.9, 1.07e9, -2.5e-5, 1.7976931348623157e308, 5e-324, 0.0, 3.0, -41.25, 123456789012345680.0, None]
    storage.export_csv(spark.createDataFrame([(v,) for v in values], "v double"), f"{scratch}/numbers")
    texts = [r.value for r in spark.read.text(f"{scratch}/numbers").collect()]
    assert texts[:6] == ["v", "1" + "0" * 29, "0.0000000000123", "12345678.9", "1070000000", "-0.000025"]
    assert [r.v for r in storage.read_csv_report(spark, f"{scratch}/numbers", "v double").collect()] == values[:-1]


def test_an_exported_report_keeps_its_order(spark, scratch):
    report = spark.range(5000).repartition(7).selectExpr("id", "hash(id) AS h").orderBy("h", "id")
    storage.export_csv(report, f"{scratch}/sorted")
    lines = [r.value for r in spark.read.text(f"{scratch}/sorted", wholetext=True).collect()]
    assert len(lines) == 1 and lines[0].split()[1:] == [f"{r.id},{r.h}" for r in report.collect()]


def test_csv_keeps_text_and_columns(spark, scratch):
    rows = [(1, "Dunmore Commons ", 'The "Old" Port, East')]
    storage.export_csv(spark.createDataFrame(rows, "n int, a string, b string"), f"{scratch}/report")
    assert [tuple(r) for r in storage.read_csv_report(spark, f"{scratch}/report", "n int, a string, b string").collect()] == rows
    zones = spark.createDataFrame([("East", "Port", 7, "Core Zone")], "Borough string, Zone string, LocationID int, service_zone string")
    storage.export_csv(zones, f"{scratch}/zones.csv")
    assert scan_zones(spark, f"{scratch}/zones.csv").first().asDict() == {"LocationID": 7, "Borough": "East", "Zone": "Port", "service_zone": "Core Zone"}
    odd = [(1, "A\nB\r\nC", " x ", 'say "N/A", then'), (2, "", "N/A", "é"), (3, None, "null", "")]
    zones = spark.createDataFrame(odd, "LocationID long, Borough string, Zone string, service_zone string")
    zones.select("Zone", "service_zone", "Borough", "LocationID").coalesce(1).write.csv(
        f"{scratch}/odd.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    assert sorted(tuple(r) for r in scan_zones(spark, f"{scratch}/odd.csv").collect()) == odd


def test_alternating_layouts_are_one_scan_each(spark, scratch):
    for i in range(6):
        spark.range(3).select(*[F.lit(None).cast("int" if i % 2 and n == "PULocationID" else t).alias(n) for n, t in RAW_TRIP_COLUMNS]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{scratch}/landed/{i}")
    trips = scan_trips(spark, [f"{scratch}/landed/*"])
    assert trips.count() == 18
    assert trips._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
