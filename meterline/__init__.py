"""meterline: taxi-trip analytics on Spark.

Raw monthly trip records and a zone lookup go in; a cleaned, enriched trip
fact, data-quality reports and dashboard summaries come out.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's own column
functions, so the same code runs on one month locally or on years of data
on a cluster.

Layout:

* ``functions``  - column expressions (exact sums and means, rounding,
  calendar parts, durations).
* ``sources``    - reading the trip and zone tables, writing and exporting.
* ``operators``  - features, cleaning rules, zone joins, the trip fact,
  reports and quality checks.
* ``plans``      - whole queries and jobs over a folder of input tables.
* ``streaming``  - incremental ingest and a streaming daily trend.
"""

__all__ = ["config"]
