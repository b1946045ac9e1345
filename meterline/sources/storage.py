"""Stored tables and exports: the zone dimension, the trip fact and report CSVs.

Writes use Spark's own ``overwrite`` mode, so a rerun replaces earlier
contents instead of adding a second copy, and a lost executor or a retried
task leaves no half-written files.  Spark removes the earlier contents before
it writes the new ones: after a failed rebuild the table is missing until the
job has run again.  Where new rows may be rejected they are written apart and
checked first (see :func:`replace_month_partition`).

Where jobs need scratch or output space of their own they take it under the
shared folder the cluster names in ``spark.checkpoint.dir`` (see
:func:`run_folder`), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from meterline.functions.expressions import year_month
from meterline.sources.schemas import PARTITION_COLUMN, TRIP_FACT_NAMES


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: jobs must not fall back to a
    machine-local folder.  Only a ``local`` master, whose one machine is the
    whole cluster, gets a fresh scratch folder when the setting is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder and read from there, for results that several steps use."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebuild_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing earlier contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def store_trips(trips: DataFrame, path: str) -> None:
    """Store the trip fact partitioned by pickup year-month, replacing earlier contents.

    The partition column is derived from ``pickup_ts`` at write time and is
    not part of the fact's 25 columns.  Rows are gathered by month before
    the write, so the number of files follows the data's size; adaptive
    execution splits large months.
    """
    keyed = trips.withColumn(PARTITION_COLUMN, year_month("pickup_ts"))
    rebuild_table(keyed.hint("rebalance", PARTITION_COLUMN), path, PARTITION_COLUMN)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The stored trip fact, in its 25 columns (partition column dropped)."""
    return spark.read.parquet(path).select(*TRIP_FACT_NAMES)


def replace_month_partition(rebuilt_month: DataFrame, path: str, month: str) -> None:
    """Replace one pickup-month partition of the stored fact, leaving others untouched.

    ``rebuilt_month`` holds fact rows picked up in ``month`` ('YYYY-MM'); without
    any, the stored month ends up empty.  A row of another month is an error.
    The new rows are written to a run folder first, so an error while they are
    computed or checked leaves the stored month as it was.  Then only that
    month's folder is overwritten.
    """
    month_of = year_month("pickup_ts")
    wrong = F.raise_error(F.concat(F.lit(f"a row outside {month}: "), F.coalesce(month_of, F.lit("no pickup"))))
    checked = F.when(month_of == F.lit(month), F.col("pickup_ts")).otherwise(wrong)
    accepted = stored(rebuilt_month.withColumn("pickup_ts", checked), "month")
    rebuild_table(accepted, f"{path}/{PARTITION_COLUMN}={month}")


def query_stored_tables(spark: SparkSession, model_dir: str, sql: str) -> DataFrame:
    """Run ``sql`` over the stored ``dim_zone`` and ``trips`` tables of ``model_dir``.

    The tables are opened as temporary views over the stored files.  The text
    is run as a subquery, where Spark's parser allows nothing that writes:
    anything but one query fails before it runs.
    """
    spark.read.parquet(f"{model_dir}/dim_zone").createOrReplaceTempView("dim_zone")
    read_trips(spark, f"{model_dir}/trips").createOrReplaceTempView("trips")
    try:
        return spark.sql(f"SELECT * FROM (\n{sql.rstrip().removesuffix(';')}\n)")
    except ParseException as error:
        raise ValueError("only queries can be run over the stored tables") from error


def _plain(number: Column) -> Column:
    """A number's text without an exponent and without a ``.0`` at the end."""
    sign, whole, fraction, exponent = (F.regexp_extract(number, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in (1, 2, 3, 4))
    digits = F.concat(whole, F.regexp_replace(fraction, "0+$", ""))
    before_point = exponent.try_cast("int") + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -before_point), digits)
    large = F.rpad(digits, before_point, "0")  # cuts off what belongs behind the point
    rest = F.substr(digits, before_point + 1)
    large = F.when(rest == "", large).otherwise(F.concat(large, F.lit("."), rest))
    moved = F.concat(sign, F.when(before_point > 0, large).otherwise(small))
    return F.when(F.contains(number, F.lit("E")), moved).otherwise(F.regexp_replace(number, r"\.0$", ""))


def plain_digits(df: DataFrame) -> DataFrame:
    """Doubles rendered as plain decimal text, never in exponent form.

    Spark's CSV writer prints large doubles as ``1.07E9``; a dashboard tool
    expects ``1070700105``.  The digits of the exponent form are kept and the
    point is moved, so every finite double is read back unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = _plain(c.cast("string"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(report: DataFrame, path: str) -> None:
    """Write one summary report as a single CSV part file with a header, in the report's order.

    One writer task gathers the sorted report; as it may get its parts in any
    order, rows are numbered before and sorted by that number.  This is meant for
    summaries of at most thousands of rows, never for the fact.
    """
    place = "_place_in_report"
    (
        plain_digits(report)
        .withColumn(place, F.monotonically_increasing_id())
        .coalesce(1)
        .sortWithinPartitions(place)
        .drop(place)
        .write.mode("overwrite")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """A report CSV read back with its declared column types."""
    return spark.read.csv(path, header=True, schema=schema, escape='"')
