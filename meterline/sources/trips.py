"""Reading raw trip files and the zone lookup.

Monthly trip files come in more than one physical layout: later files store
ids as 32-bit integers, counts as integers and spell ``Airport_fee`` with a
capital letter.  A plain multi-path read or ``mergeSchema`` fails on such a
mix, so each layout is read on its own, its columns are matched to the
declared names regardless of case and cast to the declared types, and the
layouts are stacked with ``unionByName``.  Only metadata is inspected on the
driver; the casts are projections that Catalyst pushes filters through, so
predicates on the raw columns still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from meterline.sources.schemas import RAW_TRIP_COLUMNS, ZONE_LOOKUP_SCHEMA


# Stands for NULL while a CSV file is read, so that quoted empty text is told from it.
NO_TEXT = "\0"


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def _resolve(df: DataFrame, wanted: str) -> str | None:
    """The stored name of ``wanted`` in ``df``, matched regardless of case."""
    matches = [c for c in df.columns if c.lower() == wanted.lower()]
    if not matches:
        return None
    exact = [c for c in matches if c == wanted]
    return (exact or matches)[0]


def conform_trips(
    df: DataFrame, origin: str = "input", columns: Sequence[tuple[str, DataType]] = RAW_TRIP_COLUMNS
) -> DataFrame:
    """Bring one physical trip layout to a declared schema.

    Keeps the required ``columns`` in declared order, casts each to its declared
    type (all casts widen without loss) and fails early, before any job
    runs, when a required column is missing.  Files that do not store
    ``source_file`` get it from the name of the file each row was read from
    (Spark's hidden ``_metadata`` column of file sources).
    """
    cols = []
    missing = []
    for name, dtype in columns:
        stored = _resolve(df, name)
        if stored is None and name == "source_file":
            cols.append(F.col("_metadata.file_name").alias(name))
            continue
        if stored is None:
            missing.append(name)
            continue
        c = F.col(f"`{stored}`")
        if df.schema[stored].dataType != dtype:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    if missing:
        raise MissingColumnError(f"{origin} lacks required trip columns: {', '.join(missing)}")
    return df.select(*cols)


def _same_layout(spark: SparkSession, paths: Sequence[str]) -> list[tuple[StructType, list[str]]]:
    """The files behind ``paths`` in groups whose schemas merge, each with the merged schema.

    Spark compares the files' schemas in one job.  Where they don't merge, the
    files are halved by name: monthly files change their layout now and then,
    so a few halvings part them.
    """
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, list(paths))]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = sorted(unquote(name) for name in spark.read.parquet(*paths).inputFiles())
    half = len(files) // 2
    return _same_layout(spark, files[:half]) + _same_layout(spark, files[half:])


def _layouts(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """The files behind ``paths`` as one table per physical layout, however the layouts alternate."""
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for schema, files in _same_layout(spark, paths):
        layouts.setdefault(schema.json(), (schema, []))[1].extend(files)
    return [spark.read.schema(schema).parquet(*files) for schema, files in layouts.values()]


def scan_trips(
    spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[tuple[str, DataType]] = RAW_TRIP_COLUMNS
) -> DataFrame:
    """All rows of the given trip files, folders or globs as one raw trip table.

    A folder may mix files of several physical layouts.  Rows are neither
    filtered nor de-duplicated.  ``columns`` declares what is read, by default
    what the trip fact needs.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise ValueError("scan_trips needs at least one path")
    parts = [conform_trips(part, p, columns) for p in paths for part in _layouts(spark, [p])]
    return reduce(DataFrame.unionByName, parts)


def monthly_file_names(year: int, months: Iterable[int]) -> list[str]:
    """Names of the monthly trip files for ``year`` and ``months``."""
    return [f"yellow_tripdata_{year:04d}-{m:02d}.parquet" for m in sorted(set(months))]


def scan_months(raw: DataFrame, year: int, months: Iterable[int]) -> DataFrame:
    """Raw trips delivered in the monthly files of the chosen months.

    Selection is by delivering file, not by pickup time: late and stray rows
    of a chosen file stay, rows of other files picked up in those months do
    not.  The predicate on ``source_file`` is an ``IN`` list that reaches the
    Parquet reader as a pushed filter.
    """
    return raw.where(F.col("source_file").isin(monthly_file_names(year, months)))


def scan_month_files(spark: SparkSession, folder: str, year: int, months: Iterable[int]) -> DataFrame:
    """Raw trips of the chosen monthly files in a folder of monthly files.

    Only the named files are listed and read, so other months cost nothing.
    Each file is conformed on its own, so months of different layouts mix.
    """
    base = folder.rstrip("/")
    return scan_trips(spark, [f"{base}/{name}" for name in monthly_file_names(year, months)])


def scan_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet or a CSV file with a header row.

    Columns are found by name.  Quoted text of a CSV file comes back as it is,
    line breaks and blanks included; only an empty field without quotes is NULL.
    """
    if path.lower().endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', multiLine=True, nullValue=NO_TEXT)
    else:
        df = spark.read.parquet(path)
    cols = []
    for field in ZONE_LOOKUP_SCHEMA.fields:
        stored = _resolve(df, field.name)
        if stored is None:
            raise MissingColumnError(f"{path} lacks zone column {field.name}")
        cols.append(F.col(f"`{stored}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)
