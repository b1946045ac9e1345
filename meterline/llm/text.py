"""Column expressions over whole texts, shared by the text operators.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return.  Everything here is built from
Spark's own functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.storage import run_folder

# Small tables are joined by broadcast up to this many rows, after a count.
MAX_BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Spark substitutes a column's expression wherever the column is named, so
    an array named inside a lambda would be built again for every element.
    Binding it as a lambda argument avoids that.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    text = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def joined_hashes(hashes: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` elements of ``hashes``; empty when there are fewer.

    ``hashes`` must be a stored column or a bound lambda argument (see :func:`let`).
    """
    runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there.

    Lost executors then cost no recomputation, and later steps don't repeat
    the work behind ``df``.
    """
    path = run_folder(df.sparkSession, "texts")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(stored: DataFrame) -> DataFrame:
    """A stored table with a broadcast hint if its row count allows it, else as it is."""
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_by_document(docs: DataFrame, found: DataFrame, how: str, *more: str) -> DataFrame:
    """Join ``found`` to the documents it was found in.

    ``found`` has the columns doc_id and text_hash (``xxhash64`` of the text),
    and those named in ``more``.  Together they make the key, so documents
    that share an id stay apart, repeated rows get the same, and a NULL is a
    value like any other.
    """
    keys = ("doc_id", *more)
    of = {name: free_name(docs, f"_{name}") for name in ("text_hash", *keys)}
    found = found.withColumnsRenamed(of)
    same = F.xxhash64("text") == F.col(of["text_hash"])
    for name in keys:
        same &= F.col(name).eqNullSafe(F.col(of[name]))
    joined = docs.join(found, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*of.values())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
