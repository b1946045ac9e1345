"""Run reference SQL on DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trip_records", "trip_records_v2", "taxi_zones", "charge_rates")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str, ordered_by: int = 0) -> list[str]:
    """Differences between the Spark result and the SQL, as messages.

    Rows are compared as multisets; ``ordered_by`` > 0 also checks that the
    first ``ordered_by`` columns come in the same order.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    if len(got_rows) != len(exp_rows):
        problems.append(f"row count {len(got_rows)} vs {len(exp_rows)}")
    if ordered_by:
        g = [r[:ordered_by] for r in got_rows]
        e = [r[:ordered_by] for r in exp_rows]
        if g != e:
            problems.append("row order differs")
    bad = 0
    for g, e in zip(sorted(got_rows, key=_key), sorted(exp_rows, key=_key)):
        if not (len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e))):
            if bad < 3:
                problems.append(f"spark {g} != sql {e}")
            bad += 1
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
