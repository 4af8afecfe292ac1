"""Helpers to compare a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str, tables=("deliveries", "prac_raw", "ci_raw")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_py"):
        return v.as_py()
    return v


def multiset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def diff(spark_df, sql, tables_dir, digits=6, columns=None):
    """(only_in_spark, only_in_duckdb) multisets over the given or common columns."""
    cols, drows = duckdb_rows(sql, tables_dir)
    use = columns or [c for c in spark_df.columns if c in cols]
    idx = [cols.index(c) for c in use]
    d = multiset([tuple(r[i] for i in idx) for r in drows], digits)
    s = multiset(spark_rows(spark_df, use), digits)
    return s - d, d - s, use
