"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("portfolio_rows", "contact_rows", "csv_lines", "catalog_months", "run_requests")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v)) if v == v.to_integral_value() or True else v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in out]


def assert_same_rows(spark_df, con, sql):
    cols, got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, cols)
    key = lambda r: repr(r)
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        only_spark = [r for r in got_s if r not in ws][:5]
        only_duck = [r for r in want_s if r not in gs][:5]
        raise AssertionError(
            f"{len(got_s)} spark rows vs {len(want_s)} duckdb rows; columns {cols}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")


def reads(df, column):
    """How many inputs of a plan hold ``column``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(f"{column}#" in leaves.apply(i).output().toString() for i in range(leaves.size()))
