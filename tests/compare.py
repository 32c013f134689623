"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("balance_sheets", "sheet_lines", "banks", "fdic_payloads", "metrics_store", "lineitem", "supplier")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in list(v))
    return v


def rows(frame: pd.DataFrame, digits: int = 10) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    out = [tuple(_norm(v, digits) for v in r) for r in frame.itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got, digits), rows(want, digits)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:3]
