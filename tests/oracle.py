"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    """Comparable form of a value: numbers to 9 significant digits, times to text."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        text = pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):  # a Spark struct; DuckDB gives a dictionary
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted((k, _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, base: str, cols=None):
    """Spark rows equal DuckDB rows as multisets, floats to 9 significant digits."""
    got = spark_df.toPandas()
    want = duck(sql, base)
    cols = cols or list(got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
