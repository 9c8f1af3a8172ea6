"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(x):
        if isinstance(x, tuple):
            return (False, "tuple", tuple(one(y) for y in x))
        return (x is None, "" if x is None else str(type(x)), x if x is not None else 0)
    return tuple(one(x) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if x is None or (not isinstance(x, (np.ndarray, list, tuple, dict))
                                             and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    """Equal as multisets, floats to about six decimals."""
    got_pd = spark_df.toPandas()
    want_pd = duckdb_result(sql, data_dir)
    assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    got, want = rows_of(got_pd), rows_of(want_pd)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
