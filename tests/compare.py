"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "fixed_observations", "forecast_requests", "model_params")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).date()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, np.ndarray)):  # lists, as text with eight significant digits
        return " ".join(f"{x:.8g}" if isinstance(x, float) else str(x) for x in map(_norm, np.ma.asarray(v, object).tolist()))
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _key(row, float_cols):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if i in float_cols else v) if not isinstance(v, str) else (1, v)
        for i, v in enumerate(row)
    )


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel=1e-9, abs_tol=1e-9, rounded_tol=0.0):
    """Same columns and the same rows in any order; floats equal within tolerance.

    ``rounded_tol`` allows rounded values to differ by one unit in the last
    place, where two engines' sums differ in the last bits around a tie.
    """
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    cols = list(spark_df.columns)
    a, b = _rows(spark_df, cols), _rows(duck_df, cols)
    float_cols = {i for i, c in enumerate(cols) if any(isinstance(r[i], float) for r in a + b)}
    a.sort(key=lambda r: _key(r, float_cols))
    b.sort(key=lambda r: _key(r, float_cols))
    bad = 0
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=max(abs_tol, rounded_tol))
            else:
                ok = x == y
            if not ok:
                bad += 1
                if bad < 5:
                    print("mismatch", cols[i], ra, rb)
    assert bad == 0, f"{bad} mismatched values"
