"""Compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("air_readings", "weather_readings", "air_payloads", "weather_payloads", "forecast_log",
          "model_registry", "feature_catalog")


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB hands dates to pandas as timestamps
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    def part(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))
    return tuple(part(v) for v in row)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def mismatch(spark_df: pd.DataFrame, ref_df: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when both hold the same rows (any order), else a short description."""
    if list(spark_df.columns) != list(ref_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"
    if len(spark_df) != len(ref_df):
        return f"row counts differ: {len(spark_df)} vs {len(ref_df)}"
    a = sorted(_rows(spark_df, spark_df.columns), key=_key)
    b = sorted(_rows(ref_df, ref_df.columns), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            return f"row {i} differs:\n  spark {x}\n  ref   {y}"
    return None
