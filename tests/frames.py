"""The tables as DuckDB views, and comparing a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flights", "airports", "model_scores", "claim_scenarios")


def _stamp(v) -> str | None:
    """Dates and timestamps as one comparable text form."""
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    t = pd.Timestamp(v)
    if t is pd.NaT:
        return None
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.map(_stamp)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) else
                      (_stamp(v) if hasattr(v, "isoformat") else v))
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object).map(lambda v: None if v is pd.NA else v)
        else:
            s = pd.to_numeric(s, errors="coerce").astype("float64")
        out[c] = s
    return out


def _sort_key(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    k = pd.DataFrame(index=df.index)
    for c in keys:
        s = df[c]
        if s.dtype == "float64":
            k[c] = s.round(6).fillna(-1e308)
        else:
            k[c] = s.map(lambda v: "\x00" if v is None else str(v))
    return df.loc[k.sort_values(keys, kind="mergesort").index].reset_index(drop=True)


def assert_frames_match(
    spark_pdf: pd.DataFrame,
    ref_pdf: pd.DataFrame,
    keys: list[str] | None = None,
    ordered: bool = False,
    rtol: float = 1e-7,
    atol: float = 1e-9,
) -> None:
    """Same columns, same row count and equal values (floats within tolerance)."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    assert len(spark_pdf) == len(ref_pdf), (len(spark_pdf), len(ref_pdf))
    a, b = _normalise(spark_pdf), _normalise(ref_pdf)
    if not ordered:
        sort_by = keys or list(a.columns)
        a, b = _sort_key(a, sort_by), _sort_key(b, sort_by)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype == "float64" and y.dtype == "float64":
            xv, yv = x.to_numpy(), y.to_numpy()
            both_inf = np.isinf(xv) & np.isinf(yv) & (np.sign(xv) == np.sign(yv))
            close = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True) | both_inf
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {list(zip(xv[bad[:5]], yv[bad[:5]]))}"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
            diff = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not diff, f"column {c}: {len(diff)} rows differ, first {diff[:5]}"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
