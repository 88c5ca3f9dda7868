"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol=1e-9, atol=1e-9, key=None):
    """Same multiset of rows, floats within tolerance, NaN equal to NaN."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual)
    e = _normalise(expected)
    cols = list(key) if key else list(a.columns)
    a = a.sort_values(cols, kind="stable", na_position="last").reset_index(drop=True)
    e = e.sort_values(cols, kind="stable", na_position="last").reset_index(drop=True)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = av.astype("float64").to_numpy()
            y = ev.astype("float64").to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        else:
            x = av.astype(object).where(av.notna(), None).tolist()
            y = ev.astype(object).where(ev.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(x, y)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(x[i], y[i]) for i in bad[:5]]}"
