"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quote_ticks", "trade_ticks", "parent_orders", "child_fills", "exec_policies"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def spark_rows(df) -> pd.DataFrame:
    """The whole result as pandas (Arrow transfer when the session enables it)."""
    return df.toPandas()


def _canon(s: pd.Series) -> pd.Series:
    """Dates and instants as naive UTC datetime64[us]; NaN and None as missing."""
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s.dtype):
        return s.astype("datetime64[us]")
    if s.dtype == object:
        first = s.dropna()
        if len(first) and isinstance(first.iloc[0], (dt.date, dt.datetime, pd.Timestamp)):
            conv = pd.to_datetime(s, utc=True)
            return conv.dt.tz_localize(None).astype("datetime64[us]")
    return s


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s.dtype)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.apply(_canon).sort_values(key, kind="mergesort").reset_index(drop=True)
    w = want.apply(_canon).sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        a, b = g[c], w[c]
        if _is_float(a) or _is_float(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            both_missing = np.isnan(x) & np.isnan(y)
            with np.errstate(invalid="ignore"):
                ok = both_missing | np.isclose(x, y, rtol=rel, atol=abs_)
        else:
            both_missing = (a.isna() & b.isna()).to_numpy()
            same = (a.astype(object).to_numpy() == b.astype(object).to_numpy())
            ok = both_missing | (same & ~a.isna().to_numpy() & ~b.isna().to_numpy())
        rows = np.flatnonzero(~ok)
        bad += [(c, int(i), a.iloc[i], b.iloc[i]) for i in rows[:10]]
        if len(bad) > 20:
            break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:10]}\nrow: {g.iloc[bad[0][1]].to_dict()}\nwant: {w.iloc[bad[0][1]].to_dict()}"
