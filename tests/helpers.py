"""Comparison helpers: Spark results against DuckDB statements over the same Parquet."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    return s


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-6):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key).reset_index(drop=True)
    want = want[list(got.columns)].sort_values(key).reset_index(drop=True)
    for c in got.columns:
        g, w = _norm(got[c]), _norm(want[c])
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(w):
            gv, wv = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            ok = np.isclose(gv, wv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"{c}: {len(bad)} mismatches, e.g. rows\n{got.iloc[bad[:5]]}\nwant\n{want.iloc[bad[:5]]}"
        else:
            gn, wn = g.isna().to_numpy(), w.isna().to_numpy()
            assert (gn == wn).all(), f"{c}: NULL pattern differs"
            eq = (g[~gn].astype(str).to_numpy() == w[~wn].astype(str).to_numpy())
            assert eq.all(), f"{c}: values differ, e.g. {g[~gn][~eq].head().tolist()} vs {w[~wn][~eq].head().tolist()}"


def assert_matches_sql(df, data_dir: str, sql: str, key: list[str], **tol):
    got = df.toPandas()
    want = duck(data_dir, sql)
    assert_frames_match(got, want, key, **tol)
