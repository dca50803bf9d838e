"""What several test modules share: the table folders, DuckDB views and the comparison of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ngram_lines", "stop_lines", "text_lines", "pair_judgments", "run_requests", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if s.map(type).eq(datetime.date).any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif str(s.dtype).startswith("datetime64"):
            df[c] = s.astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal multisets of rows; doubles compared within ``tol``."""
    assert list(got.columns) == list(expected.columns)
    got, expected = _normalize(got), _normalize(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    floats = [c for c in got.columns if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f"]
    keys = [c for c in got.columns if c not in floats]

    def key_frame(df):
        out = df.copy()
        for c in keys:
            out[c] = out[c].map(lambda v: "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else repr(
                v.item() if hasattr(v, "item") else v))
        for c in floats:
            out[c] = out[c].astype("float64")
        return out.sort_values(keys + floats, na_position="first").reset_index(drop=True)

    g, e = key_frame(got), key_frame(expected)
    for c in keys:
        mismatch = (g[c] != e[c])
        assert not mismatch.any(), f"column {c}: {g[mismatch].head(5)} vs {e[mismatch].head(5)}"
    for c in floats:
        gn, en = g[c].isna(), e[c].isna()
        assert (gn == en).all(), f"nulls differ in {c}"
        diff = (g[c][~gn] - e[c][~en]).abs()
        assert (diff <= tol).all(), f"column {c} differs by {diff.max()}"
