"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("test_runs", "listing_pages", "archives", "report_requests", "events")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
    return out


def rows(frame: pd.DataFrame) -> list[tuple]:
    frame = _normalise(frame)
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_scalar(v) for v in rec))
    return out


def _scalar(v):
    if v is None or isinstance(v, (bytes, bytearray, list, tuple, dict)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        return v
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        return v.item()
    return v


def _sort_key(row):
    return tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows(actual), key=_sort_key)
    e = sorted(rows(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-12), (ra, re_)
            elif hasattr(va, "isoformat") and hasattr(ve, "isoformat"):
                assert pd.Timestamp(va) == pd.Timestamp(ve), (ra, re_)
            else:
                assert va == ve, (ra, re_)
