"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "detection_feed", "warehouse_objects", "stage_rows", "loaded_ids", "video_frames",
    "raw_boxes", "media_files", "dealer_orders", "scene_objects",
]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    """Run sql with every table of data_dir registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    """Spark or pandas rows as tuples of plain Python values."""
    if isinstance(df, pd.DataFrame):
        return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, columns=True):
    """Same multiset of rows (and same column names), doubles within tol."""
    if columns:
        assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = sorted(rows_of(spark_df), key=_key)
    want = sorted(rows_of(expected), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n{g}\n{w}"
