"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["fitment_feed", "feed_payloads", "catalog_rows", "code_aliases"]


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 4)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, source_dir: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the reference query return the same
    multiset of rows over ``columns`` (default: the Spark columns)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, source_dir)
    cols = columns or list(got.columns)
    assert sorted(want.columns) == sorted(got.columns) or columns, (list(got.columns), list(want.columns))
    got_rows = rows_of(got, cols)
    want_rows = rows_of(want, cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, (g, w)
    return len(got_rows)
