"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS = (
    "order_feed", "sale_feed", "stock_feed", "storage_feed", "acceptance_feed", "card_feed", "funnel_feed",
    "funnel_archive", "ad_cost_feed", "ad_stat_feed", "landed_responses",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        path = os.path.join(data_dir, f"{feed}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, expected {len(b)}"
    for x, y in zip(a, b):
        for cx, cy in zip(x, y):
            if isinstance(cx, float) or isinstance(cy, float):
                assert cx is not None and cy is not None and math.isclose(cx, cy, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert cx == cy, (x, y)
