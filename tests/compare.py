"""Helpers to compare Spark results with independent computations: DuckDB
reference SQL and direct pandas calculations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["companies", "daily_prices", "trade_prints", "index_levels", "fundamental_updates", "sector_codes"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def current_closes(base):
    """The current close series computed with pandas: the latest delivery of
    each (symbol, session), kept when its close is present and positive."""
    px = pd.read_parquet(os.path.join(base, "daily_prices.parquet"), columns=["symbol", "trade_date", "close_price", "loaded_at"])
    latest = px.sort_values("loaded_at", kind="stable").drop_duplicates(["symbol", "trade_date"], keep="last")
    latest = latest[latest["close_price"].notna()]
    latest = latest[latest["close_price"] > 0]
    return [(s, pd.Timestamp(t).date(), c) for s, t, c in zip(latest["symbol"], latest["trade_date"], latest["close_price"])]
