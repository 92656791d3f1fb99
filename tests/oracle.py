"""Run a Spark query and a DuckDB statement over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("offers", "site_clicks", "part_watchlist")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows under the same column names."""
    s_cols = spark_df.columns
    s_rows = normalized(spark_df.collect())
    d_cols, d_raw = duckdb_rows(sql, data_dir)
    d_rows = normalized(d_raw)
    if list(s_cols) != list(d_cols):
        return False, f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) == len(d_rows) and all(_close(a, b) for a, b in zip(s_rows, d_rows)):
        return True, f"{len(s_rows)} rows"
    s_set, d_set = set(map(repr, s_rows)), set(map(repr, d_rows))
    only_s = [r for r in s_rows if repr(r) not in d_set][:3]
    only_d = [r for r in d_rows if repr(r) not in s_set][:3]
    return False, f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
