"""Comparison of Spark results with reference results, order-insensitive, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["exchanges", "instruments", "index_prices", "commodity_prices", "fetch_runs", "quote_rows", "tick_messages", "universe_closes", "tick_landings"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):+.4f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):+.4f}"))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], rel=1e-6) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    a_sorted = sorted([tuple(norm(v) for v in r) for r in a_rows], key=sort_key)
    e_sorted = sorted([tuple(norm(v) for v in r) for r in e_rows], key=sort_key)
    bad = []
    for ra, re_ in zip(a_sorted, e_sorted):
        if not all(close(x, y, rel) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
