"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _json_canon(v):
    if isinstance(v, dict):
        return {k: _json_canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_json_canon(x) for x in v]
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, int) and not isinstance(v, bool):
        return float(f"{v:.9g}")
    return v


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return json.dumps(_json_canon(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_df(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str, columns: list[str]):
    con = duck(root)
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(got, want) -> bool:
    """Equal up to float rounding: rows paired after sorting on coarsened values."""
    if len(got) != len(want):
        return False
    key = lambda r: _key(tuple(_coarse(v) for v in r))
    return all(_close(a, b) for a, b in zip(sorted(got, key=key), sorted(want, key=key)))


def assert_same(df, root: str, sql: str, max_show: int = 5):
    cols = df.columns
    got = rows_of_df(df)
    want = rows_of_sql(root, sql, cols)
    if got != want and not _tolerant_equal(got, want):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:max_show]
        missing = [r for r in want if r not in gs][:max_show]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
                             f"unexpected: {extra}\nmissing: {missing}")
