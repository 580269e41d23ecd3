"""Compare a Spark result with a DuckDB query stating the same result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("station_lines", "station_obs", "yield_lines", "crop_yields", "year_summaries", "api_requests", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Spark result and DuckDB result hold the same rows (as multisets), columns matched by name."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_sort_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(s) == len(d), f"row count differs: spark {len(s)} vs SQL {len(d)}"
    for a, b in zip(s, d):
        assert _close(a, b, rel), f"row differs:\n spark {a}\n ref   {b}"
    return len(s)


def parse_json(text: str):
    return json.loads(text)
