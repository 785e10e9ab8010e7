"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["price_paid", "monthly_changes", "energy_certificates", "postcode_directory",
          "region_names", "rate_changes", "monthly_index", "event_calendar", "grid_tiles"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (1, f"{v:.4g}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (v is None, str(v))


def normalise(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def same(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got_rows, want_rows, rel=1e-9):
    got, want = normalise(got_rows), normalise(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert same(g, w, rel), (g, w)


def assert_matches(df, root: str, sql: str, rel: float = 1e-9):
    cols, expected = duck(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    assert_rows_equal([tuple(r) for r in df.collect()], expected, rel)
