"""Shared checks: run DuckDB SQL over the test tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    """Run ``sql`` with every ``<name>.parquet`` of ``tables_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, decimal.Decimal):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int, decimal.Decimal)) and isinstance(b, (float, int, decimal.Decimal)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, ordered=False):
    """``actual`` and ``expected`` are (columns, rows); floats compare loosely."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), f"columns differ: {acols} vs {ecols}"
    arows = [tuple(_norm(v) for v in r) for r in arows]
    erows = [tuple(_norm(v) for v in r) for r in erows]
    assert len(arows) == len(erows), f"row counts differ: {len(arows)} vs {len(erows)}"
    if not ordered:
        arows = sorted(arows, key=_sort_key)
        erows = sorted(erows, key=_sort_key)
    for i, (a, e) in enumerate(zip(arows, erows)):
        assert _close(a, e), f"row {i} differs:\n  got      {a}\n  expected {e}"
