"""Order-insensitive comparison of a Spark result with reference rows.

Rows are compared as plain tuples so that null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, ""))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-6):
    """``actual`` and ``expected`` are sequences of row tuples."""
    a = sorted([tuple(norm(x) for x in r) for r in actual], key=_sort_key)
    e = sorted([tuple(norm(x) for x in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), f"rows differ:\n  {ra}\n  {re_}"


def duck_rows(tables_dir: str, sql: str, tables=("game_catalog", "player_sessions", "purchase_log")):
    """Run reference SQL in DuckDB over the folder's tables; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
