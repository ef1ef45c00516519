"""Comparing a Spark result with rows from a SQL check."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, sql_rows, places: int = 6, tol: float = 1e-9):
    a = [tuple(_norm(v, 12) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 12) for v in r) for r in sql_rows]

    def order(row):
        return _key(tuple(round(v, 3) if isinstance(v, float) else v for v in row))

    a.sort(key=order)
    b.sort(key=order)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"rows differ:\n spark {x}\n sql   {y}"


def assert_matches_sql(df, con, sql: str, places: int = 6):
    """The DataFrame equals the SQL result as a multiset, columns by name."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    assert set(names) == set(df.columns), f"columns differ: {df.columns} vs {names}"
    assert_same_rows(rows_of(df, names), sql_rows, places)
