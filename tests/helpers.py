"""Comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("posts", "incoming_texts", "watchlist"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 9))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(value))
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("f", round(float(value), 9))
    return ("v", value)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(left, right, rel: float = 1e-9) -> None:
    a, b = normalized(left), normalized(right)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f":
                assert math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
