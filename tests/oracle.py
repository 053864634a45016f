"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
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


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def _split(row):
    key = tuple("<f>" if isinstance(v, float) else v for v in row)
    return key, [v for v in row if isinstance(v, float)]


def _close_multiset(a: Counter, b: Counter, rel: float = 1e-7) -> bool:
    """Match rows whose non-float values agree and whose floats are within ``rel``."""
    groups: dict = {}
    for row, n in b.items():
        k, f = _split(row)
        groups.setdefault(k, []).extend([f] * n)
    for row, n in a.items():
        k, f = _split(row)
        pool = groups.get(k, [])
        for _ in range(n):
            hit = next((i for i, g in enumerate(pool) if all(
                math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(f, g))), None)
            if hit is None:
                return False
            pool.pop(hit)
    return all(not v for v in groups.values())


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b or (sum(a.values()) == sum(b.values()) and _close_multiset(a, b)):
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only spark: {only_a}\nonly duckdb: {only_b}")
