"""Comparison of a job's result with its DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, places: int = 6):
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        items = [canon(x) for x in v]
        return tuple(sorted(items, key=repr))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _loose_key(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    """Multiset equality of rows; floats equal to 6 places, or within 1e-9 relative.

    The tolerance covers sums of doubles taken in a different order, which can put
    the two results on either side of a rounding boundary.
    """
    a = Counter(tuple(canon(v) for v in r) for r in spark_rows)
    b = Counter(tuple(canon(v) for v in r) for r in duck_rows)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    if only_a or only_b:
        raw_a = [tuple(canon(v, 12) for v in r) for r in spark_rows]
        raw_b = [tuple(canon(v, 12) for v in r) for r in duck_rows]
        pending = {}
        for r in raw_b:
            pending.setdefault(_loose_key(r), []).append(r)
        unmatched = []
        for r in raw_a:
            bucket = pending.get(_loose_key(r), [])
            hit = next((i for i, q in enumerate(bucket) if _close(r, q)), None)
            if hit is None:
                unmatched.append(r)
            else:
                bucket.pop(hit)
        left = [r for bucket in pending.values() for r in bucket]
        if not unmatched and not left:
            return True, ""
        only_a, only_b = unmatched, left
    if not only_a and not only_b:
        return True, ""
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a[:5]}; only in SQL: {only_b[:5]}"
