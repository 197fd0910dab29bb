"""Order-insensitive comparison of query results from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(value):
    """A hashable, comparable form of a value: floats rounded, timestamps as UTC text."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter()
    for row in cur.fetchall():
        out[tuple(norm(v) for v in row)] += 1
    return out, names


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left ({sum((a - b).values())}): {only_a}\nonly right ({sum((b - a).values())}): {only_b}"
