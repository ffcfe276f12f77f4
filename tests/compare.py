"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(x) for x in v.toArray().tolist())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows):
    actual, expected = normalize(actual_rows), normalize(expected_rows)
    missing = expected - actual
    extra = actual - expected
    if not missing and not extra:
        return
    # Doubles summed in another order may differ in the last digits: pair the leftovers up.
    left = sorted(extra.elements(), key=_sort_key)
    right = sorted(missing.elements(), key=_sort_key)
    paired = len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))
    assert paired, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for table in ["competitions", "fixtures", "provider_events", "feed_messages", "event_history"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.execute(sql).fetchall()
