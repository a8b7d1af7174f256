"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("products", "movements", "inventory")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return float(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same multiset of rows (floats to 9 digits)."""
    want_cols, want = duckdb_rows(data_dir, sql)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(r) for r in df.collect()]
    g, w = normalized(got), normalized(want)
    if g == w:
        return True, f"{len(got)} rows match"
    only_g = list((g - w).elements())[:3]
    only_w = list((w - g).elements())[:3]
    return False, f"{len(got)} vs {len(want)} rows; spark only {only_g}; sql only {only_w}"
